"""Hashed word shingles of whole texts, computed over the bytes of an Arrow array at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # text hashed at a time, which bounds a worker's memory
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, the same for A-Z and a-z, and whether it is white space."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _ODD), np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]))
        for b in (np.uint64(base), np.uint64(pow(base, -1, 2**64)))
    )


def _slice_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and ends[-1] > ends[0] else np.empty(0, np.uint8)
    ends = ends - ends[0]
    values, white = _byte_values()
    inside = ~white[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    after = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    power, inverse = _powers(1 << max(20, len(raw).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values[raw] * power[: len(raw)], dtype=np.uint64)])
    hashes = mix((sums[after] - sums[first]) * inverse[first] + (after - first).astype(np.uint64))
    bounds = np.searchsorted(first, ends)
    shingles = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        shingles = mix(shingles * _ODD + hashes[k : k + len(shingles)])
    shingles = shingles.view(np.int64)
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= words:
            yield np.unique(shingles[start : end - words + 1])
        elif end > start:
            whole = np.uint64([end - start])
            for h in hashes[start:end]:
                whole = mix(whole * _ODD + h)
            yield whole.view(np.int64)
        else:
            yield np.empty(0, np.int64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of so many words, as ascending 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words is one shingle; one without any, or null, has none.
    """
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield from _slice_sets(texts.slice(start, end - start), words)
