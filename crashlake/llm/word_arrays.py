"""Words of many texts as arrays of positions and 64-bit hashes, so that tasks work on them without word objects."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

WORD, GAP, BREAK = 0, 1, 2  # what a byte is: part of a word, between two words, or between two pieces of text


class Words(NamedTuple):
    """Words of some texts in order: bytes in lower case, each word's place in them, its text and its hash."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def lower_case() -> np.ndarray:
    """A table that turns A to Z into a to z and leaves other bytes alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts with about ``size`` bytes together, each with the place of its first text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text begins and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, size), (MULTIPLIER,), np.uint64)
    factors[1] = INVERSE
    factors[:, 0] = 1
    return np.cumprod(factors[0], dtype=np.uint64), np.cumprod(factors[1], dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others, never zero."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ (hashes >> np.uint64(32))) | np.uint64(1)


def _hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, worked out for a part of the text at a time."""
    found, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")))
        begin, end = int(starts[first]), int(ends[last - 1])
        up, down = _powers(1 << max(end - begin, SLICE_BYTES).bit_length())
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum((text[begin:end].astype(np.uint64) + np.uint64(1)) * up[: end - begin], out=sums[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        found[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mixed(found)


def find_words(texts: pa.Array, kinds: np.ndarray, letters: np.ndarray) -> Words:
    """The words of ``texts``: runs of bytes whose entry in ``kinds`` is WORD, after mapping by ``letters``.

    Words never cross from one text to the next. Null texts have none.
    """
    text, bounds = _bytes_of(texts)
    inside = kinds[text] == WORD
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(text))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    text = letters[text]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return Words(text, starts, ends, rows, _hashes(text, starts, ends))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; places too near the end are left out."""
    places = max(len(hashes) - length + 1, 0)
    found = np.zeros(places, np.uint64)
    for step in range(length):
        found = found * MULTIPLIER + hashes[step : step + places]
    return mixed(found)
