"""Byte-level BPE encoding and decoding of text columns.

A rank file lists the vocabulary as base64 byte strings with their ids, and
``tiktoken`` merges by these ranks. Texts arrive as Arrow batches and are cut
into words; each distinct new word of a batch is encoded once, all of them in
one call, and common words are remembered for the batches that follow.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# White space as Unicode defines it, spelled out because regular-expression libraries differ on it.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How texts are cut into pieces that are encoded separately.
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

SLICE_BYTES = 2 << 20  # text encoded at a time, which bounds a worker's memory
KNOWN_WORDS = 1 << 16  # words whose ids a worker remembers, about 15 MB
KNOWN_LENGTH = 32  # characters of the longest word remembered
_SPACED = re.compile(r"\s ")  # where cutting at spaces alone could cut a piece


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.merger = self._merger(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}  # the ids of words met before, as 32-bit numbers
        decoded = {rank: token for token, rank in self.ranks.items()}
        self.token_bytes = pa.array([decoded.get(rank) for rank in range(max(decoded) + 1)], pa.binary())
        self.token_sizes = pc.fill_null(pc.binary_length(self.token_bytes), 0).to_numpy()

    def _merger(self, pattern: str):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    def _encode_text(self, text: str) -> np.ndarray:
        """The ids of one text."""
        try:
            return self.merger.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        except ValueError:  # the library can't split very long runs of white space
            import regex

            whole = self._merger(r"(?s:.+)")
            pieces = regex.findall(SPLIT_PATTERN, text)
            return np.concatenate([whole.encode_to_numpy(p, disallowed_special=()) for p in pieces]).astype(np.int32)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """The ids of each word, a word being what :meth:`words` gives."""
        # Inner words start with their only space and end with no white space: joined, they split as they do alone.
        inner = np.fromiter([w.rfind(" ") == 0 and not w[-1].isspace() for w in words], bool, len(words))
        joined = [w for w, x in zip(words, inner.tolist()) if x]
        ids = self._encode_text("".join(joined))
        word_ends = np.cumsum(pc.binary_length(pa.array(joined, pa.large_string())).to_numpy())
        ends = np.searchsorted(np.cumsum(self.token_sizes[ids]), word_ends, "right")
        others = [self._encode_text(w) for w, x in zip(words, inner.tolist()) if not x]
        counts = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, others), np.int64)])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([np.flatnonzero(inner), np.flatnonzero(~inner)])] = np.arange(len(words))
        return _lists(np.concatenate([ids, *others]), counts).take(pa.array(order))

    def _recall_words(self, words: list[str]) -> pa.ListArray:
        """The ids of each word; only words that aren't remembered are encoded."""
        found = [*map(self.known.get, words)]
        new = [k for k, ids in enumerate(found) if ids is None]
        if new:
            coded = self._encode_words([words[k] for k in new])
            data = coded.flatten().to_numpy().tobytes()
            ends = (4 * np.cumsum(pc.list_value_length(coded).to_numpy())).tolist()
            for k, start, end in zip(new, [0, *ends], ends):
                found[k] = data[start:end]
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()  # later texts may use other words
            self.known.update((words[k], found[k]) for k in new if len(words[k]) <= KNOWN_LENGTH)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return _lists(np.frombuffer(b"".join(found), np.int32), lengths)

    @staticmethod
    def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut before spaces, where a piece surely ends, and the number of words of each.

        A text in which white space stands before a space stays whole.
        """
        whole = [bool(_SPACED.search(t)) for t in texts.to_pylist()]
        split = pc.split_pattern(pc.if_else(pa.array(whole, pa.bool_()), "", texts), " ")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = split.flatten()
        first = np.zeros(len(words), bool)
        first[np.cumsum(counts) - counts] = True
        words = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " ").cast(words.type), words, pa.scalar("", words.type))
        if any(whole):
            at = np.zeros(len(words), bool)
            at[(np.cumsum(counts) - counts)[whole]] = True
            words = pc.replace_with_mask(words, pa.array(at), texts.filter(pa.array(whole)))
        return words, counts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none may be null."""
        words, counts = self.words(texts)
        coded = words.dictionary_encode()
        return _merge(self._recall_words(coded.dictionary.to_pylist()).take(coded.indices), counts)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Each token's place in the text, in characters."""
        char_of = [k for k, c in enumerate(text) for _ in c.encode()]
        ends = np.cumsum(self.token_sizes[self._encode_text(text)]).tolist()
        return [(char_of[a], char_of[b - 1] + 1) for a, b in zip([0, *ends], ends)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row of ids stands for; null rows give no bytes."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        found = self.token_bytes.cast(pa.large_binary()).take(ids.flatten())
        if found.null_count:
            raise ValueError("the ids hold one that is not in the vocabulary")
        _, places, data = found.buffers()
        ends = np.frombuffer(places, np.int64)[found.offset :][np.concatenate([[0], np.cumsum(lengths)])]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data]).cast(pa.binary())


def _lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), values)


def _merge(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Join each run of so many lists into one."""
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    return pa.LargeListArray.from_arrays(ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)], lists.flatten())


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about ``SLICE_BYTES``."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start).cast(pa.large_string())


def _checked_slices(codec: ByteBpe, texts: pa.Array) -> Iterator[pa.StructArray]:
    """Ids, and whether they decode to the text, for a slice at a time: each can leave the worker before the next is encoded."""
    for part in _slices(pc.fill_null(texts, "")):
        coded = codec.encode(part)
        same = pc.equal(codec.decode(coded), part.cast(pa.binary()))
        yield pa.StructArray.from_arrays([coded.cast(pa.list_(pa.int32())), same], ["ids", "exact"])


def encode_column(docs: DataFrame, text: str = "text", ids: str = "ids", offsets: str | None = None,
                  rank_file: str | None = None) -> DataFrame:
    """Add the token ids of a text column as ``array<int>``.

    ``offsets`` names a further column for the tokens' places in the text, as
    structs of ``start`` and ``end`` in characters; tokens that split a
    character all span that character. Null and empty texts get empty arrays.
    A column that already has an output's name is replaced; all other columns
    and all rows, repeated ones included, are kept.
    """
    shared = _broadcast_ranks(docs, rank_file)

    @F.arrow_udf("array<int>")
    def encode_ids(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        parts = [codec.encode(part).cast(pa.list_(pa.int32())) for part in _slices(pc.fill_null(texts, ""))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def encode_offsets(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        rows = [[{"start": a, "end": b} for a, b in codec.spans(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    added = {ids: encode_ids(F.col(text))} | ({offsets: encode_offsets(F.col(text))} if offsets else {})
    return docs.withColumns(added)


def encode_checked(docs: DataFrame, text: str = "text", ids: str = "ids", exact: str = "exact",
                   rank_file: str | None = None) -> DataFrame:
    """Add the token ids of a text column, and whether they decode to the same text.

    Each worker decodes what it has just encoded, so no second set of workers
    is needed and the decoded texts don't leave it. Null and empty texts get
    empty arrays, which are exact. Columns that already have an output's name
    are replaced; all rows are kept.
    """
    shared = _broadcast_ranks(docs, rank_file)

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encode_and_compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for texts in batches:
            yield from _checked_slices(codec, texts)
            pa.default_memory_pool().release_unused()  # a worker outlives its task

    coded = docs.withColumn(ids, encode_and_compare(F.col(text)))
    return coded.withColumns({exact: F.col(ids)["exact"], ids: F.col(ids)["ids"]})


def decode_column(docs: DataFrame, ids: str = "ids", decoded: str = "decoded", rank_file: str | None = None) -> DataFrame:
    """Add the bytes that a column of token ids stands for.

    The result is binary because a run of tokens may start or end inside a
    character; cast it to string where whole texts were encoded. Null or empty
    id arrays give empty bytes. An id outside the vocabulary is an error.
    """
    shared = _broadcast_ranks(docs, rank_file)

    @F.arrow_udf("binary")
    def decode_ids(rows: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return codec.decode(rows)

    return docs.withColumn(decoded, decode_ids(F.col(ids)))


def _broadcast_ranks(docs: DataFrame, rank_file: str | None):
    """The rank file's bytes, under a megabyte for 50,000 tokens, read once by the driver."""
    with open(rank_file or default_rank_file(), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())
