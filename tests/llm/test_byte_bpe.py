"""Encoding against the tiktoken library with the same ranks, and exact round trips."""

from __future__ import annotations

import base64
import os

import pyarrow as pa
import pytest

from crashlake.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made up for the test: mixed scripts, odd white space, control characters and long runs.
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b\n\n  c ", "don't we'll I'M 's",
    "é 😀 👩‍👩‍👧 x", "naïve text　here   wide", "\x00\x1c\x85 \x1f y", "٣٤ ½ ²3", "é á",
    "x" * 5000, " " * 3000 + "y", "ab " * 4000, "<|endoftext|>", "日本語のテキスト 한국어 текст",
]


@pytest.fixture(scope="module")
def tiktoken_encoding():
    tiktoken = pytest.importorskip("tiktoken")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(byte_bpe.default_rank_file(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, tiktoken_encoding):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    coded = byte_bpe.decode_column(byte_bpe.encode_column(docs, offsets="places"))
    assert coded.columns == ["doc_id", "text", "decoded", "ids", "places"]
    for row in coded.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == tiktoken_encoding.encode_ordinary(text), repr(text[:30])
        assert bytes(row.decoded) == text.encode()
        assert len(row.places) == len(row.ids)
        assert "".join(dict.fromkeys(text[p.start : p.end] for p in row.places)) or not text


def test_split_characters_share_a_place(spark, tiktoken_encoding):
    row = byte_bpe.encode_column(spark.createDataFrame([("é 😀x",)], "text string"), offsets="places").first()
    assert row.places[-1] == (3, 4)
    assert {(p.start, p.end) for p in row.places[1:-1]} <= {(1, 2), (1, 3), (2, 3)}


def test_empty_table(spark, tiktoken_encoding):
    assert byte_bpe.encode_column(spark.createDataFrame([], "text string")).collect() == []


def test_table_of_documents(spark, sf001, tiktoken_encoding):
    rows = byte_bpe.encode_column(spark.read.parquet(f"{sf001}/documents.parquet")).select("text", "ids").collect()
    assert all(r.ids == tiktoken_encoding.encode_ordinary(r.text or "") for r in rows)


def test_checked_encoding_gives_the_same_ids(spark, tiktoken_encoding, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 1000)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, exact string")
    coded = byte_bpe.encode_checked(docs)
    assert coded.columns == ["doc_id", "text", "exact", "ids"]
    assert [(r.ids, r.exact) for r in coded.orderBy("doc_id").collect()] == [
        (tiktoken_encoding.encode_ordinary(t or ""), True) for t in TEXTS
    ]
    assert byte_bpe.encode_checked(docs.limit(0)).collect() == []


def test_words_met_before_are_not_encoded_again(tiktoken_encoding, monkeypatch):
    with open(byte_bpe.default_rank_file(), "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    encoded, encode = [], codec._encode_words
    monkeypatch.setattr(codec, "_encode_words", lambda words: encoded.extend(words) or encode(words))
    texts = [t or "" for t in TEXTS]
    for limit in (byte_bpe.KNOWN_WORDS, 1, 1):
        monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", limit)
        assert codec.encode(pa.array(texts, pa.large_string())).to_pylist() == [tiktoken_encoding.encode_ordinary(t) for t in texts]
    encoded.clear()
    codec.encode(pa.array(["don't we'll go"], pa.large_string()))
    codec.encode(pa.array(["go don't we'll go"], pa.large_string()))
    assert encoded.count(" go") == 1 and encoded.count(" we'll") <= 1


def plain_merges(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece[k : k + 1] for k in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def test_very_long_white_space_and_plain_merges(tiktoken_encoding):
    import regex

    with open(byte_bpe.default_rank_file(), "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    plain = [t for t in TEXTS if t and len(t) < 100]
    for text, ids in zip(plain, codec.encode(pa.array(plain, pa.large_string())).to_pylist()):
        assert ids == [i for piece in regex.findall(byte_bpe.SPLIT_PATTERN, text) for i in plain_merges(piece.encode(), codec.ranks)]
    texts = ["one two" + gap * 1_000_000 + "three" for gap in (" ", "\n")]  # made up for the test
    coded = codec.encode(pa.array(texts, pa.large_string()))
    assert codec.decode(coded).to_pylist() == [t.encode() for t in texts]
    short = tiktoken_encoding.encode_ordinary("one two" + " " * 1000 + "three")
    assert [*dict.fromkeys(coded[0].as_py())] == [*dict.fromkeys(short)]


def test_new_words_of_a_batch_are_encoded_together(tiktoken_encoding, monkeypatch):
    with open(byte_bpe.default_rank_file(), "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    calls, encode = [], codec._encode_text
    monkeypatch.setattr(codec, "_encode_text", lambda text: calls.append(text) or encode(text))
    text = " ".join(f"w{k}" for k in range(1000))  # made up for the test
    assert codec.encode(pa.array([text], pa.large_string())).to_pylist() == [tiktoken_encoding.encode_ordinary(text)]
    assert len(calls) <= 2


def test_checked_texts_leave_in_slices(tiktoken_encoding, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 1000)
    with open(byte_bpe.default_rank_file(), "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    parts = list(byte_bpe._checked_slices(codec, pa.array(["made up for the test " * 30] * 20)))
    assert len(parts) > 5 and sum(map(len, parts)) == 20
    assert all(row["exact"] for part in parts for row in part.to_pylist())
