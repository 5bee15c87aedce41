"""Text quality from compression: does a text compress better beside good or beside bad examples?

Two Zstandard dictionaries are built from labelled text, one for each label.
A text is compressed with each and without any; the sizes saved per byte, and
their difference, become a score between 0 and 1 through a logistic curve
fitted on labelled rows that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2048  # compressed at a time, so that the dictionary matters throughout a long text
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve that turns compressed sizes into a score."""

    good: bytes
    bad: bytes
    low: tuple[float, ...]  # features are clipped to the range seen in fitting
    high: tuple[float, ...]
    mean: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]  # the constant first

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (np.clip(features, self.low, self.high) - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ np.array(self.weights[1:]), -30, 30)))


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on the samples; with too few of them for training, their own text."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> list[tuple[zstandard.ZstdCompressor, int]]:
    """Compressors with each dictionary and with none, and what each writes for no input."""
    frame = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    made = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, **frame))
    made.append(zstandard.ZstdCompressor(level=LEVEL, **frame))
    return [(c, len(c.compress(b""))) for c in made]


def compressed_sizes(texts: Iterable[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: good's saving less bad's, the saving of each, and the size without a dictionary, all per byte."""
    compressors = _compressors(good, bad)
    rows = []
    for text in texts:
        data = (text or "").encode()
        blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
        with_good, with_bad, alone = (
            sum([len(c.compress(b)) - empty for b in blocks]) / max(1, len(data)) for c, empty in compressors
        )
        rows.append((with_bad - with_good, alone - with_good, alone - with_bad, alone))
    return np.array(rows, float).reshape(-1, 4)


def _expand(sizes: np.ndarray) -> np.ndarray:
    return np.hstack([sizes, sizes**2])


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method with halved steps."""
    x = np.hstack([np.ones((len(x), 1)), x])
    penalty = ridge * np.eye(x.shape[1])

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - y @ z + w @ penalty @ w / 2

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + penalty @ w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, gradient)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    usable: Column | None = None,
    sample_rows: int = 3000,
    sample_chars: int = 16_384,
    dictionary_bytes: int = 112_640,
    seed: int = 7,
) -> QualityModel | None:
    """Learn from at most ``sample_rows`` labelled rows of each label for the dictionaries, and as many in all for the curve.

    The rows are dealt by a hash of their key; each gives one stretch of at
    most ``sample_chars`` characters, from a place that the hash picks. These
    bounds limit what the driver fits, not what is scored. ``usable`` is a
    condition on the labels' columns for rows that may be learned from. Rows
    with a null key, label or text aren't learned from. None without any row.
    """
    dealt = F.xxhash64(F.lit(seed), F.col(key))
    rows = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & (F.lit(True) if usable is None else usable))
    rows = rows.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"), dealt.alias("_dealt"))
    for_curve = F.col("_dealt") % 2 == 0
    picked = rows.where(for_curve).orderBy("_dealt").limit(sample_rows)
    for value in (0, 1):
        picked = picked.union(rows.where(~for_curve & (F.col("_label") == value)).orderBy("_dealt").limit(sample_rows))

    room = F.greatest(F.length("_text") - sample_chars, F.lit(0)) + 1
    stretch = F.substring(F.col("_text"), F.pmod(F.col("_dealt"), room).cast("int") + 1, F.lit(sample_chars))
    # At most three times sample_rows keys and labels: small enough for every executor.
    found = docs.select(F.col(key).alias("_of"), F.col(text).alias("_text")).where("_text IS NOT NULL")
    found = found.join(F.broadcast(picked), F.col("_of") == F.col("_key"))
    sample = sorted(found.select("_dealt", "_label", stretch.alias("_text")).collect(), key=tuple)
    if not sample:
        return None

    def examples(value: int) -> list[bytes]:
        return [
            data[k : k + BLOCK_BYTES]
            for r in sample
            if r["_dealt"] % 2 and r["_label"] == value
            for data in [r["_text"].encode()]
            for k in range(0, len(data), BLOCK_BYTES)
        ]

    good, bad = (build_dictionary(examples(value), dictionary_bytes) for value in (1, 0))
    curve = [r for r in sample if r["_dealt"] % 2 == 0] or sample
    x = _expand(compressed_sizes([r["_text"] for r in curve], good, bad))
    mean, spread = x.mean(0), x.std(0) + 1e-9
    weights = _fit_curve((x - mean) / spread, np.array([r["_label"] for r in curve], float))
    return QualityModel(good, bad, *(tuple(map(float, v)) for v in (x.min(0), x.max(0), mean, spread, weights)))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add each whole text's score: near 1 where it reads like the good examples.

    Null and empty texts score 0. Without a model (nothing to learn from)
    every other text scores 0.5. A column that already has the score's name
    is replaced; all other columns and all rows are kept.
    """
    if model is None:
        return docs.withColumn(score, F.when(F.length(text) > 0, 0.5).otherwise(0.0))
    # Two dictionaries of a set size and a few numbers.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        # One text at a time leaves the batch, so that a worker never holds it twice.
        scores = fitted.score(_expand(compressed_sizes((t.as_py() for t in texts), fitted.good, fitted.bad)))
        filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False)
        pa.default_memory_pool().release_unused()  # a worker outlives its task
        return pa.array(np.where(filled, scores, 0.0), pa.float64())

    return docs.withColumn(score, score_texts(F.col(text)))
