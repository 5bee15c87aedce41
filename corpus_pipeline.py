"""From raw documents to token ids: score, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
stored before the next one reads it. All but the last keep the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import byte_bpe, compression_quality, line_dedup, ngram_join, source_mixing
from crashlake.session import new_run_folder, workspace_root

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose compression score says that they read like good ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = compression_quality.fit_quality_model(docs, labels)
    return compression_quality.score_quality(docs, model, score="_score").where(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated line runs; those with nothing left go."""
    workspace_root(spark)
    cleaned = line_dedup.delete_repeated_lines(docs, removed="_removed")
    left = cleaned.where((F.col("_removed") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    workspace_root(spark)
    linked = ngram_join.link_near_duplicates(docs)
    copies = linked.where("doc != component").select(F.col("doc").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in random order."""
    return source_mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with whether they decode to its text."""
    coded = byte_bpe.encode_checked(docs, exact="decodes_exactly")
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), "decodes_exactly")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored under the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
