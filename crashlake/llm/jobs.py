"""The corpus operators applied to the stored tables; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import (
    byte_bpe, byte_dedup, collocations, compression_quality, decontamination, license_scan, line_dedup, ngram_join,
    quality_rules, source_mixing, top_k_search, url_filter,
)
from crashlake.session import workspace_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    workspace_root(spark)  # sets the checkpoint folder where a local session has none
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out of the fitting."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = compression_quality.fit_quality_model(docs, _table(spark, data_dir, "labels"), usable=~held_out)
    scored = compression_quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode_column(byte_bpe.encode_column(docs))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less and small ones more, in random order."""
    return source_mixing.mix_sources(_table(spark, data_dir, "documents"))


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every document, whether it fails the base rule, and whether all rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    measured = quality_rules.text_measures(docs)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    sample = quality_rules.text_measures(quality_rules.sample_rows(docs)).checkpoint()
    rules = quality_rules.order_rules(sample, quality_rules.default_rules())
    judged = quality_rules.keep_by_rules(measured, [quality_rules.Rule("base", base), *rules])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, base.alias("base_failed"), "kept")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows by inner product of every twentieth embedding, in steps of 1/64."""
    vectors = _table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return top_k_search.search_top_k(
        vectors.where(finite).select("vec_id", steps.alias("embedding")), F.col("vec_id") % 20 == 0
    ).withColumn("rank", F.col("rank").cast("int"))


URL_RULES = [
    url_filter.UrlRule("block", "net/"),
    url_filter.UrlRule("allow", "example.net/en/"),
    url_filter.UrlRule("block", "example.com/de/"),
    url_filter.UrlRule("allow", "org/fr/"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: the longest rule that fits, else the character models."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: sets of four-word shingles that are 85 % alike."""
    linked = ngram_join.link_near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=85)
    return linked.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def delete_repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier place has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs).select("doc_id", "removed_lines", "text")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the license notices found in it."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def remove_repeated_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document smaller ids already have in 50-byte strings, with a digest of the rest."""
    found = byte_dedup.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages of ten words, and a digest of the items they are from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    searched = decontamination.find_benchmark_text(docs, _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return searched.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def mine_document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))
