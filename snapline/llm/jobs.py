"""Jobs over stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapline.llm import bpe, decontaminate, filter_audit, lm, near_vectors, pii, quality, sharding, simhash, token_files, url_rules
from snapline.sources.tables import table_path

#: Host and path prefix of each URL rule, and what it decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 24 shards and number it there."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    return pii.pii_report(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark, _table(spark, tables_dir, "pages"), rules)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return decontaminate.contamination_report(
        spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group near-duplicates."""
    return simhash.fingerprint_report(spark, _table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the text quality of every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    return bpe.round_trip_report(spark, _table(spark, tables_dir, "documents"), bpe.read_ranks())


def token_files_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to compressed token files and read them back."""
    return token_files.token_file_report(spark, _table(spark, tables_dir, "documents"), token_files.read_spec())


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language model on the documents and score each of them."""
    return lm.score_report(spark, _table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of one label that point the same way, and group them."""
    return near_vectors.near_duplicate_report(spark, _table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each source, in every order."""
    return filter_audit.audit_filters(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
