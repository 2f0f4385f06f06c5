"""Prepare a corpus for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of stored tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm import bpe, decontaminate, pii, quality, simhash
from snapline.llm.text import free_name
from snapline.sources.outputs import stage
from snapline.sources.tables import table_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped`` (column ``doc_id``); rows without an id stay."""
    gone = free_name(docs.columns, "dropped_id")
    dropped = dropped.select(F.col("doc_id").alias(gone))
    return docs.join(dropped, docs["doc_id"] == dropped[gone], "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier calls bad."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality.train(docs, labels, F.lit(True))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(spark, docs, shingle_words=3, max_bits=2)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    shared = decontaminate.find_shared_spans(spark, docs, benchmark)
    return _without(docs, shared.where(decontaminate.contaminated(F.col("n_hit"), F.col("n_words"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` follows the new text."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document's text."""
    return docs.select("doc_id", bpe.encode(F.col("text"), bpe.load(spark, bpe.read_ranks())).alias("ids"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), spark, "corpus_" + name.replace(" ", "_"))
    return docs
