"""Spread records over weighted shards by rendezvous hashing.

Each (record key, shard) pair gets a score that depends on nothing else, and
the record goes to the shard with the highest one.  A new shard therefore
takes records only into itself, and a removed shard gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def shard_score(key: Column, shard: int, weight: float = 1.0) -> Column:
    """Score of ``key`` for ``shard``; over many keys a shard wins in proportion to its weight."""
    h = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.lit(-float(weight)) / F.log((h + 0.5) / F.lit(float(1 << 53)))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the winning shard.  Ties go to the higher shard number.

    Null keys count as one key.  A shard of weight 0 receives nothing.
    """
    live = [i for i, w in enumerate(weights) if w > 0]
    if not live:
        raise ValueError("at least one shard needs a positive weight")
    scored = F.array(*[F.struct(shard_score(key, i, weights[i]).alias("score"), F.lit(i).alias("shard")) for i in live])
    return F.array_max(scored)["shard"]


def assign_shards(records: DataFrame, key: str, n_shards: int, weights: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard`` and ``grown_shard`` (the shard if one more of mean weight were added).

    Existing columns of those names are replaced; an empty table stays empty.
    """
    weights = list(weights or [1.0] * n_shards)
    if len(weights) != n_shards:
        raise ValueError("one weight per shard is needed")
    k = F.col(key)
    grown = [*weights, sum(weights) / n_shards]
    return records.withColumns({"shard": shard_of(k, weights), "grown_shard": shard_of(k, grown)})


def number_rows(sharded: DataFrame, key: str, order: Sequence[str] = (), n_rows: int | None = None) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard.

    Shards are cut into blocks by key hash.  Rows are numbered inside a block
    and shifted by the rows in earlier blocks, so no task holds a whole shard.
    ``order`` breaks ties between rows that repeat a key.
    """
    n_rows = sharded.count() if n_rows is None else n_rows
    n_blocks = max(1, -(-n_rows // ROWS_PER_BLOCK))
    blocked = sharded.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), F.col(key), *order), F.lit(n_blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
        .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("shard", "_block").orderBy(key, *order)
    numbered = blocked.withColumn("_nth", F.row_number().over(inside) - 1)
    return (
        numbered.join(starts, ["shard", "_block"])
        .withColumn("slot", (F.col("_start") + F.col("_nth")).cast("bigint"))
        .drop("_block", "_start", "_nth")
    )


def write_shards(records: DataFrame, key: str, n_shards: int, path: str, files_per_shard: int = 1) -> None:
    """Write one folder ``shard=N`` per shard under the new folder ``path``.

    Each shard is spread over ``files_per_shard`` tasks by key.
    """
    part = F.pmod(F.xxhash64(F.lit("file"), F.col(key)), F.lit(files_per_shard))
    (
        assign_shards(records, key, n_shards).drop("grown_shard")
        .repartition(n_shards * files_per_shard, "shard", part)
        .write.partitionBy("shard").parquet(path)
    )


def shard_documents(documents: DataFrame, n_shards: int = 24) -> DataFrame:
    """Where each document goes, with the size and checksum a loader checks.

    Size is the UTF-8 length of the text plus 8 bytes for its key; a null text
    has no bytes.
    """
    bytes_ = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id", (F.octet_length(bytes_) + 8).cast("bigint").alias("size"), F.crc32(bytes_).alias("text_crc32"),
    )
    placed = assign_shards(rows, "doc_id", n_shards)
    return number_rows(placed, "doc_id", ("size", "text_crc32"), n_rows=documents.count()).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
