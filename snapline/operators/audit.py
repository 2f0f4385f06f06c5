"""Audits of the landing folder: ingest order, duplicates, revisions, lateness.

Every audit works from typed, distinct landing rows.  Survivors are found
with the partial-aggregating ``keep_first``; comparing a row with its
survivor is an equi-join on (feed_id, as_of_date), where Spark's adaptive
skew handling splits a hot key's partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.functions.parse import utc_date
from snapline.operators.history import keep_first


def _survivors(dated: DataFrame) -> DataFrame:
    s = keep_first(dated.select("batch_id", "line_no", *KEY, *VALUE_COLUMNS), KEY)
    return s.select(
        *KEY,
        F.col("batch_id").alias("s_batch_id"),
        F.col("line_no").alias("s_line_no"),
        *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS],
    )


# A key with more rows than this is split across join tasks of about this many rows.
HOT_KEY_ROWS = 1_000_000


def with_survivor(dated: DataFrame, rows: DataFrame | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``rows`` (default: ``dated``) joined with their key's survivor columns.

    Keys with more than ``hot_rows`` rows are salted: their rows spread over
    one join partition per ``hot_rows`` rows by a hash of (batch_id, line_no),
    which is deterministic so a retried task sees the same split, and only
    those keys' survivors are copied once per partition.
    """
    rows = dated if rows is None else rows
    hot = dated.groupBy(*KEY).count().filter(F.col("count") > hot_rows).select(
        *KEY, F.ceil(F.col("count") / hot_rows).cast("int").alias("_parts")
    )
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    salt = F.pmod(F.xxhash64("batch_id", "line_no"), parts).cast("int")
    salted = rows.join(hot, list(KEY), "left").withColumn("_salt", salt).drop("_parts")
    surv = _survivors(dated).join(hot, list(KEY), "left")
    surv = surv.withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return salted.join(surv, [*KEY, "_salt"], "inner").drop("_salt")


def _n_changed() -> Column:
    return sum((~F.col(c).eqNullSafe(F.col(f"s_{c}"))).cast("int") for c in VALUE_COLUMNS)


# Children per level when folding an ordered sequence (see :func:`date_order`).
FOLD_BLOCK = 4096


def _fold(segs: DataFrame, coarse: list[str], pos: str) -> DataFrame:
    """Merge ordered segments into one segment per ``coarse`` key.

    A segment carries its first and last dated value, the descents inside it
    (``n_back``) and its undated rows (``n_missing``).  A segment whose first
    value is below the last dated value of an earlier segment adds a descent.
    The window runs over the children of one coarse key only.
    """
    w = Window.partitionBy(*coarse).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.withColumn("_prev", F.last("last", ignorenulls=True).over(w))
    return segs.groupBy(*coarse).agg(
        F.min(F.when(F.col("first").isNotNull(), F.struct(pos, "first"))).getField("first").alias("first"),
        F.max(F.when(F.col("last").isNotNull(), F.struct(pos, "last"))).getField("last").alias("last"),
        (F.sum("n_back") + F.count_if(F.col("first") < F.col("_prev"))).alias("n_back"),
        F.sum("n_missing").alias("n_missing"),
    )


def date_order(typed: DataFrame, block: int = FOLD_BLOCK) -> DataFrame:
    """Per feed: rows without a date and dated rows earlier than the previous
    dated row in (batch_id, line_no) order; ``passed`` when both are zero.

    Counting descents is a fold over the ingest order, done in levels: lines
    into blocks of ``block`` lines, blocks into files, files into blocks of
    ``block`` files, and those into the feed.  Every window covers at most
    ``block`` children (the last one, ``files / block``), so neither one
    enormous file nor a feed holding most of the files lands in one task.
    Input: distinct rows with batch_id, line_no, feed_id and a parsed as_of_date.
    """
    d = F.col("as_of_date")
    rows = typed.select(
        "feed_id",
        "batch_id",
        "line_no",
        F.floor(F.col("line_no") / block).alias("_lblock"),
        F.floor(F.col("batch_id") / block).alias("_bblock"),
        d.alias("first"),
        d.alias("last"),
        F.lit(0).cast("bigint").alias("n_back"),
        F.when(d.isNull(), 1).otherwise(0).cast("bigint").alias("n_missing"),
    )
    lines = _fold(rows, ["feed_id", "_bblock", "batch_id", "_lblock"], "line_no")
    files = _fold(lines, ["feed_id", "_bblock", "batch_id"], "_lblock")
    blocks = _fold(files, ["feed_id", "_bblock"], "batch_id")
    feeds = _fold(blocks, ["feed_id"], "_bblock")
    out = feeds.select(
        "feed_id", F.col("n_missing").cast("bigint").alias("n_missing"), F.col("n_back").cast("bigint").alias("n_backwards")
    )
    return out.withColumn("passed", (F.col("n_missing") == 0) & (F.col("n_backwards") == 0))


def duplicate_dates(typed: DataFrame) -> DataFrame:
    """Feed dates delivered more than once: rows, files, distinct versions, first file."""
    dated = typed.filter(F.col("as_of_date").isNotNull())
    agg = dated.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("n_versions"),
        F.min("batch_id").alias("first_batch_id"),
    )
    return agg.filter(F.col("n_rows") > 1)


def revision_audit(typed: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Dated rows that re-send a stored date with different values (ignored by first-copy-wins)."""
    dated = typed.filter(F.col("as_of_date").isNotNull())
    joined = with_survivor(dated, hot_rows=hot_rows)
    not_survivor = (F.col("batch_id") != F.col("s_batch_id")) | (F.col("line_no") != F.col("s_line_no"))
    out = joined.filter(not_survivor).withColumn("n_changed", _n_changed())
    return out.filter(F.col("n_changed") > 0).select(
        "batch_id",
        "line_no",
        *KEY,
        F.col("s_batch_id").alias("survivor_batch_id"),
        "n_changed",
        (F.col("total") - F.col("s_total")).alias("total_diff"),
    )


def late_arrivals(typed_with_landed: DataFrame, lag_days: int = 30, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per feed and class, the late rows: landed more than ``lag_days`` after their date.

    Classes: ``late_new`` (the row is its date's survivor), ``late_copy``
    (same eight values as the survivor) and ``late_revision`` (different).
    """
    dated = typed_with_landed.filter(F.col("as_of_date").isNotNull())
    late = dated.filter(F.datediff(utc_date("landed_at"), F.col("as_of_date")) > lag_days)
    joined = with_survivor(dated.drop("landed_at"), late, hot_rows=hot_rows)
    is_survivor = (F.col("batch_id") == F.col("s_batch_id")) & (F.col("line_no") == F.col("s_line_no"))
    cls = (
        F.when(is_survivor, F.lit("late_new"))
        .when(_n_changed() == 0, F.lit("late_copy"))
        .otherwise(F.lit("late_revision"))
    )
    return joined.groupBy("feed_id", cls.alias("class")).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_dates(typed: DataFrame) -> DataFrame:
    """Per feed with a dated row: distinct dates and exact distinct rows.

    Dates are day numbers, so distinct counting uses Spark's bitmap
    aggregates: each (feed, 32768-day bucket) folds into a 4 KiB bitmap with
    map-side combine, and the bit count is exact at sketch cost.
    """
    day = F.unix_date("as_of_date").cast("bigint")
    per_bucket = typed.groupBy("feed_id", F.bitmap_bucket_number(day).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("_bits"),
    )
    per_feed = per_bucket.groupBy("feed_id").agg(
        F.sum(F.when(F.col("_bucket").isNotNull(), F.bitmap_count("_bits")).otherwise(0)).cast("bigint").alias(
            "n_dates_approx"
        ),
        F.sum("_rows").cast("bigint").alias("n_rows"),
    )
    return per_feed.filter(F.col("n_dates_approx") > 0)
