"""Typed, deduplicated wide history built from landing rows.

Landing rows are CSV lines dropped in a landing folder: every cell is text,
files are landed again, weeks are re-sent with revised values and exact
copies occur.  The history keeps, per feed and as-of date, the **oldest**
copy in ingest order ``(batch_id, line_no)``: a revision never replaces what
was stored first.

The survivor is picked with one ``min(struct(batch_id, line_no, ...))``
aggregation.  Spark runs it as a partial aggregate before the shuffle and a
final one after, so a hot key (one feed and date re-delivered millions of
times) is combined on each mapper and only one row per key and map task
crosses the network.  A window ``row_number`` would instead pull every copy
of a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.functions.parse import amount, iso_date

ORDER = ("batch_id", "line_no")
VERSION_BLOCK = 4096  # batch ids whose copies of a date are merged before the whole date is looked at


def coerce_landing(landing: DataFrame, extra: tuple[str, ...] = (), values=VALUE_COLUMNS) -> DataFrame:
    """Convert landing cells to types: as_of_date to a date, amounts to decimals.

    Unparseable cells become null.  Lineage columns (and ``extra`` ones) are
    kept; no row is removed (exact copies included).  Only the ``values``
    columns are converted, so a job that needs the total alone reads five
    landing columns.
    """
    return landing.select(
        "batch_id",
        "line_no",
        *extra,
        "feed_id",
        iso_date("as_of_date").alias("as_of_date"),
        *[amount(c).alias(c) for c in values],
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact copies.  Landing copies agree on every column, so grouping by
    the whole row keeps one of each (a hash aggregate with map-side combine)."""
    return df.distinct()


def keep_first(df: DataFrame, keys: tuple[str, ...] | list[str], order: tuple[str, ...] = ORDER) -> DataFrame:
    """Keep, per ``keys``, the whole row with the least ``order`` tuple.

    The survivor's nulls are not filled from other copies.  Rows whose order
    columns tie are copies, so the result does not depend on partitioning or
    input order; applying it to its own output changes nothing.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]  # equal within a key, so of no use in choosing
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not order and not rest:
        return df.select(*keys).distinct()
    survivor = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_s")
    return df.groupBy(*keys).agg(survivor).select(*keys, *[F.col(f"_s.{c}").alias(c) for c in (*order, *rest)])


def landing_history(landing: DataFrame, values=VALUE_COLUMNS) -> DataFrame:
    """The typed wide history H: one row per (feed_id, as_of_date).

    Rows without a parseable date are left out (see :func:`undated_rows`).
    Columns: feed_id, as_of_date, the ``values`` columns (default all eight),
    batch_id, line_no.  The survivor depends only on (batch_id, line_no), so
    building H over fewer value columns gives the same rows, narrower.
    """
    typed = coerce_landing(landing, values=values).filter(F.col("as_of_date").isNotNull())
    h = keep_first(typed, KEY)
    return h.select(*KEY, *values, *ORDER)


def undated_rows(landing: DataFrame) -> DataFrame:
    """Landing rows (one per distinct batch_id, line_no) whose date does not parse."""
    return distinct_rows(landing.filter(iso_date("as_of_date").isNull()))


def _merge_runs(rows: DataFrame, block: Column) -> DataFrame:
    """Merge neighbours with equal amounts, in ingest order within each date's ``block``."""
    ordered = Window.partitionBy(*KEY, "block").orderBy(*ORDER)
    amounts = F.struct(*VALUE_COLUMNS)
    marked = rows.withColumn("block", block).withColumn("starts", (~F.lag(amounts).over(ordered).eqNullSafe(amounts)).cast("int"))
    runs = marked.withColumn("run", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = runs.groupBy(*KEY, "block", "run").agg(
        F.min(F.struct(*ORDER, "landed_at", *VALUE_COLUMNS)).alias("first"), F.sum("n_rows").alias("n_rows")
    )
    return merged.select(*KEY, "first.*", "n_rows")


def version_history(landing: DataFrame) -> DataFrame:
    """Every revision of each feed and date, numbered from 1 in ingest order.

    A version ends when a row with other amounts lands; going back to earlier
    amounts starts a new one.  ``valid_from`` and ``valid_to`` are the landing
    times of its first row and of the next version's, null for the last.

    Copies are merged within blocks of files first, so a date that lands
    unchanged in very many files reaches its last task as one row per block.
    """
    typed = coerce_landing(landing, extra=("landed_at",)).filter(F.col("as_of_date").isNotNull())
    rows = distinct_rows(typed).withColumn("n_rows", F.lit(1).cast("bigint"))
    versions = _merge_runs(_merge_runs(rows, F.floor(F.col("batch_id") / VERSION_BLOCK)), F.lit(0))
    ordered = Window.partitionBy(*KEY).orderBy(*ORDER)
    return versions.select(
        *KEY, F.row_number().over(ordered).alias("version"), *VALUE_COLUMNS, "n_rows",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(ordered).alias("valid_to"),
    )


def load_wide(history: DataFrame) -> DataFrame:
    """The analytics load L: H with every missing amount, total included, set to 0.

    Negative values stay; no further deduplication.  A blank total therefore
    shows as a drop to zero in the change reports, as in the source data.
    """
    values = [c for c in VALUE_COLUMNS if c in history.columns]
    return history.select(*KEY, *[F.coalesce(F.col(c), F.lit(0).cast(history.schema[c].dataType)).alias(c) for c in values])


def dedupe_keep_first(landing: DataFrame, keys: tuple[str, ...] | list[str] = KEY) -> DataFrame:
    """Keep the first whole landing row per ``keys`` in ingest order, cells as text.

    Names in ``keys`` that are not columns are ignored; an error is raised if
    none remain.  When ``as_of_date`` is a key it is matched as a parsed date
    and rows without one are left out; the output carries the parsed date.
    """
    present = [k for k in keys if k in landing.columns]
    if not present:
        raise ValueError(f"none of the dedupe keys {list(keys)} is a column")
    df = landing
    if "as_of_date" in present:
        df = df.withColumn("as_of_date", iso_date("as_of_date")).filter(F.col("as_of_date").isNotNull())
    kept = keep_first(df, present)
    return kept.select(*landing.columns)
