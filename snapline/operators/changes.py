"""Period-over-period change, rolling trend and change since an anchor.

All windows are partitioned by feed and ordered by as-of date over the
deduplicated history, which holds at most one row per feed and day, so a
window partition is bounded by the calendar (about 52 rows a year) no
matter how many copies were landed.  Windows that share one specification
share one exchange and one sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import DEFAULT_ANCHOR, ROLLING_ROWS


def _by_feed(keys=("feed_id",)):
    return Window.partitionBy(*keys).orderBy("as_of_date")


def period_change(wide: DataFrame, keys=("feed_id",)) -> DataFrame:
    """Adds ``change`` = total minus the previous row's total (null on the first row).

    The previous row is the previous stored date, so a missing week gives one
    larger change.  Exact decimal arithmetic.
    """
    return wide.withColumn("change", F.col("total") - F.lag("total").over(_by_feed(keys)))


def rolling_change(changed: DataFrame, n: int = ROLLING_ROWS, keys=("feed_id",)) -> DataFrame:
    """Adds ``rolling_change``: mean of the non-null changes in the current and
    ``n - 1`` previous rows (rows, not days), as double; null when all are null.

    The mean is the exact decimal sum divided by the count, converted last.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = _by_feed(keys).rowsBetween(-(n - 1), 0)
    return changed.withColumn(
        "rolling_change",
        F.try_divide(F.sum("change").over(w).cast("double"), F.count("change").over(w).cast("double")),
    )


def weekly_change_report(wide: DataFrame, n: int = ROLLING_ROWS, keys=("feed_id",)) -> DataFrame:
    """Full history of weekly change in total and its ``n``-row rolling mean, as doubles."""
    df = rolling_change(period_change(wide, keys), n, keys)
    return df.select(
        *keys, "as_of_date", F.col("change").cast("double").alias("change"), "rolling_change"
    )


def with_anchor(wide: DataFrame, feeds: DataFrame | None, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Adds ``anchor``: the feed's anchor_date, else ``default`` (also for unregistered feeds).

    The registry holds one row per feed; Spark's adaptive planner broadcasts
    it when its measured size is small and shuffles it otherwise.
    """
    if feeds is None:
        return wide.withColumn("anchor", F.lit(default))
    reg = feeds.select("feed_id", F.col("anchor_date").alias("_anchor"))
    return wide.join(reg, "feed_id", "left").withColumn(
        "anchor", F.coalesce(F.col("_anchor"), F.lit(default))
    ).drop("_anchor")


def resolve_anchor(wide: DataFrame, feeds: DataFrame | None, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Per feed: anchor, effective_anchor and heading_date.

    effective_anchor is the first stored date on or after the anchor, else the
    feed's first date.  heading_date is the later of the anchor and the first
    date; the two differ when the anchor falls between weekly dates.
    """
    df = with_anchor(wide.select("feed_id", "as_of_date"), feeds, default)
    agg = df.groupBy("feed_id").agg(
        F.first("anchor").alias("anchor"),
        F.min(F.when(F.col("as_of_date") >= F.col("anchor"), F.col("as_of_date"))).alias("_late"),
        F.min("as_of_date").alias("_first"),
    )
    return agg.select(
        "feed_id",
        "anchor",
        F.coalesce("_late", "_first").alias("effective_anchor"),
        F.greatest("anchor", "_first").alias("heading_date"),
    )


def since_anchor(wide: DataFrame, feeds: DataFrame | None, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Rows on or after the feed's anchor; all the feed's rows when none is that late.

    The effective anchor is a per-feed window minimum over the same
    partitioning the later rebase uses, so no extra shuffle is needed.
    """
    df = with_anchor(wide, feeds, default)
    feed = Window.partitionBy("feed_id")
    late = F.min(F.when(F.col("as_of_date") >= F.col("anchor"), F.col("as_of_date"))).over(feed)
    eff = F.coalesce(late, F.min("as_of_date").over(feed))
    return df.withColumn("_eff", eff).filter(F.col("as_of_date") >= F.col("_eff")).drop("_eff", "anchor")


def change_since_anchor(wide: DataFrame, feeds: DataFrame | None, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Rebase: total minus the total on the feed's effective anchor row (0 there).

    Adds ``anchor_date`` (the effective anchor) and ``cumulative_change``.
    Equals the running sum of period changes after the anchor row.
    """
    kept = since_anchor(wide, feeds, default)
    feed = Window.partitionBy("feed_id")
    return kept.withColumn("anchor_date", F.min("as_of_date").over(feed)).withColumn(
        "cumulative_change", F.col("total") - F.min_by("total", "as_of_date").over(feed)
    )


def component_change(wide: DataFrame, values=None, keys=("feed_id",)) -> DataFrame:
    """Long rows (category, amount, change): each value column's change from the
    previous stored row of the same feed, null on the first row.

    The component changes of a row add up to the change of the component sum,
    so comparing them with the total's change shows which holdings moved it.
    All lags share one window, so the wide table is shuffled once.
    """
    from snapline.config import VALUE_COLUMNS

    values = [c for c in (values or VALUE_COLUMNS) if c in wide.columns]
    w = _by_feed(keys)
    lagged = wide.select(*keys, "as_of_date", *values, *[(F.col(c) - F.lag(c).over(w)).alias(f"_d_{c}") for c in values])
    entries = [
        F.struct(F.lit(c).alias("category"), F.col(c).alias("amount"), F.col(f"_d_{c}").alias("change"))
        for c in values
    ]
    return lagged.select(*keys, "as_of_date", F.inline(F.array(*entries)))
