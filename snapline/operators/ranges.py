"""Trailing windows, zoom presets and marker visibility.

Cutoffs follow each feed's own latest date, not today, so a report over
old data still shows its last years.  ``add_months`` moves a day that does
not exist in the target month to that month's last day
(2024-02-29 minus five years is 2019-02-28).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import DEFAULT_ANCHOR, TRAILING_YEARS
from snapline.functions.parse import iso_date_or_datetime

PRESETS = (("6m", 6), ("1y", 12), ("2y", 24), ("all", None))


def trailing_years(wide: DataFrame, years: int = TRAILING_YEARS, keys=("feed_id",)) -> DataFrame:
    """Rows with as_of_date >= the feed's latest date minus ``years`` calendar years."""
    latest = F.max("as_of_date").over(Window.partitionBy(*keys))
    df = wide.withColumn("_latest", latest)
    return df.filter(F.col("as_of_date") >= F.add_months(F.col("_latest"), -12 * years)).drop("_latest")


def range_presets(changed: DataFrame, presets=PRESETS, keys=("feed_id",)) -> DataFrame:
    """One copy of each row per zoom preset whose span holds it.

    Apply after window calculations, so a row's change is the same in every
    preset.  ``presets`` is a sequence of (name, months); months None keeps all.
    """
    latest = F.max("as_of_date").over(Window.partitionBy(*keys))
    options = F.array(
        *[F.struct(F.lit(name).alias("preset"), F.lit(months).cast("int").alias("months")) for name, months in presets]
    )
    df = changed.withColumn("_latest", latest).withColumn("_p", F.explode(options))
    keep = F.col("_p.months").isNull() | (
        F.col("as_of_date") >= F.add_months(F.col("_latest"), -F.col("_p.months"))
    )
    return df.filter(keep).withColumn("preset", F.col("_p.preset")).drop("_p", "_latest")


def date_span(wide: DataFrame, keys=("feed_id",)) -> DataFrame:
    """Per feed: least and greatest as_of_date (``lo``, ``hi``) and the row count."""
    return wide.groupBy(*keys).agg(
        F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"), F.count(F.lit(1)).alias("n_rows")
    )


# Markers without a feed are broadcast to the per-feed spans when there are
# at most this many; beyond it the pairs come from a distributed product.
BROADCAST_GLOBAL_MARKERS = 100_000


def marker_in_range(markers: DataFrame, history: DataFrame,
                    broadcast_rows: int = BROADCAST_GLOBAL_MARKERS) -> DataFrame:
    """For each marker and feed it applies to: its parsed date and whether it is shown.

    A marker with a null feed_id applies to every feed of the history.  It is
    shown when its date parses and lies within the feed's stored span, both
    ends inclusive.  Per-feed markers join on feed_id.  The global markers
    pair with every per-feed span (one row per feed), which is the output
    itself; they are counted first and broadcast only when at most
    ``broadcast_rows``, otherwise Spark forms the product partition by
    partition without copying either side whole.
    """
    span = date_span(history).select("feed_id", "lo", "hi")
    m = markers.select("marker_id", "feed_id", iso_date_or_datetime("marker_date").alias("marker_date"), "label")
    own = m.filter(F.col("feed_id").isNotNull()).join(span, "feed_id", "inner")
    glob = m.filter(F.col("feed_id").isNull()).drop("feed_id")
    if glob.count() <= broadcast_rows:
        every = span.join(F.broadcast(glob), how="cross")
    else:
        every = glob.crossJoin(span)
    both = own.unionByName(every)
    shown = F.coalesce(F.col("marker_date").between(F.col("lo"), F.col("hi")), F.lit(False))
    return both.select("marker_id", "feed_id", "marker_date", "label", shown.alias("shown"))


def total_report(wide: DataFrame, feeds: DataFrame | None, years: int = TRAILING_YEARS,
                 default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Trailing-years total per feed with its anchor marker and whether it is in range."""
    rows = trailing_years(wide, years)
    if feeds is not None:
        reg = feeds.select("feed_id", F.col("anchor_date").alias("_a"))
        rows = rows.join(reg, "feed_id", "left")
    else:
        rows = rows.withColumn("_a", F.lit(None).cast("date"))
    feed = Window.partitionBy("feed_id")
    anchor = F.coalesce(F.col("_a"), F.lit(default))
    rows = rows.withColumn("marker_date", anchor)
    shown = F.col("marker_date").between(F.min("as_of_date").over(feed), F.max("as_of_date").over(feed))
    return rows.select(
        "feed_id",
        "as_of_date",
        F.col("total").cast("double").alias("total"),
        "marker_date",
        F.coalesce(shown, F.lit(False)).alias("marker_shown"),
    )
