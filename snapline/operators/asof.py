"""Levels as they stood on a date, and what changed around it.

Feeds publish on different weekdays and miss weeks, so dates are matched to the
latest row on or before them.  No feed's history is joined to every date: each
row covers the days until the next one, and lookups take one pass over a
feed's rows and its distinct dates, both bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import DEFAULT_WEEKDAY, ROLLING_ROWS, VALUE_COLUMNS
from snapline.functions.calendar import first_on_or_after, weekly_dates
from snapline.operators.changes import period_change


def carried_forward(loaded: DataFrame, weekday: int = DEFAULT_WEEKDAY) -> DataFrame:
    """Each feed's levels on every ``weekday`` from its first to its last date.

    A week without a row repeats the last known one.
    """
    following = F.lead("as_of_date").over(Window.partitionBy("feed_id").orderBy("as_of_date"))
    covered = loaded.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("as_of_date")))
    days = weekly_dates(first_on_or_after("as_of_date", weekday), "until")
    values = [c for c in loaded.columns if c not in ("feed_id", "as_of_date")]
    return covered.select("feed_id", F.explode(days).alias("as_of_date"), *values)


def group_totals(loaded: DataFrame, feeds: DataFrame, weekday: int = DEFAULT_WEEKDAY) -> DataFrame:
    """Levels of all feeds added up per currency and ``weekday``, with the number of feeds.

    Feeds without a currency, or missing from the registry, form one group
    whose currency is null.  Levels are never added up over time.
    """
    levels = carried_forward(loaded, weekday).join(feeds.select("feed_id", "currency"), "feed_id", "left")
    return levels.groupBy("currency", "as_of_date").agg(
        F.count("*").alias("n_feeds"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in VALUE_COLUMNS]
    )


def latest_rows(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """For each (feed_id, on_date) in ``dates``, the feed's row with the greatest as_of_date on or before it.

    Repeated dates count once; dates before a feed's first row are left out.
    """
    values = [c for c in rows.columns if c != "feed_id"]
    known = rows.select("feed_id", F.col("as_of_date").alias("on_date"), F.lit(False).alias("asked"), F.struct(*values).alias("row"))
    asked = dates.select("feed_id", "on_date").distinct().withColumn("asked", F.lit(True))
    in_order = Window.partitionBy("feed_id").orderBy("on_date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = known.unionByName(asked, allowMissingColumns=True).withColumn("row", F.last("row", ignorenulls=True).over(in_order))
    return found.filter(F.col("asked") & F.col("row").isNotNull()).select("feed_id", "on_date", "row.*")


def marker_impact(shown: DataFrame, loaded: DataFrame, n: int = ROLLING_ROWS) -> DataFrame:
    """How fast each feed changed just before and just after each marker.

    ``shown`` holds the markers within a feed's span (marker_id, feed_id,
    marker_date, label).  The means cover the changes on the last ``n`` rows up
    to the marker's date and on the first ``n`` after it, fewer where fewer exist.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    ordered = Window.partitionBy("feed_id").orderBy("as_of_date")

    def mean(first: int, last: int):
        near = ordered.rowsBetween(first, last)
        return F.try_divide(F.sum("change").over(near).cast("double"), F.count("change").over(near).cast("double"))

    speeds = period_change(loaded.select("feed_id", "as_of_date", "total")).select(
        "feed_id", "as_of_date", "total", mean(1 - n, 0).alias("change_before"), mean(1, n).alias("change_after")
    )
    found = latest_rows(speeds, shown.select("feed_id", F.col("marker_date").alias("on_date")))
    found = found.withColumnRenamed("on_date", "marker_date")
    return shown.join(found, ["feed_id", "marker_date"]).select(
        "marker_id", "feed_id", "marker_date", "label", "total", "change_before", "change_after"
    )
