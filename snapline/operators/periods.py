"""Calendars of expected as-of dates, request plans and holes in the history.

A feed publishes one snapshot a week on its own weekday (Monday = 0).  No
holiday calendar is applied: every week is expected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import DEFAULT_CALENDAR_END, KEY
from snapline.functions.calendar import first_on_or_after, next_after, weekly_dates



def _valid_weekday():
    return F.col("as_of_weekday").between(0, 6)


def weekly_calendar(feeds: DataFrame, end: _dt.date = DEFAULT_CALENDAR_END, with_url: bool = False) -> DataFrame:
    """Every as-of date of each feed from its first date through ``end``.

    One row per feed and date on the feed's weekday, both ends inclusive.  A
    feed whose range holds no such date, or with a weekday outside 0-6, has
    no rows.  With ``with_url`` the request URL for that date is added: the
    template with every ``{date}`` replaced by the ISO date.
    """
    start = first_on_or_after("first_date", "as_of_weekday")
    dates = weekly_dates(start, F.lit(end))
    df = feeds.filter(_valid_weekday()).select("feed_id", "url_template", F.explode(dates).alias("as_of_date"))
    if with_url:
        url = F.replace(F.col("url_template"), F.lit("{date}"), F.date_format("as_of_date", "yyyy-MM-dd"))
        return df.select("feed_id", "as_of_date", url.alias("url"))
    return df.select("feed_id", "as_of_date")


def marks(history: DataFrame) -> DataFrame:
    """Latest stored as-of date per feed."""
    return history.groupBy("feed_id").agg(F.max("as_of_date").alias("mark"))


def next_period(history: DataFrame, feeds: DataFrame) -> DataFrame:
    """First as-of date strictly after each feed's latest stored date, on its weekday."""
    reg = feeds.select("feed_id", "as_of_weekday")
    df = marks(history).join(reg, "feed_id", "inner")
    nxt = F.when(_valid_weekday(), next_after("mark", "as_of_weekday"))
    return df.select("feed_id", "mark", nxt.alias("next_date"))


def pending_periods(feed_marks: DataFrame, update_runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Periods due per update run: 7-day steps from the next period after the
    mark through the run's date, inclusive.  None (no error) when nothing is due."""
    reg = feeds.filter(_valid_weekday()).select("feed_id", "as_of_weekday")
    df = update_runs.select("run_id", "feed_id", "run_date").join(feed_marks, "feed_id").join(reg, "feed_id")
    start = next_after("mark", "as_of_weekday")
    return df.select("run_id", "feed_id", F.explode(weekly_dates(start, F.col("run_date"))).alias("as_of_date"))


def backfill_requests(feeds: DataFrame, history: DataFrame, end: _dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Calendar dates (with URLs) that the stored history lacks."""
    cal = weekly_calendar(feeds, end, with_url=True)
    return cal.join(history.select(*KEY), list(KEY), "left_anti")


def gap_report(history: DataFrame, feeds: DataFrame) -> DataFrame:
    """Runs of consecutive missing calendar weeks inside each feed's stored span.

    The calendar runs on the feed's weekday from its least to its greatest
    stored date.  Instead of materialising it, stored dates on the weekday
    ("hits") are ordered per feed together with two sentinels one week
    outside the calendar; every step longer than a week between neighbours
    is a gap.  Work is proportional to the stored rows.
    """
    reg = feeds.filter(_valid_weekday()).select("feed_id", F.col("as_of_weekday").alias("wd"))
    h = history.select(*KEY).join(reg, "feed_id", "inner")
    span = h.groupBy("feed_id").agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"), F.first("wd").alias("wd"))
    c0 = first_on_or_after("lo", "wd")
    c_end = F.date_sub(F.col("hi"), F.pmod(F.weekday("hi") - F.col("wd"), F.lit(7)).cast("int"))
    sentinels = span.select(
        "feed_id", F.explode(F.array(F.date_sub(c0, 7), F.date_add(c_end, 7))).alias("as_of_date")
    )
    hits = h.filter(F.weekday("as_of_date") == F.col("wd")).select(*KEY)
    points = hits.unionByName(sentinels)
    w = Window.partitionBy("feed_id").orderBy("as_of_date")
    steps = points.withColumn("_prev", F.lag("as_of_date").over(w))
    gaps = steps.filter(F.datediff("as_of_date", "_prev") > 7)
    return gaps.select(
        "feed_id",
        F.date_add("_prev", 7).alias("gap_start"),
        F.date_sub("as_of_date", 7).alias("gap_end"),
        (F.datediff("as_of_date", "_prev") / 7 - 1).cast("int").alias("n_missing"),
    )
