"""Calendar jobs: expected dates, request URLs, backfill plans and gaps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from snapline.config import DEFAULT_CALENDAR_END
from snapline.operators import periods
from snapline.plans.common import DATES_ONLY, history
from snapline.sources import tables


def weekly_calendar(spark: SparkSession, tables_dir: str, end: _dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Every expected as-of date of each feed from its first date through ``end``."""
    return periods.weekly_calendar(tables.feeds(spark, tables_dir), end)


def request_urls(spark: SparkSession, tables_dir: str, end: _dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """The request URL for every calendar date of every feed."""
    return periods.weekly_calendar(tables.feeds(spark, tables_dir), end, with_url=True)


def backfill_requests(spark: SparkSession, tables_dir: str, end: _dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Calendar dates the stored history lacks, with their request URLs."""
    return periods.backfill_requests(tables.feeds(spark, tables_dir), history(spark, tables_dir, DATES_ONLY), end)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing calendar weeks inside each feed's stored span."""
    return periods.gap_report(history(spark, tables_dir, DATES_ONLY), tables.feeds(spark, tables_dir))
