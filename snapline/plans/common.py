"""Shared inputs of the jobs: the typed wide history and the analytics load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapline.config import VALUE_COLUMNS
from snapline.operators import history as hist
from snapline.sources import tables

TOTAL_ONLY = ("total",)
DATES_ONLY = ()


def history(spark: SparkSession, tables_dir: str, values=VALUE_COLUMNS) -> DataFrame:
    """H: the typed wide history from every landing row (lazy; one aggregation).

    ``values`` limits the amount columns read and carried; the rows are the same.
    """
    return hist.landing_history(tables.landing_rows(spark, tables_dir), values)


def loaded(spark: SparkSession, tables_dir: str, values=VALUE_COLUMNS) -> DataFrame:
    """L: H with missing amounts set to zero, as the reports read it."""
    return hist.load_wide(history(spark, tables_dir, values))


def typed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows with parsed dates and amounts, one per distinct (batch_id, line_no)."""
    return hist.distinct_rows(hist.coerce_landing(tables.landing_rows(spark, tables_dir)))
