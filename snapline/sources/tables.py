"""Readers for the stored input tables, each with an explicit schema.

Tables live in one folder as ``<folder>/<name>.parquet`` (a file or a folder
of part files).  Reading with a fixed schema means a schema drift upstream is
an error at the scan, not a silent change of types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapline.config import VALUE_COLUMNS

_VALUE_TEXT = ", ".join(f"{c} STRING" for c in VALUE_COLUMNS)

SCHEMAS = {
    "feeds": (
        "feed_id BIGINT, feed_code STRING, feed_name STRING, currency STRING, as_of_weekday INT, "
        "url_template STRING, first_date DATE, anchor_date DATE, created_at TIMESTAMP"
    ),
    "fetch_runs": (
        "run_id BIGINT, feed_id BIGINT, kind STRING, run_date DATE, range_start DATE, range_end DATE, "
        "started_at TIMESTAMP"
    ),
    "fetch_attempts": (
        "attempt_id BIGINT, run_id BIGINT, feed_id BIGINT, requested_date DATE, attempt_no INT, "
        "started_at TIMESTAMP, http_status INT, error STRING, body STRING, elapsed_ms INT"
    ),
    "landing_rows": (
        "batch_id BIGINT, line_no INT, file_name STRING, landed_at TIMESTAMP, feed_id BIGINT, "
        f"as_of_date STRING, {_VALUE_TEXT}"
    ),
    "holdings_long": "feed_id BIGINT, as_of_date STRING, category STRING, amount STRING",
    "markers": "marker_id BIGINT, feed_id BIGINT, marker_date STRING, label STRING",
    "endpoint_replies": "reply_id BIGINT, url STRING, request_no INT, http_status INT, error STRING, body STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def feeds(spark, tables_dir):
    return read_table(spark, tables_dir, "feeds")


def fetch_runs(spark, tables_dir):
    return read_table(spark, tables_dir, "fetch_runs")


def fetch_attempts(spark, tables_dir):
    return read_table(spark, tables_dir, "fetch_attempts")


def landing_rows(spark, tables_dir):
    return read_table(spark, tables_dir, "landing_rows")


def holdings_long(spark, tables_dir):
    return read_table(spark, tables_dir, "holdings_long")


def markers(spark, tables_dir):
    return read_table(spark, tables_dir, "markers")


def endpoint_replies(spark, tables_dir):
    return read_table(spark, tables_dir, "endpoint_replies")
