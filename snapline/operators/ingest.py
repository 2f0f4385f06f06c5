"""History from recorded fetch responses: backfill, rerun and update.

Per period the successful attempt with the least attempt number is used.
Its body is parsed under its own header; a body with unknown or repeated
columns is rejected whole.  Each data line becomes a wide row:

* **backfill** stamps every row with the requested date, overwriting the
  body's own date;
* **update** keeps the body's date when the body has a date column (rows
  whose date cell does not parse are dropped) and adds the requested date
  otherwise.

One row per (feed_id, as_of_date) survives: least run_id, then earliest
line.  Stored rows always beat incoming ones: new rows are anti-joined with
the store and appended, so a rerun adds only missing dates and a repeated
run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.operators.history import keep_first
from snapline.sources import payloads
from snapline.sources.fetchlog import PERIOD

WIDE_FETCH_COLUMNS = [*KEY, *VALUE_COLUMNS, "run_id"]


def runs_of_kind(attempts: DataFrame, runs: DataFrame, kind: str) -> DataFrame:
    """Attempts made by runs of ``kind`` ('backfill' or 'update')."""
    return attempts.join(runs.filter(F.col("kind") == kind).select("run_id"), "run_id", "left_semi")


def chosen_attempts(classified: DataFrame) -> DataFrame:
    """Per period, its successful attempt with the least attempt number (with ``lines``)."""
    ok = classified.filter(F.col("ok")).select(*PERIOD, "attempt_no", "attempt_id", "lines")
    return keep_first(ok, PERIOD, order=("attempt_no", "attempt_id"))


def parsed_rows(chosen: DataFrame, mode: str) -> DataFrame:
    """Wide rows of the chosen bodies, dated by ``mode`` ('backfill' or 'update')."""
    rows = payloads.wide_rows(payloads.with_header(chosen))
    if mode == "backfill":
        date = F.col("requested_date")
    elif mode == "update":
        date = F.when(F.col("has_date_column"), F.col("body_date")).otherwise(F.col("requested_date"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    rows = rows.withColumn("as_of_date", date).filter(F.col("as_of_date").isNotNull())
    return rows.select(*KEY, "run_id", "line_no", *VALUE_COLUMNS)


def first_rows(rows: DataFrame) -> DataFrame:
    """One row per (feed_id, as_of_date): least run_id, then earliest line."""
    kept = keep_first(rows, KEY, order=("run_id", "line_no"))
    return kept.select(*WIDE_FETCH_COLUMNS)


def history_from_fetches(classified: DataFrame, mode: str = "backfill") -> DataFrame:
    """The wide history built from classified attempts of one kind of run."""
    return first_rows(parsed_rows(chosen_attempts(classified), mode))


def only_new(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Incoming rows whose (feed_id, as_of_date) the store lacks."""
    return incoming.join(store.select(*KEY), list(KEY), "left_anti")


def rejected_bodies(classified: DataFrame) -> DataFrame:
    """Successful attempts whose header does not fit the wide schema, with the
    unknown and repeated names and all lines: the quarantine of mismatched bodies."""
    headed = payloads.with_header(classified.filter(F.col("ok")))
    rejected = headed.filter(payloads.is_rejected(F.col("names")))
    unknown, repeated = payloads.drift(F.col("names"))
    return rejected.select("attempt_id", "feed_id", "requested_date", "run_id", "header_line", "lines",
                           unknown.alias("unknown"), repeated.alias("repeated"))
