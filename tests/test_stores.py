"""The CSV store, the merged history, what the fetch log keeps of failed or rejected attempts, and rules for other components."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.operators import ingest, quality
from snapline.plans import fetching, landing
from snapline.plans.common import history
from snapline.sources import fetchlog, outputs
from tests.helpers import assert_same_rows, rows_of

COLUMNS = [*KEY, *VALUE_COLUMNS]


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("first_new_batch", [None, -1, 1 << 40])
def test_csv_store_equals_history_for_every_cut(spark, tables_dir, first_new_batch):
    stored = landing.csv_history_store(spark, tables_dir, first_new_batch)
    assert_same_rows(rows_of(stored), rows_of(history(spark, tables_dir).select(*COLUMNS)))


def test_csv_store_takes_no_row_twice_and_rejects_other_headers(spark, small):
    rows = history(spark, small)
    path = outputs.new_path(spark, "history_csv")
    for _ in range(2):
        landing.append_history_csv(spark, rows, path)
    assert landing.read_history_csv(spark, path).count() == rows.count()
    outputs.append_csv(rows.select(*KEY, *reversed(VALUE_COLUMNS)), path)
    with pytest.raises(Exception, match="header"):
        landing.read_history_csv(spark, path).collect()


def test_merged_history_takes_the_copy_that_arrived_first(spark, small):
    merged = {(r.feed_id, r.as_of_date): r for r in fetching.merged_history(spark, small).collect()}
    batches = spark.read.parquet(os.path.join(small, "landing_rows.parquet")).select("batch_id", "line_no", "landed_at").distinct()
    landed = {(r.feed_id, r.as_of_date): r for r in history(spark, small).join(batches, ["batch_id", "line_no"]).collect()}
    runs = {r.run_id: r.started_at for r in spark.read.parquet(os.path.join(small, "fetch_runs.parquet")).collect()}
    fetched = {(r.feed_id, r.as_of_date): r for r in fetching.incremental_update(spark, small).collect()}
    assert set(merged) == set(landed) | set(fetched)
    for key, row in merged.items():
        a, b = landed.get(key), fetched.get(key)
        from_landing = b is None or a is not None and a.landed_at <= runs[b.run_id]
        taken = a if from_landing else b
        assert row.source == ("landing" if from_landing else "fetch")
        assert [row[c] for c in VALUE_COLUMNS] == [taken[c] for c in VALUE_COLUMNS]
        assert row.agrees == (None if a is None or b is None else all(a[c] == b[c] for c in VALUE_COLUMNS))


# Made-up log lines: a period that fails five times, and a body with an unknown column.
def _log(spark, rows):
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [(i, 1, 7, day, no, status, error, body) for i, (no, status, error, body) in enumerate(rows)],
        "attempt_id long, run_id long, feed_id long, requested_date date, attempt_no int, http_status int, error string, body string",
    )


def test_reason_of_a_late_attempt_is_kept(spark):
    failures = [(1, 500, None, "x"), (2, 500, None, "x"), (3, 500, None, "x"), (4, None, "timeout", None), (5, 200, None, "")]
    assert fetchlog.outcomes(fetchlog.classify(_log(spark, failures + failures))).first().last_reason == "empty"
    answered = failures[:4] + [(5, 200, None, "total\n1\n")]
    row = fetchlog.outcomes(fetchlog.classify(_log(spark, answered))).first()
    assert (row.status, row.attempts, row.last_reason) == ("ok", 5, "error")


def test_quarantine_keeps_the_whole_body(spark):
    log = fetchlog.classify(_log(spark, [(1, 200, None, "total,tips\n1,2\n3,4\n")]))
    row = ingest.rejected_bodies(log).select("lines", F.col("unknown")).first()
    assert (row.lines, row.unknown) == (["total,tips", "1,2", "3,4"], ["tips"])


def test_wide_rules_cover_other_components(spark):
    # Made-up holdings with a component that the stored tables lack.
    day = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([(7, day, 10, -5000, 90000)], "feed_id long, as_of_date date, bills long, tips long, total long")
    typed = rows.select(*KEY, *[F.col(c).cast("decimal(24,2)").alias(c) for c in ("bills", "tips", "total")])
    found = {(r.rule, r.subject) for r in quality.wide_findings(typed, components=("bills", "tips")).collect()}
    assert found == {("negative_component", "tips"), ("reconciliation", None), ("profile", None)}
    row = quality.offending_rows_wide(typed, components=("bills", "tips")).first()
    assert row.rules == ["negative_component", "reconciliation"]
