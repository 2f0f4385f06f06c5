"""Streams over small landing and fetch-log folders built by the test.

The landing lines and logged responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

from snapline.config import VALUE_COLUMNS
from snapline.operators import history as hist
from snapline.operators import ingest
from snapline.sources import fetchlog
from snapline.sources.tables import SCHEMAS
from snapline.streaming import fetch as fstream
from snapline.streaming import landing as lstream
from snapline.streaming.changelog import write_epoch
from tests.helpers import assert_same_rows, rows_of

LANDED = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
D = dt.date.fromisoformat


def landing_rows(rows):
    """(batch_id, line_no, feed_id, as_of_date, total) with the other cells filled."""
    out = []
    for b, ln, feed, day, total in rows:
        cells = {c: "1" for c in VALUE_COLUMNS}
        cells["total"] = total
        out.append((b, ln, f"landing/{b}.csv", LANDED, feed, day, *[cells[c] for c in VALUE_COLUMNS]))
    return out


def write_file(spark, folder, name, rows):
    spark.createDataFrame(landing_rows(rows), SCHEMAS["landing_rows"]).coalesce(1).write.parquet(f"{folder}/{name}")


FILES = [
    ("f1", [(1, 1, 7, "2025-01-01", "10"), (1, 2, 7, "2025-01-08", "20"), (1, 3, 7, "bad", "1")]),
    ("f2", [(2, 1, 7, "2025-01-08", "99"), (2, 2, 8, " 2025-01-01", "5"), (2, 2, 8, " 2025-01-01", "5")]),
    ("f3", [(3, 1, 7, "2025-01-15", "n/a"), (3, 2, 7, "2024-12-25", "3")]),
]


def test_landing_stream_restart_and_replay(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "landing")
    sinks = lstream.LandingSinks(history=f"{base}/history", quarantine=f"{base}/quarantine",
                                 long=f"{base}/long", findings=f"{base}/findings")
    cp = f"{base}/cp"
    write_file(spark, src, *FILES[0])
    lstream.run_landing_stream(spark, f"{src}/*", sinks, cp, max_files_per_trigger=1)
    for f in FILES[1:]:
        write_file(spark, src, *f)
    lstream.run_landing_stream(spark, f"{src}/*", sinks, cp, max_files_per_trigger=1)

    all_rows = spark.createDataFrame(landing_rows([r for _, rows in FILES for r in rows]), SCHEMAS["landing_rows"])
    batch = hist.landing_history(all_rows)
    view = lstream.history_view(spark, sinks.history)
    before = rows_of(view)
    assert_same_rows(before, rows_of(batch.select(*view.columns)))
    got = {(r[0], r[1].isoformat()): r[9] for r in before}
    assert got[(7, "2025-01-08")] == 20 and got[(7, "2024-12-25")] == 3 and got[(7, "2025-01-15")] is None

    # Replaying the last micro-batch writes no row a second time.
    last = max(int(p.split("=")[1]) for p in os.listdir(sinks.history) if p.startswith("epoch="))
    replay = spark.read.parquet(f"{src}/f3")
    on_disk = {p: spark.read.parquet(p).count() for p in (sinks.history, sinks.long)}
    lstream.LandingIngest(sinks)(replay, last)
    assert {p: spark.read.parquet(p).count() for p in on_disk} == on_disk
    assert_same_rows(rows_of(lstream.history_view(spark, sinks.history)), before)
    assert lstream.long_view(spark, sinks.long).count() == 8 * len(before)
    undated = spark.read.parquet(sinks.quarantine).select("batch_id", "line_no").distinct().count()
    assert undated == 1
    f = {(r.feed_id, r.rule, r.subject): r.n_rows for r in lstream.findings_view(spark, sinks.findings).collect()}
    assert f[(7, "missing_date", None)] == 1 and f[(7, "non_numeric", "total")] == 1 and f[(7, "profile", None)] == 4
    # Each micro-batch writes all findings: those of feeds it does not touch are carried over.
    assert f[(8, "profile", None)] == 1


def test_out_of_order_files_still_keep_the_oldest_copy(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "landing")
    sinks = lstream.LandingSinks(history=f"{base}/history")
    write_file(spark, src, *FILES[1])
    lstream.run_landing_stream(spark, f"{src}/*", sinks, f"{base}/cp", 1)
    write_file(spark, src, *FILES[0])
    lstream.run_landing_stream(spark, f"{src}/*", sinks, f"{base}/cp", 1)
    got = {(r.feed_id, r.as_of_date.isoformat()): r.batch_id for r in lstream.history_view(spark, sinks.history).collect()}
    assert got[(7, "2025-01-08")] == 1


def test_mark_stream_never_decreases(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "landing")
    write_file(spark, src, *FILES[0])
    lstream.run_mark_stream(spark, f"{src}/*", f"{base}/marks", f"{base}/cp", 1)
    write_file(spark, src, *FILES[2])
    lstream.run_mark_stream(spark, f"{src}/*", f"{base}/marks", f"{base}/cp", 1)
    marks = {r.feed_id: r.mark for r in lstream.marks_view(spark, f"{base}/marks").collect()}
    assert marks == {7: dt.date(2025, 1, 15)}


def attempts(rows):
    """(attempt_id, run, feed, day, no, status, error, body), made up for the test."""
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return [(a, r, f, dt.date.fromisoformat(d), n, t, s, e, b, 5) for a, r, f, d, n, s, e, b in rows]


def test_outcome_stream_counts_a_repeated_line_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "log")
    one = [(1, 10, 7, "2025-01-01", 1, None, "timeout", None), (2, 10, 7, "2025-01-01", 2, 200, None, "total\n5\n"),
           (3, 10, 7, "2025-01-08", 1, 503, None, "<html>")]
    again = [one[0], (4, 10, 7, "2025-01-08", 2, 200, None, "total\n")]
    for name, rows in (("a", one), ("b", again)):
        spark.createDataFrame(attempts(rows), SCHEMAS["fetch_attempts"]).coalesce(1).write.parquet(f"{src}/{name}")
        fstream.run_outcome_stream(spark, f"{src}/*", f"{base}/changes", f"{base}/cp", 1)
    got = {r.requested_date.isoformat(): r for r in fstream.outcomes_view(spark, f"{base}/changes").collect()}
    all_rows = spark.createDataFrame(attempts(one + again), SCHEMAS["fetch_attempts"])
    batch = fetchlog.outcomes(fetchlog.classify(all_rows))
    assert_same_rows(rows_of(fstream.outcomes_view(spark, f"{base}/changes")), rows_of(batch))
    assert got["2025-01-01"].attempts == 2 and got["2025-01-01"].wait_seconds == 1.5
    assert got["2025-01-08"].status == "failed" and got["2025-01-08"].last_reason == "no_rows"


def test_backfill_stream_rejected_first_attempt_arriving_late(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "log")
    runs = spark.createDataFrame(
        [(10, 7, "backfill", D("2025-02-01"), None, None, dt.datetime(2025, 2, 1)),
         (11, 7, "backfill", D("2025-03-01"), None, None, dt.datetime(2025, 3, 1))],
        SCHEMAS["fetch_runs"],
    )
    # Run 10: attempt 2 (accepted) is logged first, attempt 1 (rejected header) later.
    later_ok = [(2, 10, 7, "2025-01-01", 2, 200, None, "total\n5\n"), (3, 11, 7, "2025-01-01", 1, 200, None, "total\n9\n")]
    rejected_first = [(1, 10, 7, "2025-01-01", 1, 200, None, "total,extra\n1,2\n")]
    paths = {k: f"{base}/{k}" for k in ("candidates", "history", "rejected")}
    for name, rows in (("a", later_ok), ("b", rejected_first)):
        spark.createDataFrame(attempts(rows), SCHEMAS["fetch_attempts"]).coalesce(1).write.parquet(f"{src}/{name}")
        fstream.run_backfill_stream(spark, f"{src}/*", runs, paths, f"{base}/cp", 1)
    got = [(r.as_of_date, r.total, r.run_id) for r in fstream.backfill_view(spark, paths["history"]).collect()]
    assert got == [(D("2025-01-01"), 9, 11)]
    all_attempts = spark.createDataFrame(attempts(later_ok + rejected_first), SCHEMAS["fetch_attempts"])
    batch = ingest.history_from_fetches(fetchlog.classify(all_attempts), "backfill")
    assert [(r.as_of_date, r.total, r.run_id) for r in batch.collect()] == got


def test_compaction_keeps_every_view(spark):
    from snapline.streaming import changelog

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "landing")
    sinks = lstream.LandingSinks(history=f"{base}/history", quarantine=f"{base}/quarantine",
                                 long=f"{base}/long", findings=f"{base}/findings")
    cp = f"{base}/cp"
    for f in FILES[:2]:
        write_file(spark, src, *f)
    lstream.run_landing_stream(spark, f"{src}/*", sinks, cp, max_files_per_trigger=1)
    last = max(int(p.split("=")[1]) for p in os.listdir(sinks.history) if p.startswith("epoch="))
    changelog.compact(spark, sinks.history, last, lstream.compact_history)
    changelog.compact(spark, sinks.long, last, lstream.compact_history)
    changelog.compact(spark, sinks.findings, last, lstream.compact_findings)
    write_file(spark, src, *FILES[2])
    lstream.run_landing_stream(spark, f"{src}/*", sinks, cp, max_files_per_trigger=1)
    all_rows = spark.createDataFrame(landing_rows([r for _, rows in FILES for r in rows]), SCHEMAS["landing_rows"])
    batch = hist.landing_history(all_rows)
    view = lstream.history_view(spark, sinks.history)
    assert_same_rows(rows_of(view), rows_of(batch.select(*view.columns)))
    assert lstream.long_view(spark, sinks.long).count() == 8 * view.count()
    f = {(r.feed_id, r.rule, r.subject): r.n_rows for r in lstream.findings_view(spark, sinks.findings).collect()}
    assert f[(7, "profile", None)] == 4 and f[(8, "profile", None)] == 1


def test_part_files_of_a_stopped_write_are_not_read(spark):
    from snapline.streaming import changelog

    sink = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sink"
    rows = spark.range(100)
    rows.limit(25).write.parquet(f"{sink}/epoch=0/attempt=0")  # as left by a write that never committed
    assert changelog.read_epochs(spark, sink) is None
    changelog.write_epoch(rows, sink, 0)
    changelog.write_epoch(rows, sink, 0)
    assert changelog.read_epochs(spark, sink).count() == 100


def test_micro_batches_read_only_the_parts_of_the_store_they_touch(spark, monkeypatch):
    """Landing and backfill handlers look up stored rows behind partition filters."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lookups = []

    def spy(module):
        read = module.read_epochs

        def watched(*args, keys=None, **kwargs):
            df = read(*args, keys=keys, **kwargs)
            if df is not None and keys is not None:
                plan = df._jdf.queryExecution().executedPlan().toString()
                lookups.append((module, " ".join(re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)), "FileScan" in plan))
            return df

        monkeypatch.setattr(module, "read_epochs", watched)

    spy(lstream)
    spy(fstream)
    sinks = lstream.LandingSinks(history=f"{base}/history", quarantine=f"{base}/quarantine", long=f"{base}/long", findings=f"{base}/findings")
    days = [["2023-01-04", "2024-01-03"], ["2024-01-03"], ["bad"]]
    for i, batch in enumerate(days):
        rows = landing_rows([(i, n, 7 + n % 2, d, "1") for n, d in enumerate(batch)])
        lstream.LandingIngest(sinks)(spark.createDataFrame(rows, SCHEMAS["landing_rows"]), i)
    assert lstream.history_view(spark, sinks.history).count() == 3
    runs = spark.createDataFrame([(10,)], "run_id bigint")
    backfill = fstream.FetchBackfill(runs, f"{base}/cands", f"{base}/fetched", f"{base}/rejected")
    for i, batch in enumerate([["2023-01-04", "2024-01-03"], ["2024-01-10"]]):
        log = attempts([(i * 10 + n, 10, 7, d, 1, 200, None, "total\n5\n") for n, d in enumerate(batch)])
        backfill(spark.createDataFrame(log, SCHEMAS["fetch_attempts"]), i)
    assert fstream.backfill_view(spark, f"{base}/fetched").count() == 3

    # The batch without a dated row needs no scan at all.
    filters = [(module, found) for module, found, scans in lookups if scans]
    assert all("feed_part" in found for _, found in filters)
    assert {module for module, found in filters if "year" in found} == {lstream, fstream}


def test_a_batch_without_dated_rows_comes_first(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sinks = lstream.LandingSinks(history=f"{base}/history", quarantine=f"{base}/quarantine", long=f"{base}/long", findings=f"{base}/findings")
    for i, day in enumerate(["bad", "2025-01-01"]):
        lstream.LandingIngest(sinks)(spark.createDataFrame(landing_rows([(i, 1, 7, day, "1")]), SCHEMAS["landing_rows"]), i)
    assert lstream.history_view(spark, sinks.history).count() == 1
    assert {r.rule for r in lstream.findings_view(spark, sinks.findings).collect()} >= {"missing_date", "profile"}


def test_a_micro_batch_writes_one_file_to_each_folder(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).selectExpr("id % 4 as feed_id", "date'2020-01-01' + cast(id % 500 as int) as as_of_date", "id")
    write_epoch(rows, str(tmp_path), 0, by_key=True)
    folders = [f.parent for f in tmp_path.glob("epoch=0/**/*.parquet")]
    assert len(folders) == len(set(folders)) == 8


def test_long_rows_of_a_date_stored_twice_come_from_the_first_version(spark, tmp_path):
    schema = "feed_id bigint, as_of_date date, category string, amount decimal(24,2), batch_id bigint, line_no int"
    day = dt.date(2024, 1, 3)
    for epoch, (batch, amount) in enumerate([(5, 50), (2, 20), (9, 90)]):
        rows = [(feed, day, c, Decimal(amount), batch, 1) for feed in (None, 1) for c in ("mbs", "total")]
        rows.append((2, day + dt.timedelta(epoch), "mbs", Decimal(amount), batch, 2))
        write_epoch(spark.createDataFrame(rows, schema), str(tmp_path), epoch, by_key=True)
    got = sorted((str(r.feed_id), r.as_of_date.day, r.category, int(r.amount)) for r in lstream.long_view(spark, str(tmp_path)).collect())
    assert got == [("1", 3, "mbs", 20), ("1", 3, "total", 20), ("2", 3, "mbs", 50), ("2", 4, "mbs", 20), ("2", 5, "mbs", 90),
                   ("None", 3, "mbs", 20), ("None", 3, "total", 20)]
