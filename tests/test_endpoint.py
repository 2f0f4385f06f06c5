"""Asking the endpoint: recorded replies, filling holes, taking over revisions.

All replies are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.operators.periods import weekly_calendar
from snapline.plans import endpoint as jobs
from snapline.sources import endpoint, outputs, tables
from snapline.sources.tables import SCHEMAS
from snapline.streaming import live
from tests.bruteforce import read_rows

D = dt.date.fromisoformat
GOOD, OTHER, WRONG = "Total,MBS\n10,1\n99,9\n", "as of date, total \n2024-01-01,20\n", "total,extra\n1,2\n"
FAIL = (503, None, "<html>")


def replies_table(spark, answers):
    """``answers``: per URL the (status, error, body) of request 1, 2 and so on."""
    rows = [(i * 100 + n, url, n, *reply) for i, (url, each) in enumerate(answers.items()) for n, reply in enumerate(each, 1)]
    return spark.createDataFrame(rows, SCHEMAS["endpoint_replies"])


def requests_table(spark, days):
    return spark.createDataFrame([(1, D(d), f"u/{d}") for d in days], "feed_id bigint, requested_date date, url string")


def tries(log):
    return sorted((str(r.requested_date), r.attempt_no, r.http_status, r.error is not None) for r in log.collect())


def test_each_request_gets_the_next_reply(spark):
    days = ["2025-01-01", "2025-01-08", "2025-01-15", "2025-01-22"]
    replies = replies_table(spark, {
        "u/2025-01-01": [(200, None, GOOD), (200, None, OTHER)],
        "u/2025-01-08": [FAIL, (None, "reset", None), (200, None, "total\n"), (200, None, GOOD)],
        "u/2025-01-15": [FAIL],
    })
    first = endpoint.store_answers(spark, requests_table(spark, days), endpoint.replay(replies))
    none = [(None, True)] * 3
    assert tries(first) == [
        ("2025-01-01", 1, 200, False),
        ("2025-01-08", 1, 503, False), ("2025-01-08", 2, None, True), ("2025-01-08", 3, 200, False),
        ("2025-01-15", 1, 503, False), ("2025-01-15", 2, None, True), ("2025-01-15", 3, None, True),
        *[("2025-01-22", i, *e) for i, e in enumerate(none, 1)],
    ]
    later = endpoint.store_answers(spark, requests_table(spark, days[:2]), endpoint.replay(replies, earlier=first))
    assert tries(later) == [("2025-01-01", 1, 200, False), ("2025-01-08", 1, 200, False)]


@pytest.fixture
def feeds(spark):
    now = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(1, "A", "a", None, 2, "u/{date}", D("2025-01-01"), None, now)], SCHEMAS["feeds"])


def wide(spark, rows):
    """(feed, date, mbs, total) with the other amounts null."""
    table = spark.createDataFrame([(f, D(d), m, t) for f, d, m, t in rows], "feed_id bigint, as_of_date date, mbs string, total string")
    return table.select(*KEY, *[(F.col(c) if c in ("mbs", "total") else F.lit(None)).cast("decimal(24,2)").alias(c) for c in VALUE_COLUMNS])


def test_fill_asks_again_only_for_what_is_missing(spark, feeds):
    stored = wide(spark, [(1, "2025-01-08", "5", "6"), (9, "2025-01-09", None, "7")]).withColumn("source", F.lit("landing"))
    replies = replies_table(spark, {
        "u/2025-01-01": [(200, None, GOOD)],
        "u/2025-01-08": [(200, None, OTHER)],
        "u/2025-01-15": [FAIL, FAIL, FAIL, (200, None, OTHER)],
        "u/2025-01-22": [(200, None, WRONG), (200, None, GOOD)],
    })
    end = D("2025-01-29")
    one = jobs.fill_history(spark, feeds, stored, endpoint.replay(replies), end)
    history = spark.read.parquet(one["history"])
    got = {(r.feed_id, str(r.as_of_date)): (r.mbs, r.total, r.source) for r in history.collect()}
    assert got == {(1, "2025-01-01"): (1, 10, "endpoint"), (1, "2025-01-08"): (5, 6, "landing"), (9, "2025-01-09"): (None, 7, "landing")}
    missing = {str(r.requested_date): r.last_reason for r in spark.read.parquet(one["missing"]).collect()}
    assert missing == {"2025-01-15": "http", "2025-01-22": "rejected", "2025-01-29": "error"}
    assert [r.unknown for r in spark.read.parquet(one["rejected"]).collect()] == [["extra"]]

    two = jobs.fill_history(spark, feeds, history, endpoint.replay(replies, earlier=one["log"]), end)
    assert {r[0] for r in tries(two["log"])} == set(missing)
    again = spark.read.parquet(two["history"])
    assert again.count() == 5 and again.exceptAll(history).count() == 2
    assert {str(r.requested_date) for r in spark.read.parquet(two["missing"]).collect()} == {"2025-01-29"}


def test_refresh_takes_over_revisions_and_loses_nothing(spark, feeds):
    stored = wide(spark, [(1, "2025-01-01", "1", "10"), (1, "2025-01-08", None, "11"), (1, "2025-01-15", "3", "12"),
                          (1, "2025-01-22", "4", "13"), (1, "2025-01-29", "4", "14"), (9, "2025-01-01", None, None)])
    replies = replies_table(spark, {
        "u/2025-01-01": [(200, None, GOOD)] * 2, "u/2025-01-08": [(200, None, GOOD)] * 2,
        "u/2025-01-15": [(200, None, OTHER)] * 2, "u/2025-01-22": [(200, None, WRONG)] * 2,
    })
    done = jobs.refresh_history(spark, feeds, stored, endpoint.replay(replies))
    history = spark.read.parquet(done["history"])
    got = {(r.feed_id, str(r.as_of_date)): (r.mbs, r.total, r.status) for r in history.collect()}
    assert got == {
        (1, "2025-01-01"): (1, 10, "same"), (1, "2025-01-08"): (1, 10, "revised"), (1, "2025-01-15"): (3, 12, "kept"),
        (1, "2025-01-22"): (4, 13, "kept"), (1, "2025-01-29"): (4, 14, "kept"), (9, "2025-01-01"): (None, None, "kept"),
    }
    again = jobs.refresh_history(spark, feeds, history.drop("status"), endpoint.replay(replies))
    assert spark.read.parquet(again["history"]).where("status = 'revised'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filled_weeks_equal_a_plain_reading_of_the_replies(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    filled = jobs.fill_missing_weeks(spark, base)
    assert filled.count() == filled.select(*KEY).distinct().count()
    stored = {(r.feed_id, r.as_of_date) for r in filled.where("source = 'landing'").collect()}
    by_url = {}
    for r in tables.endpoint_replies(spark, base).collect():
        by_url.setdefault(r.url, {})[r.request_no] = r
    expected = {}
    for r in weekly_calendar(tables.feeds(spark, base), with_url=True).collect():
        if (r.feed_id, r.as_of_date) not in stored:
            for n in (1, 2, 3):
                reply = by_url.get(r.url, {}).get(n)
                lines = [x for x in (reply.body or "").split("\n") if x.strip()] if reply else []
                if reply and reply.error is None and reply.http_status and reply.http_status // 100 == 2 and len(lines) > 1:
                    if (rows := read_rows(reply.body)) is not None:
                        expected[r.feed_id, r.as_of_date] = rows[0]
                    break
    got = {(r.feed_id, r.as_of_date): tuple(r[c] for c in VALUE_COLUMNS) for r in filled.where("source = 'endpoint'").collect()}
    assert got and got == {k: tuple(None if v is None else Decimal(v) for v in row) for k, row in expected.items()}


def test_due_periods_follow_the_latest_run(spark, small):
    last = {r.feed_id: r.d for r in tables.fetch_runs(spark, small).groupBy("feed_id").agg(F.max("run_date").alias("d")).collect()}
    calendar = {(r.feed_id, r.as_of_date) for r in weekly_calendar(tables.feeds(spark, small), D("2026-12-31")).collect()}
    want = {(f, d) for f, d in calendar if f not in last or d > last[f]}
    assert {(r.feed_id, r.requested_date) for r in jobs.due_periods(spark, small, D("2026-12-31")).collect()} == want


def test_an_unreadable_store_is_an_error(spark, tmp_path):
    assert outputs.read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "part.parquet").write_text("made-up damage: not a Parquet file")
    with pytest.raises(Exception):
        outputs.read_if_written(spark, str(tmp_path / "store"))


def test_stream_asks_for_no_date_twice(spark, tmp_path):
    days = ["2025-01-01", "2025-01-08", "2025-01-15", "2025-01-22", "2025-01-29"]
    replies = replies_table(spark, {
        "u/2025-01-01": [(200, None, GOOD)],
        "u/2025-01-08": [(200, None, "as of date,total\n2025-01-07,8\n2025-01-15,9\n")],
        "u/2025-01-15": [(200, None, "as of date,total\n2025-01-15,15\n")],
        "u/2025-01-22": [(200, None, WRONG)],
    })
    due = requests_table(spark, days)
    stored = wide(spark, [(1, "2025-01-01", "5", "6")])
    asked = []

    def ask(requests):
        asked.extend(str(r.requested_date) for r in requests.collect())
        return endpoint.replay(replies)(requests)

    def follow(name, last_days, step):
        sinks = live.LiveSinks(*(str(tmp_path / name / s) for s in ("answers", "rejected", "rows")))
        for last in last_days:  # each is a restart from the checkpoint
            live.run_live_updates(spark, due, ask, sinks, str(tmp_path / name / "checkpoint"), D(days[0]), D(last), step)
        return sinks

    sinks = follow("steps", ["2025-01-10", "2025-01-10", "2025-01-31"], 7)
    assert asked == days
    history = live.live_history(spark, sinks, stored)
    got = {str(r.as_of_date): (r.total, r.source) for r in history.collect()}
    assert got == {"2025-01-01": (6, "backfill"), "2025-01-07": (8, "endpoint"), "2025-01-15": (9, "endpoint")}
    assert {str(r.requested_date): r.last_reason for r in live.skipped_periods(spark, sinks).collect()} == {"2025-01-29": "error"}

    once = live.live_history(spark, follow("once", ["2025-01-31"], 99), stored)
    assert once.exceptAll(history).count() == history.exceptAll(once).count() == 0

    # A replayed micro-batch finds its answers stored.
    batch = spark.createDataFrame([(D(days[0]),)], "day date")
    live.LiveUpdates(due, endpoint.replay(replies_table(spark, {"u/2025-01-01": [FAIL]})), sinks)(batch, 0)
    assert live.live_history(spark, sinks, stored).exceptAll(history).count() == 0
