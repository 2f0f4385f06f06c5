"""The distributed fetcher with a scripted transport (no network is used)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapline.sources import fetchlog, live

# Made-up responses for the test, keyed by the date in the URL.
SCRIPT = {
    "2025-01-01": [(200, "As Of Date, MBS ,Total\n2024-12-31,1,10\n")],
    "2025-01-08": [ConnectionError("reset"), ConnectionError("reset"), (200, "Total,MBS\r\n20,2\r\n")],
    "2025-01-15": [(200, "")] * 3,
    "2025-01-22": [(200, "as_of_date,total\n")] * 3,
    "2025-01-29": [(404, "<html>not found</html>")] * 3,
}


def scripted_transport():
    calls = {}

    def fetch(url, timeout):
        day = url.rsplit("=", 1)[1]
        n = calls.get(day, 0)
        calls[day] = n + 1
        step = SCRIPT[day][n]
        if isinstance(step, Exception):
            raise step
        return step

    return fetch


def no_sleep():
    return lambda seconds: None


def test_fetch_retries_and_skips(spark):
    days = [dt.date.fromisoformat(d) for d in SCRIPT]
    req = spark.createDataFrame([(1, d, f"https://feed.invalid/q?d={d.isoformat()}") for d in days],
                                "feed_id bigint, requested_date date, url string")
    log = live.fetch_periods(req, transport_factory=scripted_transport, sleep_factory=no_sleep, partitions=2)
    log = log.withColumn("run_id", F.lit(1).cast("bigint")).withColumn("attempt_id", F.monotonically_increasing_id())
    out = {r.requested_date.isoformat(): r for r in fetchlog.outcomes(fetchlog.classify(log)).collect()}
    assert out["2025-01-01"].status == "ok" and out["2025-01-01"].attempts == 1
    assert out["2025-01-08"].status == "ok" and out["2025-01-08"].attempts == 3
    assert out["2025-01-08"].wait_seconds == 3.75 and out["2025-01-08"].last_reason == "error"
    assert out["2025-01-15"].status == "failed" and out["2025-01-15"].last_reason == "empty"
    assert out["2025-01-22"].status == "failed" and out["2025-01-22"].last_reason == "no_rows"
    assert out["2025-01-29"].status == "failed" and out["2025-01-29"].last_reason == "http"
    assert log.count() == 1 + 3 + 3 + 3 + 3
