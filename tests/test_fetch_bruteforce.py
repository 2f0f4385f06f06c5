"""Fetch-log jobs against naive row-by-row Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

from snapline.plans import fetching
from tests import bruteforce as bf
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request, data_root):
    return f"{data_root}/{request.param}"


def _wide(hist):
    return [(f, d, *vals, run) for (f, d), (run, vals) in hist.items()]


def test_fetch_outcomes(spark, tdir):
    assert_same_rows(rows_of(fetching.fetch_outcomes(spark, tdir)), bf.outcomes(tdir))


def test_skipped_periods_are_failed_outcomes(spark, tdir):
    failed = {(r[0], r[1], r[2]): r for r in bf.outcomes(tdir) if r[3] == "failed"}
    got = {(r[0], r[1], r[2]): r for r in rows_of(fetching.skipped_periods(spark, tdir))}
    assert set(got) == set(failed)
    for k, r in got.items():
        assert r[3] == failed[k][4] and r[4] == failed[k][7]


def test_backfill_history(spark, tdir):
    assert_same_rows(rows_of(fetching.backfill_history(spark, tdir)), _wide(bf.history(tdir)))


def test_backfill_rerun_keeps_store_and_adds_missing(spark, tdir):
    cutoff = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    store = bf.history(tdir, runs_filter=lambda r: r["started_at"] < cutoff)
    later = bf.history(tdir, runs_filter=lambda r: r["started_at"] >= cutoff)
    expected = dict(store)
    for k, v in later.items():
        expected.setdefault(k, v)
    got = rows_of(fetching.backfill_rerun(spark, tdir))
    assert_same_rows(got, _wide(expected))


def test_incremental_update(spark, tdir):
    store = bf.history(tdir)
    feeds = {f for f, _ in store}
    expected = dict(store)
    for k, v in bf.history(tdir, kind="update").items():
        if k[0] in feeds:
            expected.setdefault(k, v)
    assert_same_rows(rows_of(fetching.incremental_update(spark, tdir)), _wide(expected))


def test_payload_parse_matches_naive_split(spark, tdir):
    expected = []
    for a in bf.attempts(tdir):
        if not a["ok"]:
            continue
        head = bf.split_cells(a["lines"][0])
        for i, line in enumerate(a["lines"][1:], start=1):
            cells = bf.split_cells(line)
            for p, h in enumerate(head, start=1):
                expected.append((a["attempt_id"], a["feed_id"], a["requested_date"], i, p, h, bf.norm(h),
                                 cells[p - 1] if p - 1 < len(cells) else None))
    assert_same_rows(rows_of(fetching.payload_parse(spark, tdir)), expected)
