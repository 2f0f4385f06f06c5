"""Header, stamping, retry, skip and planning jobs against naive Python versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from snapline.plans import fetching
from tests import bruteforce as bf
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request, data_root):
    return f"{data_root}/{request.param}"


def ok_attempts(tdir):
    return [a for a in bf.attempts(tdir) if a["ok"]]


def test_header_catalog(spark, tdir):
    groups = {}
    for a in ok_attempts(tdir):
        groups.setdefault((a["feed_id"], a["lines"][0]), set()).add(a["attempt_id"])
    expected = []
    for (feed, head), ids in groups.items():
        cells = bf.split_cells(head)
        names = [bf.norm(c) for c in cells]
        expected.append((feed, head, len(ids), names, [c.strip(" ") for c in cells], "as_of_date" in names,
                         "total" in names, [n for n in names if n not in ("as_of_date", "total")]))
    assert_same_rows(rows_of(fetching.header_catalog(spark, tdir)), expected)


def test_stamp_dates(spark, tdir):
    expected = []
    for a in ok_attempts(tdir):
        names = [bf.norm(c) for c in bf.split_cells(a["lines"][0])]
        has = "as_of_date" in names
        for i, line in enumerate(a["lines"][1:], start=1):
            cells = bf.split_cells(line)
            body = None
            if has:
                j = names.index("as_of_date")
                body = bf.iso(cells[j]) if j < len(cells) else None
            upd = body if has else a["requested_date"]
            expected.append((a["attempt_id"], i, a["feed_id"], a["requested_date"], has, body, a["requested_date"], upd,
                             has and body != a["requested_date"]))
    assert_same_rows(rows_of(fetching.stamp_dates(spark, tdir)), expected)


def test_required_columns_and_drift(spark, tdir):
    lacks, drift = [], []
    for a in ok_attempts(tdir):
        names = [bf.norm(c) for c in bf.split_cells(a["lines"][0])]
        if "total" not in names:
            lacks.append((a["attempt_id"], a["feed_id"], a["requested_date"], a["lines"][0]))
        unknown = [n for n in names if n not in bf.ALLOWED]
        repeated = []
        for n in names:
            if names.count(n) > 1 and n not in repeated:
                repeated.append(n)
        if unknown or repeated:
            drift.append((a["attempt_id"], a["feed_id"], a["requested_date"], unknown, repeated))
    assert_same_rows(rows_of(fetching.check_required_columns(spark, tdir)), lacks)
    assert_same_rows(rows_of(fetching.header_drift(spark, tdir)), drift)


def test_retry_profile(spark, tdir):
    raw = bf.load(tdir, "fetch_attempts")
    repeats = (raw.groupby("attempt_id").size() - 1).to_dict()
    first_feed = raw.drop_duplicates("attempt_id").set_index("attempt_id")["feed_id"].to_dict()
    per_feed = {}
    for run, feed, day, status, att, used, wait, last in bf.outcomes(tdir):
        p = per_feed.setdefault(feed, [0, 0, 0, 0, 0, 0, 0, 0.0])
        p[0] += 1
        p[1] += status == "ok"
        p[2] += status != "ok"
        if status == "ok":
            p[2 + att] += 1
        p[7] += wait
    for aid, n in repeats.items():
        per_feed[first_feed[aid]][6] += int(n)
    expected = [(f, *v) for f, v in per_feed.items()]
    assert_same_rows(rows_of(fetching.fetch_retry_profile(spark, tdir)), expected)


def test_unfilled_skips(spark, tdir):
    kind = bf.load(tdir, "fetch_runs").set_index("run_id")["kind"].to_dict()
    state = {}
    for run, feed, day, status, *_ in bf.outcomes(tdir):
        s = state.setdefault((feed, day), {"ok": False, "runs": []})
        s["ok"] |= status == "ok"
        if status == "failed" and kind.get(run) == "update":
            s["runs"].append(run)
    expected = [(f, d, len(s["runs"]), min(s["runs"])) for (f, d), s in state.items() if s["runs"] and not s["ok"]]
    assert_same_rows(rows_of(fetching.unfilled_skips(spark, tdir)), expected)


def test_pending_periods(spark, tdir):
    marks = {}
    for (f, d) in bf.history(tdir):
        marks[f] = max(marks.get(f, d), d)
    feeds = bf.load(tdir, "feeds").set_index("feed_id")["as_of_weekday"].to_dict()
    runs = bf.load(tdir, "fetch_runs")
    expected = []
    for r in runs[runs["kind"] == "update"].to_dict("records"):
        f = r["feed_id"]
        if f not in marks or f not in feeds or not 0 <= feeds[f] <= 6:
            continue
        m = marks[f]
        d = m + dt.timedelta(days=(feeds[f] - m.weekday() + 6) % 7 + 1)
        run_date = r["run_date"] if isinstance(r["run_date"], dt.date) else pd.Timestamp(r["run_date"]).date()
        while d <= run_date:
            expected.append((r["run_id"], f, d))
            d += dt.timedelta(days=7)
    assert_same_rows(rows_of(fetching.pending_periods(spark, tdir)), expected)
