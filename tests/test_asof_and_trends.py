"""As-of lookups, phases, unusual weeks, response rules and the export comparison on small cases and by brute force."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapline.config import COMPONENTS, VALUE_COLUMNS
from snapline.operators import asof, quality, reconcile, trends
from snapline.operators.responses import response_findings
from snapline.plans import quality as quality_jobs
from snapline.plans import reports
from snapline.plans.common import loaded
from snapline.sources.fetchlog import classify
from tests.bruteforce import amount, attempts, norm, split_cells
from tests.helpers import assert_same_rows, rows_of

D = dt.date.fromisoformat


def levels(spark, rows):
    """(feed, date, total) with every component a tenth of the total."""
    table = spark.createDataFrame([(f, D(d), t) for f, d, t in rows], "feed_id bigint, as_of_date date, t int")
    return table.select("feed_id", "as_of_date", *[(F.col("t") / 10).cast("decimal(24,2)").alias(c) for c in COMPONENTS],
                        F.col("t").cast("decimal(24,2)").alias("total"))


def test_missing_weeks_repeat_the_last_known_level(spark):
    rows = levels(spark, [(1, "2025-01-01", 10), (1, "2025-01-22", 40), (2, "2025-01-03", 5), (2, "2025-01-16", 6), (3, "2025-01-02", 1)])
    feeds = spark.createDataFrame([(1, "EUR"), (2, "EUR")], "feed_id bigint, currency string")
    got = {(r.currency, str(r.as_of_date)): (r.n_feeds, r.total) for r in asof.group_totals(rows, feeds).collect()}
    assert got == {("EUR", "2025-01-01"): (1, 10), ("EUR", "2025-01-08"): (2, 15), ("EUR", "2025-01-15"): (2, 15), ("EUR", "2025-01-22"): (1, 40)}


def test_markers_use_fewer_rows_where_fewer_exist(spark):
    rows = levels(spark, [(1, f"2025-01-{d:02}", t) for d, t in ((1, 0), (8, 10), (15, 30), (22, 60), (29, 100))])
    shown = spark.createDataFrame([(i, 1, D(d), "m") for i, d in enumerate(("2025-01-01", "2025-01-10", "2025-01-10", "2025-01-29"))],
                                  "marker_id bigint, feed_id bigint, marker_date date, label string")
    got = {r.marker_id: (r.total, r.change_before, r.change_after) for r in asof.marker_impact(shown, rows, n=2).collect()}
    assert got == {0: (0, None, 15.0), 1: (10, 10.0, 25.0), 2: (10, 10.0, 25.0), 3: (100, 35.0, None)}
    with pytest.raises(ValueError):
        asof.marker_impact(shown, rows, n=0)


def test_phases_add_up_to_the_whole_change(spark, medium):
    table = loaded(spark, medium)
    phases = trends.growth_phases(table)
    ends = table.groupBy("feed_id").agg((F.max_by("total", "as_of_date") - F.min_by("total", "as_of_date")).alias("change"))
    added = phases.groupBy("feed_id").agg(F.sum("total_change").alias("added"))
    assert ends.join(added, "feed_id").where("change <> added").count() == 0
    flat = trends.growth_phases(levels(spark, [(1, "2025-01-01", 5), (1, "2025-01-08", 5), (1, "2025-01-15", 9), (2, "2025-01-01", 1)]))
    assert [(r.phase, r.direction, r.n_rows, r.total_change) for r in flat.orderBy("phase").collect()] == [(1, "flat", 1, 0), (2, "growth", 1, 4)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("n,k", [(52, 8), (9, 2)])
def test_unusual_weeks_by_brute_force(spark, data_root, folder, n, k):
    feeds = defaultdict(list)
    for r in loaded(spark, f"{data_root}/{folder}").orderBy("as_of_date").collect():
        feeds[r.feed_id].append(r)
    want = []
    for feed, rows in feeds.items():
        changes = [None] + [b.total - a.total for a, b in zip(rows, rows[1:])]
        for i in range(1, len(rows)):
            recent = [c for c in changes[max(0, i - n) : i] if c is not None]
            if len(recent) < 8:
                continue
            usual = statistics.median(recent)
            spread = statistics.median([abs(c - usual) for c in recent])
            if abs(changes[i] - usual) > k * spread:
                moves = {c: rows[i][c] - rows[i - 1][c] for c in COMPONENTS}
                driver = max(moves, key=lambda c: abs(moves[c]))
                want.append((feed, rows[i].as_of_date, changes[i], float(usual), float(spread), sum(moves.values()), driver if moves[driver] else None))
    assert want
    assert_same_rows(rows_of(reports.unusual_weeks(spark, f"{data_root}/{folder}", n, k)), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_response_rules_by_brute_force(spark, data_root, folder):
    found = defaultdict(list)
    for a in attempts(f"{data_root}/{folder}"):
        if not a["ok"]:
            continue
        names = [norm(c) for c in split_cells(a["lines"][0])]
        if "total" not in names or len(set(names)) < len(names):
            found[a["feed_id"], "bad_header", "fail", None].append(None)
            continue
        for line in a["lines"][1:]:
            cells = dict(zip(names, map(amount, split_cells(line))))
            row = {n: cells.get(n) for n in names if n != "as_of_date"}
            for n, v in row.items():
                if v is None:
                    found[a["feed_id"], "non_numeric", "fail", n].append(None)
                elif v < 0:
                    key = ("negative_total", "fail", None) if n == "total" else ("negative_component", "warn", n)
                    found[(a["feed_id"], *key)].append(v)
            if row["total"] is not None:
                off = abs(sum(v or 0 for n, v in row.items() if n != "total") - row["total"])
                if off > 1000 + Decimal("0.005") * abs(row["total"]):
                    found[a["feed_id"], "reconciliation", "warn", None].append(off)
    worst = {"reconciliation": max, "negative_total": min, "negative_component": min}
    want = [(*k, len(v), worst[k[1]](v) if k[1] in worst else None) for k, v in found.items()]
    assert want
    assert_same_rows(rows_of(quality_jobs.validate_responses(spark, f"{data_root}/{folder}")), want)


def findings(spark, bodies):
    log = spark.createDataFrame([(i, 1, b, 200, None) for i, b in enumerate(bodies)],
                                "attempt_id bigint, feed_id bigint, body string, http_status int, error string")
    return {(r.rule, r.subject): (r.severity, r.n_rows, r.worst) for r in response_findings(classify(log)).collect()}


def test_each_response_rule_in_any_column_order(spark):
    # Response bodies made up for the test.
    bodies = ["As Of Date,Gold,Total\n2025-01-01,-5,-6000\nx,n/a,1\n", "gold,gold,total\n1,1,2\n", "gold\n1\n", "total,tin\n7000,6965\n7000,5964.99\n"]
    turned = ["TOTAL, gold ,as of date\n-6000,-5,2025-01-01\n1,n/a,x\n", "total,GOLD,Gold\n2,1,1\n", " GOLD\n1\n", "Tin,Total\n6965,7000\n5964.99,7000\n"]
    got = findings(spark, bodies)
    assert got == findings(spark, turned) == {
        ("bad_header", None): ("fail", 2, None), ("non_numeric", "gold"): ("fail", 1, None), ("negative_total", None): ("fail", 1, -6000),
        ("negative_component", "gold"): ("warn", 1, -5), ("reconciliation", None): ("warn", 2, 5995),
    }


def test_strict_response_check_names_the_first_failure(spark, small):
    with pytest.raises(quality.ValidationError, match="response check"):
        quality_jobs.validate_responses(spark, small, strict=True)


def test_each_status_of_an_exported_cell(spark):
    stored = levels(spark, [(1, "2025-01-01", 100)]).withColumn("mbs", F.lit(None).cast("decimal(24,2)"))
    rows = [(1, "2025-01-01", c, a) for c, a in (
        (" Total ", "100"), ("bills", "10.001"), ("BILLS", "10"), ("coupons", "10"), ("coupons", "n/a"), ("Agency Debt", "9"), ("mbs", None),
        ("cmbs", "n/a"), ("linkers", "10"), ("linkers", "11"), ("gold", "1"), ("", "1"), (None, "1"), ("_", "1"))]
    rows += [(1, "2025-01-02", "total", "100"), (1, "later", "total", "100")]
    long = spark.createDataFrame(rows, "feed_id bigint, as_of_date string, category string, amount string")
    got = {(r.as_of_date.day, r.category): (r.status, r.n_rows, r.stored_amount)
           for r in reconcile.unconfirmed_cells(reconcile.typed_cells(long), stored).collect()}
    assert got == {
        (1, "coupons"): ("conflict", 2, 10), (1, "linkers"): ("conflict", 2, 10), (1, "agency_debt"): ("different", 1, 10),
        (1, "cmbs"): ("different", 1, 10), (1, "gold"): ("not_stored", 1, None), (1, "_"): ("not_stored", 1, None), (2, "total"): ("not_stored", 1, None),
    }
    assert long.filter(~reconcile.is_placed()).count() == 3


def test_long_files_follow_one_another(spark, medium, tmp_path):
    long = spark.read.parquet(f"{medium}/holdings_long.parquet")
    reconcile.in_order(reconcile.typed_cells(long).repartition(7)).write.parquet(str(tmp_path / "sorted"))
    files = sorted((tmp_path / "sorted").glob("part-*.parquet"))
    rows = [(r.as_of_date, r.category) for f in files for r in spark.read.parquet(str(f)).collect()]
    assert rows == sorted(rows) and len(rows) == long.filter(reconcile.is_placed()).count()
    assert set(VALUE_COLUMNS) <= {c for _, c in rows}
