"""Operators on small hand-built inputs with hand-derived results.

Every feed, date and amount below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapline.config import VALUE_COLUMNS
from snapline.functions.calendar import first_on_or_after, next_after, weekly_dates
from snapline.functions.parse import iso_date
from snapline.functions.text import category_label, csv_cells, is_total, python_title
from snapline.operators import changes, composition, history, periods, quality, ranges

D = dt.date.fromisoformat
COLS = ["bills", "coupons", "floaters", "linkers", "agency_debt", "mbs", "cmbs", "total"]


def wide(spark, rows, feed=1):
    """Rows of (date, mbs, coupons, other, total) as text, widened to the eight columns."""
    data = []
    for d, mbs, cpn, oth, tot in rows:
        data.append((feed, d, None, cpn, oth, None, None, mbs, None, tot))
    raw = spark.createDataFrame(data, "feed_id bigint, as_of_date string, " + ", ".join(f"{c} string" for c in COLS))
    from snapline.functions.parse import amount

    return raw.select("feed_id", iso_date("as_of_date").alias("as_of_date"), *[amount(c).alias(c) for c in COLS])


CLEAN = [
    ("2025-01-01", "600000", "300000", "100000", "1000000"),
    ("2025-01-08", "620000", "310000", "110000", "1040000"),
    ("2025-01-15", "610000", "300000", "110000", "1020000"),
    ("2025-01-29", "650000", "330000", "120000", "1100000"),
    ("2025-02-05", "660000", "320000", "120000", "1100000"),
    ("2025-02-12", "640000", "310000", "110000", "1060000"),
]


def test_period_and_rolling_change(spark):
    df = changes.rolling_change(changes.period_change(wide(spark, CLEAN)))
    got = {r.as_of_date.isoformat(): (r.change, r.rolling_change) for r in df.collect()}
    assert got["2025-01-01"] == (None, None)
    assert got["2025-01-08"] == (Decimal("40000.00"), 40000.0)
    assert got["2025-01-15"] == (Decimal("-20000.00"), 10000.0)
    assert got["2025-01-29"][0] == Decimal("80000.00")
    assert got["2025-01-29"][1] == pytest.approx(100000 / 3)
    assert got["2025-02-05"] == (Decimal("0.00"), 25000.0)
    assert got["2025-02-12"] == (Decimal("-40000.00"), 5000.0)


def test_change_since_anchor_and_fallback(spark):
    w = wide(spark, CLEAN)
    feeds = spark.createDataFrame([(1, D("2025-01-10"))], "feed_id bigint, anchor_date date")
    got = {r.as_of_date.isoformat(): r.cumulative_change for r in changes.change_since_anchor(w, feeds).collect()}
    assert got == {"2025-01-15": 0, "2025-01-29": 80000, "2025-02-05": 80000, "2025-02-12": 40000}
    late = spark.createDataFrame([(1, D("2030-01-01"))], "feed_id bigint, anchor_date date")
    got = {r.as_of_date.isoformat(): r.cumulative_change for r in changes.change_since_anchor(w, late).collect()}
    assert got["2025-01-01"] == 0 and got["2025-02-12"] == 60000 and len(got) == 6
    a = changes.resolve_anchor(w, feeds).collect()[0]
    assert a.effective_anchor == D("2025-01-15") and a.heading_date == D("2025-01-10")


def test_running_sum_of_change_equals_rebase(spark):
    w = wide(spark, CLEAN)
    feeds = spark.createDataFrame([(1, D("2025-01-10"))], "feed_id bigint, anchor_date date")
    reb = {r.as_of_date: r.cumulative_change for r in changes.change_since_anchor(w, feeds).collect()}
    ch = sorted((r.as_of_date, r.change) for r in changes.period_change(w).collect())
    run, total = {}, None
    for d, c in ch:
        if d in reb:
            total = Decimal(0) if total is None else total + c
            run[d] = total
    assert run == reb


def test_marker_in_range_and_empty(spark):
    w = wide(spark, CLEAN)
    m = spark.createDataFrame(
        [(1, None, "2025-01-01", "a"), (2, None, "2025-02-12T10:00:00", "b"), (3, 1, "2017-06-01", "c"),
         (4, 1, "not a date", "d"), (5, 99, "2025-01-01", "e")],
        "marker_id bigint, feed_id bigint, marker_date string, label string",
    )
    got = {r.marker_id: r.shown for r in ranges.marker_in_range(m, w).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}
    # Without the broadcast the distributed product gives the same rows.
    key = lambda r: (r.marker_id, r.feed_id)
    assert sorted(ranges.marker_in_range(m, w, broadcast_rows=0).collect(), key=key) == sorted(
        ranges.marker_in_range(m, w).collect(), key=key)


def test_shares_bands_and_zero_total(spark):
    rows = CLEAN[:1] + [("2025-01-08", "0", "0", "0", "0"), ("2025-01-15", "0", "5", "0", "-21")]
    sh = composition.share_bands(history.load_wide(wide(spark, rows)))
    got = {(r.as_of_date.isoformat(), r.category): r for r in sh.collect()}
    assert got[("2025-01-01", "coupons")].share == pytest.approx(0.3)
    assert got[("2025-01-01", "floaters")].upper == pytest.approx(0.4)
    assert got[("2025-01-01", "mbs")].upper == pytest.approx(1.0)
    zero = [got[("2025-01-08", c)].share for c in ("bills", "coupons", "mbs")]
    assert zero == [0.0, 0.0, 0.0] and all(str(z) == "0.0" for z in zero)
    assert str(got[("2025-01-15", "bills")].share) == "0.0"
    bands = {(r.as_of_date.isoformat(), r.category): r for r in composition.stacked_bands(
        history.load_wide(wide(spark, CLEAN[:1]))).collect()}
    assert bands[("2025-01-01", "mbs")].upper == Decimal("1000000.00")
    assert bands[("2025-01-01", "mbs")].lower == Decimal("400000.00")


DIRTY = [
    ("2025-01-01", "100", "", "0", "100"),
    ("2025-01-08", "n/a", "50", "0", "50"),
    ("2025-01-15", "1,000", "-20", "-1", "-21"),
    ("2025-01-22", "200", "-30", "0", "170"),
    ("2025-01-29", "10", "5", "0", "0"),
]


def test_wide_rules_on_dirty_rows(spark):
    f = {(r.rule, r.subject): r for r in quality.wide_findings(wide(spark, DIRTY)).collect()}
    assert f[("non_numeric", "mbs")].n_rows == 2 and f[("non_numeric", "coupons")].n_rows == 1
    assert f[("negative_total", None)].n_rows == 1 and f[("negative_total", None)].worst == Decimal("-21")
    assert f[("negative_component", "coupons")].n_rows == 2
    assert f[("negative_component", "coupons")].worst == Decimal("-30")
    assert f[("negative_component", "floaters")].worst == Decimal("-1")
    assert f[("profile", None)].n_rows == 5
    assert ("missing_date", None) not in f


def test_reconciliation_tolerance_edges(spark):
    rows = [
        ("2025-01-01", "1000000", "6000", "0", "1000000"),
        ("2025-01-08", "1000000", "6001", "0", "1000000"),
        ("2025-01-15", "1000000", "6020", "0", "1000000"),
        ("2025-01-22", "1000", "0", "0", "0"),
        ("2025-01-29", "1001", "0", "0", "0"),
        ("2025-02-05", "100000000", "400000", "0", "100000000"),
    ]
    flags = {r.as_of_date.isoformat(): r.off for r in quality.reconciliation_flags(wide(spark, rows)).collect()}
    assert [flags[d] for d in sorted(flags)] == [False, True, True, False, True, False]
    f = {r.rule: r for r in quality.wide_findings(wide(spark, rows)).collect()}
    assert f["reconciliation"].n_rows == 3 and f["reconciliation"].worst == Decimal("6020")


def test_keep_first_whole_row_any_partitioning(spark):
    rows = [(2, 1, "2025-01-08", "99", "999"), (1, 2, "2025-01-08", "77", "777"), (1, 1, "2025-01-08", "", "110"),
            (2, 2, "2025-01-01", "10", "100"), (2, 2, "2025-01-01", "10", "100"), (3, 1, " 2025-01-01", "5", "5"),
            (3, 2, "01/08/2025", "1", "1")]
    schema = "batch_id bigint, line_no int, as_of_date string, mbs string, total string"
    raw = spark.createDataFrame(rows, schema)
    full = raw.withColumn("feed_id", F.lit(1).cast("bigint")).withColumn("file_name", F.lit("f")).withColumn(
        "landed_at", F.lit(dt.datetime(2025, 3, 1))).select(
        "batch_id", "line_no", "file_name", "landed_at", "feed_id", "as_of_date",
        *[F.col(c) if c in ("mbs", "total") else F.lit(None).cast("string").alias(c) for c in VALUE_COLUMNS])
    for parts in (1, 3, 7):
        h = history.landing_history(full.repartition(parts))
        got = {r.as_of_date.isoformat(): (r.mbs, r.total, r.batch_id, r.line_no) for r in h.collect()}
        assert got == {"2025-01-01": (Decimal("10.00"), Decimal("100.00"), 2, 2),
                       "2025-01-08": (None, Decimal("110.00"), 1, 1)}
    again = history.landing_history(full)
    assert history.keep_first(again, ("feed_id", "as_of_date")).count() == again.count()
    with pytest.raises(ValueError):
        history.dedupe_keep_first(full, ("no_such_column",))


def test_long_rules_mixed_case(spark):
    rows = [(1, "2025-01-01", "TOTAL", "-5"), (1, "2025-01-01", "mbs", "-2"), (1, "2025-01-08", "mbs", "-7"),
            (1, "2025-01-08", "", "-9"), (1, "2025-01-08", "total", "10"), (1, "bad", " mbs", "x")]
    long = spark.createDataFrame(rows, "feed_id bigint, as_of_date string, category string, amount string")
    f = {(r.rule, r.subject): r for r in quality.long_findings(long).collect()}
    assert f[("negative_total", None)].n_rows == 1 and f[("negative_total", None)].worst == Decimal("-5")
    assert f[("negative_category", "mbs")].n_rows == 2 and f[("negative_category", "mbs")].worst == Decimal("-7")
    assert f[("profile_rows", None)].n_rows == 6 and f[("profile_categories", None)].n_rows == 4
    assert f[("missing_date", None)].n_rows == 1 and f[("non_numeric", None)].n_rows == 1


def test_calendar_edges(spark):
    df = spark.createDataFrame([(D("2025-01-01"), D("2025-02-01")), (D("2025-01-02"), D("2025-01-07"))],
                               "s date, e date")
    got = [r.d for r in df.select(F.explode(weekly_dates(first_on_or_after("s", 2), "e")).alias("d")).collect()]
    assert [d.isoformat() for d in got] == ["2025-01-01", "2025-01-08", "2025-01-15", "2025-01-22", "2025-01-29"]
    nd = spark.createDataFrame([(D("2025-01-01"),), (D("2025-01-07"),)], "d date").select(next_after("d", 2).alias("n"))
    assert [r.n for r in nd.collect()] == [D("2025-01-08"), D("2025-01-08")]
    feeds = spark.createDataFrame([(1, 9, D("2025-01-01"), "u{date}"), (2, 2, D("2027-01-01"), "u")],
                                  "feed_id bigint, as_of_weekday int, first_date date, url_template string")
    assert periods.weekly_calendar(feeds).count() == 0


def test_trailing_years_leap_day(spark):
    rows = [(d, "1", "1", "1", "3") for d in ("2019-02-27", "2019-02-28", "2024-02-29")]
    got = sorted(r.as_of_date.isoformat() for r in ranges.trailing_years(wide(spark, rows), 5).collect())
    assert got == ["2019-02-28", "2024-02-29"]


def test_gap_report_runs(spark):
    rows = [(d, "1", "1", "1", "3") for d in ("2025-01-01", "2025-01-08", "2025-01-29", "2025-02-05", "2025-02-26")]
    feeds = spark.createDataFrame([(1, 2)], "feed_id bigint, as_of_weekday int")
    gaps = sorted((r.gap_start.isoformat(), r.gap_end.isoformat(), r.n_missing)
                  for r in periods.gap_report(wide(spark, rows), feeds).collect())
    assert gaps == [("2025-01-15", "2025-01-22", 2), ("2025-02-12", "2025-02-19", 2)]


def test_labels_and_cells(spark):
    df = spark.createDataFrame([("agency_debt",), ("MBS",), ("1-urgent",), (" total ",), ("TOTAL",), (None,)], "c string")
    got = [(r.l, r.t) for r in df.select(category_label("c").alias("l"), is_total("c").alias("t")).collect()]
    assert got == [("Agency Debt", False), ("Mbs", False), ("1-Urgent", False), (" Total ", False), ("Total", True),
                   (None, False)]
    assert python_title("agency_debt") == "Agency Debt"
    line = spark.createDataFrame([('a,"1,234","say ""hi""",',)], "l string")
    assert line.select(csv_cells("l").alias("c")).collect()[0].c == ["a", "1,234", 'say "hi"', ""]


def test_salted_survivor_join_matches_plain(spark, medium):
    from snapline.operators import audit
    from snapline.plans.common import typed_landing
    from tests.helpers import assert_same_rows, rows_of

    typed = typed_landing(spark, medium)
    plain = audit.revision_audit(typed)
    salted = audit.revision_audit(typed, hot_rows=1)
    assert_same_rows(rows_of(salted), rows_of(plain))
    assert plain.count() > 0


def test_date_order_fold_levels_agree(spark, medium):
    from snapline.operators import audit
    from snapline.plans import landing as landing_jobs
    from tests.helpers import assert_same_rows, rows_of

    rows = spark.read.parquet(f"{medium}/landing_rows.parquet")
    typed = history.distinct_rows(rows.select("batch_id", "line_no", "feed_id", iso_date("as_of_date").alias("as_of_date")))
    tiny_blocks = audit.date_order(typed, block=2)
    assert_same_rows(rows_of(tiny_blocks), rows_of(landing_jobs.check_date_order(spark, medium)))


def test_schema_helpers(spark):
    from snapline.operators import reshape

    # Made-up payload frame with a messy header.
    raw = spark.createDataFrame([("2024-12-31", "1", "10", D("2025-01-01"))],
                                "`As Of Date` string, ` MBS ` string, `Total` string, requested_date date")
    snake = reshape.normalize_headers(raw)
    assert snake.columns == ["as_of_date", "mbs", "total", "requested_date"]
    assert reshape.normalize_headers(raw, "strip").columns == ["As Of Date", "MBS", "Total", "requested_date"]
    assert reshape.stamp_date(snake).collect()[0].as_of_date == D("2025-01-01")
    assert reshape.stamp_date_if_absent(snake).collect()[0].as_of_date == "2024-12-31"
    assert reshape.stamp_date_if_absent(snake.drop("as_of_date")).collect()[0].as_of_date == D("2025-01-01")
    values, comps = reshape.value_roles(snake.drop("requested_date"))
    assert values == ["mbs", "total"] and comps == ["mbs"]
    dup = spark.createDataFrame([(1, 2)], "`Total` int, ` total` int")
    with pytest.raises(ValueError):
        reshape.normalize_headers(dup)


def test_amounts_ignore_any_white_space_around_them(spark):
    from snapline.functions.parse import amount

    cells = ["\t12.5", "12.5\n", " \r\n12.5\t ", "12 .5", "\t", "- 1"]
    table = spark.createDataFrame(list(enumerate(cells)), "i int, cell string")
    got = [r.a for r in table.orderBy("i").select(amount("cell").alias("a")).collect()]
    assert [None if a is None else float(a) for a in got] == [12.5, 12.5, 12.5, None, None, None]
