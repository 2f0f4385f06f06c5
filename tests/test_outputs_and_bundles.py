"""Exports read back exactly; bundles, labels and status lines agree with their parts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from snapline.config import VALUE_COLUMNS
from snapline.functions.text import python_title
from snapline.plans import fetching, landing, quality, reports
from snapline.plans import reference_sql as ref
from tests.helpers import assert_matches_sql, assert_same_rows, duck, rows_of


def test_export_wide_csv_text(spark, medium):
    cols = ", ".join(f"CAST({c} AS VARCHAR)" for c in VALUE_COLUMNS)
    sql = f"SELECT CAST(feed_id AS VARCHAR), strftime(as_of_date, '%Y-%m-%d'), {cols} FROM ({ref.LANDING_HISTORY_SQL})"
    _, expected = duck(medium, sql)
    got = landing.export_wide_csv(spark, medium)
    assert got.columns == ["feed_id", "as_of_date", *VALUE_COLUMNS]
    assert_same_rows(rows_of(got), expected)


def test_export_wide_parquet_round_trip(spark, medium):
    back = landing.export_wide_parquet(spark, medium)
    h = landing.load_wide(spark, medium).select("feed_id", "as_of_date")
    exact = spark.read.parquet(landing.build_history(spark, medium)[0]).select("feed_id", "as_of_date", *VALUE_COLUMNS)
    assert back.filter(F.col("year") != F.year("as_of_date")).count() == 0
    assert_same_rows(rows_of(back.drop("year")), rows_of(exact))
    assert back.count() == h.count()


def test_refresh_outputs_is_melted_history(spark, medium):
    long = landing.refresh_outputs(spark, medium)
    h = spark.read.parquet(landing.build_history(spark, medium)[0])
    assert long.count() == 8 * h.count()
    expected = [(r.feed_id, r.as_of_date, c, r[c]) for r in h.collect() for c in VALUE_COLUMNS]
    assert_same_rows(rows_of(long), expected)


def test_union_snapshots_counts(spark, medium):
    u = fetching.union_snapshots(spark, medium)
    landing_count = landing.landing_history(spark, medium).count()
    fetch_count = fetching.backfill_history(spark, medium).count()
    by = {r.source: r["count"] for r in u.groupBy("source").count().collect()}
    assert by == {"landing": landing_count, "fetch": fetch_count}


def test_category_labels(spark, medium):
    got = {r.category: (r.label, r.is_total) for r in reports.category_labels(spark, medium).collect()}
    for c in VALUE_COLUMNS:
        assert got[c] == (python_title(c), c == "total")
    for c, (label, tot) in got.items():
        assert label == python_title(c)
        assert tot == (c.lower() == "total")


def test_report_bundle_matches_parts(spark, medium):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    b = reports.report_bundle(spark, medium, when)
    assert b.filter(F.col("generated_at") != F.lit(when)).count() == 0
    weekly = reports.report_weekly_change(spark, medium).collect()
    parts = {
        "weekly_change": [(r.feed_id, r.as_of_date, "change", r.change) for r in weekly]
        + [(r.feed_id, r.as_of_date, "rolling_change", r.rolling_change) for r in weekly],
        "cumulative": rows_of(reports.report_cumulative(spark, medium).select(
            "feed_id", "as_of_date", F.lit("cumulative_change"), "cumulative_change")),
        "levels": rows_of(reports.report_composition_levels(spark, medium).select(
            "feed_id", "as_of_date", "category", "amount")),
        "shares": rows_of(reports.report_composition_shares(spark, medium).select(
            "feed_id", "as_of_date", "category", "share")),
        "total": rows_of(reports.report_total(spark, medium).select("feed_id", "as_of_date", F.lit("total"), "total")),
    }
    for report, expected in parts.items():
        got = b.filter(F.col("report") == report).select("feed_id", "as_of_date", "series", "value")
        assert_same_rows(rows_of(got), expected)


def test_first_failure_follows_rule_order(spark, medium):
    wide = quality.validate_wide(spark, medium)
    long = quality.validate_long(spark, medium)
    order = [("wide", "missing_date", None)] + [("wide", "non_numeric", c) for c in VALUE_COLUMNS] + [
        ("wide", "negative_total", None), ("long", "missing_date", None), ("long", "non_numeric", None),
        ("long", "negative_total", None)]
    fails = {}
    for suite, df in (("wide", wide), ("long", long)):
        for r in df.filter(F.col("severity") == "fail").collect():
            fails.setdefault(r.feed_id, []).append((order.index((suite, r.rule, r.subject)), suite, r.rule, r.subject,
                                                    r.n_rows))
    expected = [(f, *min(v)[1:]) for f, v in fails.items()]
    assert_same_rows(rows_of(quality.first_failure(spark, medium)), expected)


def test_feed_status_parts(spark, medium):
    from snapline.plans import calendar

    st = {r.feed_id: r for r in fetching.feed_status(spark, medium).collect()}
    sd = {r.feed_id: r for r in landing.stored_dates(spark, medium).collect()}
    gaps, unfilled = {}, {}
    for r in calendar.gap_report(spark, medium).collect():
        gaps[r.feed_id] = gaps.get(r.feed_id, 0) + r.n_missing
    for r in fetching.unfilled_skips(spark, medium).collect():
        unfilled[r.feed_id] = unfilled.get(r.feed_id, 0) + 1
    _, last = duck(medium, "SELECT feed_id, max(started_at) FROM fetch_attempts GROUP BY feed_id")
    last = {f: t.replace(tzinfo=None) for f, t in last}
    _, reg = duck(medium, "SELECT feed_id, feed_code FROM feeds")
    assert set(st) == {f for f, _ in reg}
    for f, code in reg:
        r = st[f]
        assert r.feed_code == code
        if f in sd:
            assert (r.n_dates, r.first_stored, r.last_stored) == (sd[f].n_dates, sd[f].first_date, sd[f].last_date)
        else:
            assert r.n_dates == 0 and r.first_stored is None
        assert r.n_missing == gaps.get(f, 0) and r.n_unfilled == unfilled.get(f, 0)
        assert r.last_attempt_at == last.get(f)


def test_dedupe_keep_first_text_cells(spark, medium):
    kept = landing.dedupe_keep_first(spark, medium)
    h = landing.landing_history(spark, medium)
    assert kept.count() == h.count()
    j = kept.join(h.select("feed_id", "as_of_date", "batch_id", "line_no"), ["feed_id", "as_of_date", "batch_id", "line_no"])
    assert j.count() == h.count()


def test_export_long_csv_text(spark, medium):
    assert_matches_sql(landing.export_long_csv(spark, medium), medium, ref.EXPORT_LONG_CSV_SQL)


def test_csv_round_trip_and_append(spark, medium):
    from snapline.operators import union
    from snapline.sources import outputs

    h = spark.read.parquet(landing.build_history(spark, medium)[0]).select("feed_id", "as_of_date", *VALUE_COLUMNS)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wide_csv"
    first, second = h.filter(F.col("as_of_date") < "2015-01-01"), h.filter(F.col("as_of_date") >= "2015-01-01")
    outputs.write_csv(first, folder)
    outputs.append_csv(second, folder)
    back = outputs.read_wide_csv(spark, folder)
    assert_same_rows(rows_of(back.select(*h.columns)), rows_of(h))
    with pytest.raises(union.SchemaMismatch):
        union.union_snapshots({"a": h, "b": h.drop("cmbs")})
    union.require_columns(h, ["as_of_date", "total"])
    with pytest.raises(union.SchemaMismatch):
        union.require_columns(h.drop("total"), ["as_of_date", "total"])


def test_dedupe_keep_first_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert_matches_sql(landing.dedupe_keep_first(spark, d), d, ref.DEDUPE_KEEP_FIRST_SQL)


def test_strict_validation_raises_first_failure(spark, medium):
    from snapline.operators.quality import ValidationError

    findings = quality.validate_wide(spark, medium)
    if findings.filter(F.col("severity") == "fail").count():
        with pytest.raises(ValidationError):
            quality.validate_wide(spark, medium, strict=True)


def test_update_reports_refused_feeds_and_skips(spark, medium):
    store = fetching.run_backfill(spark, medium)["history"]
    stored_feeds = {r.feed_id for r in spark.read.parquet(store).select("feed_id").distinct().collect()}
    out = fetching.run_update(spark, medium, store)
    refused = {r.feed_id for r in spark.read.parquet(out["refused"]).collect()}
    assert not refused & stored_feeds
    skipped = spark.read.parquet(out["skipped"])
    assert skipped.filter(F.col("last_reason").isNull()).count() == 0
    assert spark.read.parquet(out["long_parquet"]).count() == 8 * spark.read.parquet(out["history"]).count()
    again = fetching.append_new(spark, spark.read.parquet(out["history"]), out["history"])
    assert spark.read.parquet(again).count() == spark.read.parquet(out["history"]).count()


def test_update_refuses_missing_store(spark, medium):
    missing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/no_store_here"
    with pytest.raises(fetching.MissingStore):
        fetching.run_update(spark, medium, missing)


def test_publish_marks_current_only_after_write(spark, medium):
    from snapline.sources import outputs

    name = "publish_check_" + tempfile.mkdtemp(prefix="p", dir="/tmp").rsplit("/", 1)[1]
    assert outputs.current_path(spark, name) is None
    df = spark.range(3)
    first = outputs.publish(df, spark, name)
    assert outputs.current_path(spark, name) == first
    second = outputs.publish(df.filter("id > 0"), spark, name)
    assert outputs.current_path(spark, name) == second
    assert spark.read.parquet(first).count() == 3


def test_refresh_keeps_every_column_of_the_history(spark, small):
    h = landing.landing_history(spark, small)
    back = spark.read.parquet(landing.refresh(spark, h)["wide_parquet"])
    assert back.columns == h.columns
    assert_same_rows(rows_of(back), rows_of(h))


@pytest.mark.parametrize("keys", [["batch_id"], ["feed_id", "line_no"], ["batch_id", "line_no"]])
def test_dedupe_by_ingest_columns(spark, small, keys):
    from snapline.operators import history
    from snapline.sources import tables

    rows = tables.landing_rows(spark, small)
    kept = history.dedupe_keep_first(rows, keys)
    assert kept.columns == rows.columns
    assert kept.count() == rows.select(*keys).distinct().count()


def test_backfilling_again_adds_nothing(spark, small):
    from snapline.sources import outputs

    path = outputs.new_path(spark, "repeat")
    rows = fetching.backfill_history(spark, small)
    fetching.append_new(spark, rows, path)
    fetching.append_new(spark, rows, path)
    assert spark.read.parquet(path).count() == rows.count()
