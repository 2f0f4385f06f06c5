"""Physical-plan checks: JVM-only expressions, shuffles where expected."""

from __future__ import annotations

import contextlib
import io

import pytest

from snapline.operators import changes
from snapline.operators import history as hist
from snapline.plans import calendar, fetching, landing, quality, reports
from snapline.sources import outputs, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

LAZY_JOBS = [
    reports.report_weekly_change, reports.report_cumulative, reports.report_composition_levels,
    reports.report_composition_shares, reports.report_total, reports.marker_in_range, reports.category_labels,
    reports.range_presets, landing.coerce_numeric, landing.dedupe_keep_first, landing.wide_to_long,
    landing.check_date_order, landing.revision_audit, landing.late_arrivals, landing.approx_stored_dates,
    landing.date_parse_format, quality.first_failure, quality.reconciliation_check, quality.negatives_by_category,
    calendar.gap_report, calendar.backfill_requests, fetching.payload_parse, fetching.header_catalog,
    fetching.stamp_dates, fetching.fetch_retry_profile, fetching.unfilled_skips, fetching.feed_status,
]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, small, job):
    text = plan_text(job(spark, small))
    assert not [n for n in PYTHON_NODES if n in text]


def test_weekly_change_on_stored_table_shuffles_once(spark, small):
    stored = outputs.stage(hist.load_wide(hist.landing_history(tables.landing_rows(spark, small))), spark, "plan_check")
    text = plan_text(changes.weekly_change_report(stored), "simple")
    assert text.count("Exchange hashpartitioning") == 1


def test_report_scans_only_needed_columns(spark, small):
    text = plan_text(reports.report_weekly_change(spark, small))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "bills" not in schema and "file_name" not in schema and "total" in schema
