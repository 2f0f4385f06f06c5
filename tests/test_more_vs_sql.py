"""Audits, calendars, suites and composition reports against DuckDB statements."""

from __future__ import annotations

import pytest

from snapline.plans import calendar, landing, quality, reports
from snapline.plans import reference_sql as ref
from tests.helpers import assert_matches_sql

CASES = [
    (landing.revision_audit, ref.REVISION_AUDIT_SQL),
    (landing.version_history, ref.VERSION_HISTORY_SQL),
    (landing.late_arrivals, ref.LATE_ARRIVALS_SQL),
    (landing.check_date_order, ref.CHECK_DATE_ORDER_SQL),
    (landing.approx_stored_dates, ref.APPROX_STORED_DATES_SQL),
    (landing.wide_to_long, ref.WIDE_TO_LONG_SQL),
    (landing.date_parse_format, ref.DATE_PARSE_FORMAT_SQL),
    (calendar.backfill_requests, ref.BACKFILL_REQUESTS_SQL),
    (calendar.gap_report, ref.GAP_REPORT_SQL),
    (reports.marker_in_range, ref.MARKER_IN_RANGE_SQL),
    (reports.range_presets, ref.RANGE_PRESETS_SQL),
    (reports.report_composition_levels, ref.REPORT_COMPOSITION_LEVELS_SQL),
    (reports.report_composition_shares, ref.REPORT_COMPOSITION_SHARES_SQL),
    (quality.profile_wide, ref.PROFILE_WIDE_SQL),
    (quality.offending_rows_wide, ref.OFFENDING_ROWS_WIDE_SQL),
    (quality.offending_rows_long, ref.OFFENDING_ROWS_LONG_SQL),
    (quality.validate_wide, ref.VALIDATE_WIDE_SQL),
    (quality.validate_long, ref.VALIDATE_LONG_SQL),
    (quality.reconcile_long_export, ref.RECONCILE_LONG_EXPORT_SQL),
    (reports.group_totals, ref.GROUP_TOTALS_SQL),
    (reports.marker_impact, ref.MARKER_IMPACT_SQL),
    (reports.growth_phases, ref.GROWTH_PHASES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, d), d, sql)
