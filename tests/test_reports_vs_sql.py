"""Report and history jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from snapline.plans import reference_sql as ref
from snapline.plans import reports
from tests.helpers import assert_matches_sql

CASES = [
    (reports.report_weekly_change, ref.WEEKLY_CHANGE_SQL),
    (reports.period_change, ref.PERIOD_CHANGE_SQL),
    (reports.rolling_change, ref.ROLLING_CHANGE_SQL),
    (reports.trailing_years, ref.TRAILING_YEARS_SQL),
    (reports.since_anchor, ref.SINCE_ANCHOR_SQL),
    (reports.change_since_anchor, ref.CHANGE_SINCE_ANCHOR_SQL),
    (reports.report_cumulative, ref.REPORT_CUMULATIVE_SQL),
    (reports.resolve_anchor, ref.RESOLVE_ANCHOR_SQL),
    (reports.stacked_bands, ref.STACKED_BANDS_SQL),
    (reports.safe_share, ref.SAFE_SHARE_SQL),
    (reports.report_total, ref.REPORT_TOTAL_SQL),
    (reports.component_change, ref.COMPONENT_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, medium, job, sql):
    assert_matches_sql(job(spark, medium), medium, sql)
