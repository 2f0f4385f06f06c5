"""Landing, quality and calendar jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from snapline.plans import calendar, landing, quality
from snapline.plans import reference_sql as ref
from tests.helpers import assert_matches_sql

CASES = [
    (landing.landing_history, ref.LANDING_HISTORY_SQL),
    (landing.load_wide, ref.LOAD_WIDE_SQL),
    (landing.coerce_numeric, ref.COERCE_NUMERIC_SQL),
    (landing.stored_dates, ref.STORED_DATES_SQL),
    (landing.high_water_mark, ref.HIGH_WATER_MARK_SQL),
    (landing.next_period, ref.NEXT_PERIOD_SQL),
    (landing.duplicate_dates, ref.DUPLICATE_DATES_SQL),
    (quality.negative_totals, ref.NEGATIVE_TOTALS_SQL),
    (quality.component_sum, ref.COMPONENT_SUM_SQL),
    (quality.reconciliation_flags, ref.RECONCILIATION_FLAGS_SQL),
    (quality.reconciliation_check, ref.RECONCILIATION_CHECK_SQL),
    (quality.negative_components, ref.NEGATIVE_COMPONENTS_SQL),
    (quality.check_numeric_wide, ref.CHECK_NUMERIC_WIDE_SQL),
    (quality.profile_long, ref.PROFILE_LONG_SQL),
    (quality.check_numeric_long, ref.CHECK_NUMERIC_LONG_SQL),
    (quality.negative_totals_long, ref.NEGATIVE_TOTALS_LONG_SQL),
    (quality.negatives_by_category, ref.NEGATIVES_BY_CATEGORY_SQL),
    (calendar.weekly_calendar, ref.WEEKLY_CALENDAR_SQL),
    (calendar.request_urls, ref.REQUEST_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, medium, job, sql):
    assert_matches_sql(job(spark, medium), medium, sql)


def test_history_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches_sql(landing.landing_history(spark, odd), odd, ref.LANDING_HISTORY_SQL)
    assert_matches_sql(quality.negatives_by_category(spark, odd), odd, ref.NEGATIVES_BY_CATEGORY_SQL)
