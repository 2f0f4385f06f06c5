"""Names, types and defaults shared by every operator."""

from __future__ import annotations

import datetime as _dt

# Value columns of the wide table, in stored order: seven holding components
# followed by the reported total.
COMPONENTS = ("bills", "coupons", "floaters", "linkers", "agency_debt", "mbs", "cmbs")
TOTAL = "total"
VALUE_COLUMNS = COMPONENTS + (TOTAL,)

# Every column name a response body may carry after header normalisation.
ALLOWED_BODY_COLUMNS = ("as_of_date",) + VALUE_COLUMNS

KEY = ("feed_id", "as_of_date")

AMOUNT_TYPE = "decimal(24,2)"
FINDING_WORST_TYPE = "decimal(38,2)"

# Baseline for change-since-anchor when a feed names none.
DEFAULT_ANCHOR = _dt.date(2017, 6, 1)
# Rows in the rolling mean of weekly change.
ROLLING_ROWS = 4
# Trailing window of the composition and total reports.
TRAILING_YEARS = 5
# Reconciliation tolerance: |sum - total| <= ATOL + RTOL * |total|.
ATOL = 1000
RTOL = "0.005"
# Default weekday of an as-of date, Monday = 0 (Wednesday).
DEFAULT_WEEKDAY = 2
# Fetch retry policy: attempts per period and the exponential backoff base.
MAX_ATTEMPTS = 3
BACKOFF_BASE = 1.5
REQUEST_TIMEOUT_S = 60
# Default end of a planned calendar.
DEFAULT_CALENDAR_END = _dt.date(2026, 12, 31)
