"""Column-expression helpers: every function returns a JVM-side ``Column``."""

from snapline.functions.parse import amount, iso_date, iso_date_or_datetime, utc_date
from snapline.functions.text import (
    category_label,
    csv_cells,
    header_name,
    is_total,
    nonblank_lines,
    python_title,
)
from snapline.functions.calendar import first_on_or_after, next_after, weekly_dates
from snapline.functions.numeric import backoff_wait, is_close, safe_share

__all__ = [
    "amount",
    "iso_date",
    "iso_date_or_datetime",
    "utc_date",
    "category_label",
    "csv_cells",
    "header_name",
    "is_total",
    "nonblank_lines",
    "python_title",
    "first_on_or_after",
    "next_after",
    "weekly_dates",
    "backoff_wait",
    "is_close",
    "safe_share",
]
