"""Text-to-type conversions for dates and amounts.

Cells arrive as text.  The rules are strict so that the same text always
converts the same way, in Spark and in any SQL engine used to check it:

* a date is the trimmed text ``yyyy-MM-dd`` naming a real calendar day;
* an amount is a trimmed plain decimal numeral (optional minus sign, digits,
  optional fraction), rounded half away from zero to cents.  Blank cells,
  ``n/a``, ``NaN``, ``inf`` and numerals with thousands separators are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapline.config import AMOUNT_TYPE

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
NUMERAL_TEXT = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to a date; anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def iso_date_or_datetime(c: Column | str) -> Column:
    """Like :func:`iso_date`, also taking ``yyyy-MM-ddTHH:mm:ss`` to its date part."""
    t = F.trim(_col(c))
    day = F.when(t.rlike(DATETIME_TEXT), F.substring(t, 1, 10)).otherwise(t)
    return F.when(day.rlike(DATE_TEXT), F.try_to_date(day, "yyyy-MM-dd"))


def amount(c: Column | str, dtype: str = AMOUNT_TYPE) -> Column:
    """Plain decimal numeral, padded or not, to ``dtype`` (half away from zero); else null."""
    t = _col(c)  # the cast ignores white space around a number
    return F.when(t.rlike(NUMERAL_TEXT), t.try_cast(dtype))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
