"""Numeric helpers: tolerance test, safe share and backoff waits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapline.config import ATOL, BACKOFF_BASE, RTOL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tolerance_limit(total: Column | str, atol=ATOL, rtol=RTOL) -> Column:
    """``atol + rtol * |total|`` as an exact decimal; null when total is null."""
    return (F.lit(atol).cast("decimal(10,0)") + F.lit(rtol).cast("decimal(10,5)") * F.abs(_col(total))).cast(
        "decimal(30,5)"
    )


def is_close(diff: Column | str, total: Column | str, atol=ATOL, rtol=RTOL) -> Column:
    """``|diff| <= atol + rtol * |total|``: inclusive, scaled by the total only."""
    return F.abs(_col(diff)) <= tolerance_limit(total, atol, rtol)


def safe_share(part: Column | str, total: Column | str) -> Column:
    """``part / total`` in double precision; 0.0 when the total is 0, never -0.0."""
    share = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return F.when(_col(total) == 0, F.lit(0.0)).otherwise(share) + F.lit(0.0)


def backoff_wait(attempts: Column | str, base: float = BACKOFF_BASE) -> Column:
    """Seconds slept before the last of ``attempts`` tries: sum of base**k, k = 1..attempts-1."""
    a = _col(attempts)
    return F.aggregate(
        F.when(a > 1, F.sequence(F.lit(1), a - 1)).otherwise(F.array().cast("array<int>")),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(base), k),
    )
