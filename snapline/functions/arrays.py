"""Array helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once.

    The optimizer copies an expression to each place that names it, also into
    functions that run for every array element; a lambda's variable stays one.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def exact_median(values: Column) -> Column:
    """Median of an array of decimals; the mean of the middle two where their number is even."""
    def middle(ordered: Column) -> Column:
        low, high = F.floor((F.size(ordered) - 1) / 2), F.floor(F.size(ordered) / 2)
        return (F.get(ordered, low.cast("int")) + F.get(ordered, high.cast("int"))) * F.lit("0.5").cast("decimal(1,1)")

    return with_value(F.sort_array(values), middle)
