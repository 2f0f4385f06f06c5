"""Composition: stacked bands, shares of the total, and the long form.

The seven components are columns of one wide row, so cumulative band edges
are plain row-wise sums in column order: no window, no shuffle.  The long
form is one ``explode`` of an array of structs, which keeps nulls (SQL
``UNPIVOT`` would drop them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.config import COMPONENTS, KEY, VALUE_COLUMNS
from snapline.functions.numeric import safe_share
from snapline.functions.text import python_title
from snapline.operators.ranges import trailing_years

BAND_TYPE = "decimal(30,2)"


def _explode_rows(df: DataFrame, keys, entries) -> DataFrame:
    arr = F.array(*[F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries])
    return df.select(*keys, F.inline(arr))


def stacked_bands(wide: DataFrame, components=COMPONENTS, keys=KEY) -> DataFrame:
    """One row per wide row and component: position, amount, lower and upper.

    upper = sum of the amounts at positions 1..position (column order), lower
    = upper - amount.  Negative amounts stack as they are.
    """
    entries, running = [], None
    for pos, c in enumerate(components, start=1):
        running = F.col(c) if running is None else running + F.col(c)
        upper = running.cast(BAND_TYPE)
        entries.append(
            {
                "category": F.lit(c),
                "position": F.lit(pos),
                "amount": F.col(c),
                "lower": (upper - F.col(c)).cast(BAND_TYPE),
                "upper": upper,
            }
        )
    return _explode_rows(wide, keys, entries)


def shares(wide: DataFrame, components=COMPONENTS, keys=KEY) -> DataFrame:
    """One row per wide row and component: share of the reported total.

    0.0 where the total is 0; never -0.0.  Not rescaled: shares may be
    negative, above 1, and need not add up to 1.
    """
    entries = [{"category": F.lit(c), "share": safe_share(c, "total")} for c in components]
    return _explode_rows(wide, keys, entries)


def share_bands(wide: DataFrame, components=COMPONENTS, keys=KEY) -> DataFrame:
    """Shares with stacked band edges: upper = running sum of shares in column order."""
    entries, running = [], None
    for pos, c in enumerate(components, start=1):
        s = safe_share(c, "total")
        running = s if running is None else running + s
        entries.append(
            {
                "category": F.lit(c),
                "position": F.lit(pos),
                "share": s,
                "lower": running - s + F.lit(0.0),
                "upper": running + F.lit(0.0),
            }
        )
    return _explode_rows(wide, keys, entries)


def with_labels(df: DataFrame, components=COMPONENTS) -> DataFrame:
    """Adds ``label`` for known component names (built when the plan is built)."""
    mapping = F.create_map(*[x for c in components for x in (F.lit(c), F.lit(python_title(c)))])
    return df.withColumn("label", F.element_at(mapping, F.col("category")))


def composition_levels_report(loaded: DataFrame, years: int = 5) -> DataFrame:
    """Trailing-years stacked levels per feed, as doubles, with labels."""
    bands = with_labels(stacked_bands(trailing_years(loaded, years)))
    return bands.select(
        *KEY,
        "category",
        "label",
        F.col("amount").cast("double").alias("amount"),
        F.col("lower").cast("double").alias("lower"),
        F.col("upper").cast("double").alias("upper"),
    )


def composition_shares_report(loaded: DataFrame, years: int = 5) -> DataFrame:
    """Trailing-years stacked shares of the reported total per feed, with labels."""
    bands = with_labels(share_bands(trailing_years(loaded, years)))
    return bands.select(*KEY, "category", "label", "share", "lower", "upper")


def wide_to_long(wide: DataFrame, values=VALUE_COLUMNS, id_columns=KEY) -> DataFrame:
    """Melt the value columns into (category, amount) rows; null amounts are kept.

    The total is one of the categories, so a per-date sum of ``amount`` must
    exclude it.  All value columns must share one type.
    """
    entries = [{"category": F.lit(c), "amount": F.col(c)} for c in values]
    return _explode_rows(wide, list(id_columns), entries)
