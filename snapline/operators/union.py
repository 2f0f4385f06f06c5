"""Stacking snapshots from several sources by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """Raised when snapshots to be stacked do not have the same columns."""


def require_columns(df: DataFrame, required, what: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless every name in ``required`` is a column
    (case-sensitive).  A check of the schema only; no Spark job runs."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{what} lacks required columns {missing}; has {df.columns}")


def union_snapshots(frames: dict[str, DataFrame], allow_missing: bool = False,
                    label: str = "source") -> DataFrame:
    """Stack ``frames`` by column name, adding ``label`` with each frame's key.

    Nothing is deduplicated.  The column sets must match (or, with
    ``allow_missing``, absent columns become null), so a frame whose columns
    drifted fails before anything is written instead of being appended by
    position.
    """
    if not frames:
        raise ValueError("nothing to stack")
    names = list(frames)
    first = frames[names[0]]
    out = first.select(F.lit(names[0]).alias(label), *first.columns)
    for name in names[1:]:
        df = frames[name]
        if not allow_missing and set(df.columns) != set(first.columns):
            raise SchemaMismatch(f"{name} has columns {sorted(df.columns)}, expected {sorted(first.columns)}")
        out = out.unionByName(df.select(F.lit(name).alias(label), *df.columns), allowMissingColumns=allow_missing)
    return out
