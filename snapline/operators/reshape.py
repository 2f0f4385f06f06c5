"""Schema-level helpers for snapshot frames: column names and roles, date stamping.

These change names or add a column; none of them runs a Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE = ("batch_id", "line_no", "run_id", "attempt_id", "file_name", "landed_at")


def normalize_name(name: str, mode: str = "snake") -> str:
    """``snake``: trimmed, lower-cased, each space made ``_`` (other punctuation
    stays); ``strip``: trimmed only."""
    if mode == "snake":
        return name.strip().lower().replace(" ", "_")
    if mode == "strip":
        return name.strip()
    raise ValueError(f"unknown mode {mode!r}")


def normalize_headers(df: DataFrame, mode: str = "snake") -> DataFrame:
    """Rename every column with :func:`normalize_name`; raises if two names collide."""
    names = [normalize_name(c, mode) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"normalised column names collide: {dupes}")
    return df.toDF(*names)


def stamp_date(df: DataFrame, requested: Column | str = "requested_date") -> DataFrame:
    """Set ``as_of_date`` to the requested date, overwriting any date the payload had."""
    col = F.col(requested) if isinstance(requested, str) else requested
    return df.withColumn("as_of_date", col)


def stamp_date_if_absent(df: DataFrame, requested: Column | str = "requested_date") -> DataFrame:
    """Add ``as_of_date`` from the requested date only when the column is missing;
    null cells of an existing date column are not filled."""
    if "as_of_date" in df.columns:
        return df
    return stamp_date(df, requested)


def value_roles(df: DataFrame, keys=("feed_id",), total: str = "total") -> tuple[list[str], list[str]]:
    """(values, components) of a wide frame: values are every column but the
    date, the series keys and lineage; components are the values other than
    the total (matched in any case)."""
    skip = {"as_of_date", *keys, *LINEAGE}
    values = [c for c in df.columns if c not in skip]
    components = [c for c in values if c.lower() != total]
    return values, components
