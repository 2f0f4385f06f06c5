"""Parse CSV response bodies into cells and wide rows.

Every body carries its own header: case, spacing and column order vary,
the date column may be missing and, rarely, the total is absent or an extra
column appears.  Bodies are parsed where they are, as columns of arrays:
lines are split once, cells are split at commas outside double quotes, and
each allowed column is found by its position in the normalised header.  A
body whose names repeat or fall outside the wide schema is rejected whole,
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.config import ALLOWED_BODY_COLUMNS, VALUE_COLUMNS
from snapline.functions.parse import amount, iso_date
from snapline.functions.text import csv_cells, header_name


def _allowed() -> Column:
    return F.array(*[F.lit(c) for c in ALLOWED_BODY_COLUMNS])


def with_header(ok_attempts: DataFrame) -> DataFrame:
    """Adds header_line, header cells (``hcells``) and normalised ``names``.

    Input rows carry ``lines`` (non-blank lines, see :func:`fetchlog.classify`).
    """
    df = ok_attempts.withColumn("header_line", F.get("lines", 0))
    df = df.withColumn("hcells", csv_cells("header_line"))
    return df.withColumn("names", F.transform("hcells", header_name))


def drift(names: Column) -> tuple[Column, Column]:
    """(unknown, repeated) name arrays of a normalised header.

    unknown lists names outside the wide schema in header order, repeats kept;
    repeated lists each name occurring more than once, in order of first appearance.
    """
    allowed = _allowed()
    unknown = F.filter(names, lambda n: ~F.array_contains(allowed, n))
    repeated = F.array_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1))
    return unknown, repeated


def is_rejected(names: Column) -> Column:
    """True when a header has a name outside the wide schema or a repeated name."""
    allowed = _allowed()
    return F.exists(names, lambda n: ~F.array_contains(allowed, n)) | (
        F.size(F.array_distinct(names)) != F.size(names)
    )


def data_lines(headed: DataFrame) -> DataFrame:
    """One row per data line (``line_no`` from 1) with its ``cells``."""
    df = headed.select("*", F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1)))).alias("_pos", "line"))
    df = df.filter(F.size("lines") > 1)
    return df.withColumn("line_no", (F.col("_pos") + 1).cast("int")).withColumn("cells", csv_cells("line")).drop("_pos")


def cells(headed: DataFrame) -> DataFrame:
    """One row per data line and header cell: position, header, name and value.

    A line with fewer cells than the header gives null values; cells beyond
    the header are dropped.  Values keep their raw text (quotes removed).
    """
    lines = data_lines(headed)
    df = lines.select(
        "attempt_id", "feed_id", "requested_date", "line_no", "cells",
        F.posexplode(F.arrays_zip(F.col("hcells").alias("header"), F.col("names").alias("name"))).alias("_p", "_h"),
    )
    return df.select(
        "attempt_id",
        "feed_id",
        "requested_date",
        "line_no",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_h.header").alias("header"),
        F.col("_h.name").alias("name"),
        F.get("cells", F.col("_p")).alias("value"),
    )


def _cell_of(name: str) -> Column:
    idx = F.array_position("names", name)
    return F.when(idx > 0, F.get("cells", (idx - 1).cast("int")))


def wide_rows(headed: DataFrame) -> DataFrame:
    """One wide row per data line of accepted bodies.

    Adds the amounts of the eight value columns (absent columns null),
    ``has_date_column`` and ``body_date`` (the body's own as_of_date cell
    when it is a yyyy-MM-dd calendar date).  Rejected bodies give no rows.
    """
    accepted = headed.filter(~is_rejected(F.col("names")))
    lines = data_lines(accepted)
    return lines.select(
        "*",
        F.array_contains("names", "as_of_date").alias("has_date_column"),
        iso_date(_cell_of("as_of_date")).alias("body_date"),
        *[amount(_cell_of(c)).alias(c) for c in VALUE_COLUMNS],
    )
