"""Compare the long export with the stored history, cell by cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.functions.parse import amount, iso_date
from snapline.functions.text import header_name

CELL = (*KEY, "category")


def is_placed() -> Column:
    """True for rows of the long export that have a date and a category."""
    return iso_date("as_of_date").isNotNull() & F.coalesce(F.col("category").rlike(r"\S"), F.lit(False))


def typed_cells(long: DataFrame) -> DataFrame:
    """The placed rows with typed date and amount, and the category as a column name."""
    return long.filter(is_placed()).select(
        "feed_id", iso_date("as_of_date").alias("as_of_date"), header_name("category").alias("category"), amount("amount").alias("amount")
    )


def in_order(cells: DataFrame) -> DataFrame:
    """Rows in date and category order: each task sorts one range of them, so files follow one another."""
    return cells.repartitionByRange("as_of_date", "category", "feed_id").sortWithinPartitions("as_of_date", "category", "feed_id")


def unconfirmed_cells(cells: DataFrame, history: DataFrame) -> DataFrame:
    """Cells of the export whose amount the history does not confirm, with the first reason that applies.

    ``not_stored``: the history has no such row or column; ``conflict``: the
    export gives more than one amount, a missing one counting as one;
    ``different``: the stored amount is another.  A missing amount equals a missing one.
    """
    exported = cells.groupBy(*CELL).agg(
        F.count("*").alias("n_rows"), F.count("amount").alias("n_amounts"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
    )
    stored = history.select(*KEY, F.struct(*VALUE_COLUMNS).alias("stored"))
    both = exported.join(stored, list(KEY), "left")
    value = F.coalesce(*[F.when(F.col("category") == c, F.col(f"stored.{c}")) for c in VALUE_COLUMNS])
    is_stored = F.col("stored").isNotNull() & F.col("category").isin(*VALUE_COLUMNS)
    several = (F.col("min_amount") < F.col("max_amount")) | F.col("n_amounts").between(1, F.col("n_rows") - 1)
    status = (
        F.when(~is_stored, "not_stored")
        .when(F.coalesce(several, F.lit(False)), "conflict")
        .when(~F.col("min_amount").eqNullSafe(value), "different")
    )
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        *CELL, "status", "n_rows", "min_amount", "max_amount", value.alias("stored_amount")
    )
