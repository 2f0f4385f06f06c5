"""Phases of growth and decline, and weeks that stand out from a feed's recent past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import COMPONENTS, ROLLING_ROWS, VALUE_COLUMNS
from snapline.functions.arrays import exact_median, with_value
from snapline.operators.changes import period_change

RECENT_ROWS = 52
LEAST_RECENT = 8
SPREADS = 8


def growth_phases(loaded: DataFrame, n: int = ROLLING_ROWS) -> DataFrame:
    """Longest runs of rows whose mean change over ``n`` rows has the same sign.

    Each phase tells how much every amount changed from the row before its
    start to its end, so the phases of a feed add up to its whole change.  The
    first row of a feed has no change and belongs to no phase.
    """
    ordered = Window.partitionBy("feed_id").orderBy("as_of_date")
    amounts = F.struct(*VALUE_COLUMNS)
    near = ordered.rowsBetween(1 - n, 0)
    signed = period_change(loaded).select(
        "feed_id", "as_of_date", amounts.alias("now"), F.lag(amounts).over(ordered).alias("before"),
        F.signum(F.sum("change").over(near)).cast("int").alias("sign"),
    ).filter(F.col("sign").isNotNull())
    turns = (~F.lag("sign").over(ordered).eqNullSafe(F.col("sign"))).cast("int")
    phases = signed.withColumn("turn", turns).withColumn("phase", F.sum("turn").over(ordered).cast("int"))
    runs = phases.groupBy("feed_id", "phase").agg(
        F.first("sign").alias("sign"), F.min("as_of_date").alias("start_date"), F.max("as_of_date").alias("end_date"),
        F.count("*").alias("n_rows"), F.min_by("before", "as_of_date").alias("before"), F.max_by("now", "as_of_date").alias("now"),
    )
    direction = F.when(F.col("sign") > 0, "growth").when(F.col("sign") < 0, "decline").otherwise("flat")
    return runs.select(
        "feed_id", "phase", direction.alias("direction"), "start_date", "end_date", "n_rows",
        *[(F.col(f"now.{c}") - F.col(f"before.{c}")).alias(f"{c}_change") for c in VALUE_COLUMNS],
    )


def unusual_weeks(loaded: DataFrame, n: int = RECENT_ROWS, k: int = SPREADS) -> DataFrame:
    """Rows whose change is further from the usual one than ``k`` times its usual spread.

    Usual is the median change of the ``n`` rows before, spread the median
    distance from it; a row with fewer than 8 earlier changes is not judged.
    ``components_change`` far from ``change`` points to an error in the reported
    total, and ``driver`` is the component that moved most.
    """
    ordered = Window.partitionBy("feed_id").orderBy("as_of_date")
    moved = {c: F.col(c) - F.lag(c).over(ordered) for c in COMPONENTS}
    recent = F.collect_list("change").over(ordered.rowsBetween(-n, -1))  # leaves out nulls; at most n values
    rows = period_change(loaded).select("feed_id", "as_of_date", "change", recent.alias("recent"), *[m.alias(c) for c, m in moved.items()])

    def judge(usual: Column) -> Column:
        return F.struct(usual.alias("usual"), exact_median(F.transform("recent", lambda x: F.abs(x - usual))).alias("spread"))

    past = F.when((F.size("recent") >= LEAST_RECENT) & F.col("change").isNotNull(), with_value(exact_median(F.col("recent")), judge))
    judged = rows.withColumn("past", past).select("*", "past.usual", "past.spread")
    # Of equal moves the first component in column order wins: its position is compared last, reversed.
    moves = F.array(*[F.struct(F.abs(c).alias("size"), F.lit(-i).alias("place"), F.lit(c).alias("name")) for i, c in enumerate(COMPONENTS)])
    most = F.array_max(moves)
    return judged.filter(F.abs(F.col("change") - F.col("usual")) > F.lit(k) * F.col("spread")).select(
        "feed_id", "as_of_date", "change", F.col("usual").cast("double").alias("usual"), F.col("spread").cast("double").alias("spread"),
        sum((F.col(c) for c in COMPONENTS[1:]), F.col(COMPONENTS[0])).cast("decimal(26,2)").alias("components_change"),
        F.when(most["size"] > 0, most["name"]).alias("driver"),
    )
