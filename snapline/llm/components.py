"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.outputs import stage


def _signature(links: DataFrame) -> tuple:
    r = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(r)


def connected_components(spark: SparkSession, links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest reachable node of each linked node: columns ``node`` and ``component_id``.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, self
    links and nulls do not matter.  Nodes that are their component's smallest
    are left out, so unlinked nodes never enter the shuffle.

    Each round hangs every node on the smallest neighbour seen so far, first
    the larger and then the smaller neighbours, until all components are stars.
    Rounds are written to the shared folder, so a lost executor costs one round.
    """
    big, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stage(links.where("a <> b").select(big, small).distinct(), spark, name)
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        floor = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(floor, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        links = stage(down.select("x.a", F.col("x.m").alias("b")).where("a <> b").distinct(), spark, name)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
