"""Wide rules on fetched responses, with the components taken from each response's own header.

Column order and header case make no difference: every cell is judged under
its normalised name.  Each data line yields one entry per amount and one for
the difference between its components and its total, so a single aggregation
gives all findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.config import AMOUNT_TYPE, FINDING_WORST_TYPE
from snapline.functions.numeric import is_close
from snapline.functions.parse import amount
from snapline.sources import payloads

FINDING = f"struct<rule: string, severity: string, subject: string, n_rows: bigint, worst: {FINDING_WORST_TYPE}>"


def _finding(rule: str, severity: str, subject: Column, n_rows: Column, worst: Column) -> Column:
    return F.struct(F.lit(rule), F.lit(severity), subject, n_rows, worst).cast(FINDING)


def has_bad_header(names: Column) -> Column:
    """True when a header repeats a name or lacks the total."""
    return ~F.array_contains(names, "total") | (F.size(F.array_distinct(names)) != F.size(names))


def response_findings(ok_attempts: DataFrame) -> DataFrame:
    """Findings per feed over successful responses, one row per ``attempt_id`` with its ``lines``.

    Bodies with a bad header are counted and judged no further.
    """
    headed = payloads.with_header(ok_attempts).select("feed_id", "lines", "hcells", "names", "header_line")
    bad = has_bad_header(F.col("names"))
    refused = headed.filter(bad).groupBy("feed_id").agg(F.count("*").alias("n"))
    nothing = F.lit(None)
    headers = refused.select("feed_id", F.inline(F.array(_finding("bad_header", "fail", nothing, F.col("n"), nothing))))

    lines = payloads.data_lines(headed.filter(~bad))
    amounts = F.transform("names", lambda name, i: F.struct(name.alias("name"), amount(F.get("cells", i)).alias("value")))
    judged = lines.select("feed_id", F.filter(amounts, lambda a: a["name"] != "as_of_date").alias("amounts"))
    total = F.get(F.filter("amounts", lambda a: a["name"] == "total"), F.lit(0))["value"]
    parts = F.filter("amounts", lambda a: a["name"] != "total")
    held = F.aggregate(parts, F.lit(0).cast("decimal(36,2)"), lambda s, a: (s + F.coalesce(a["value"], F.lit(0).cast(AMOUNT_TYPE))).cast("decimal(36,2)"))
    judged = judged.withColumn("total", total).withColumn("off", (held - total).cast("decimal(37,2)"))
    far = F.when(~is_close("off", "total"), F.abs("off"))

    cells = judged.select("feed_id", far.alias("far"), F.posexplode("amounts").alias("i", "a"))
    sums = cells.groupBy("feed_id", F.col("a.name").alias("name")).agg(
        F.count_if(F.col("a.value").isNull()).alias("n_null"), F.count_if(F.col("a.value") < 0).alias("n_negative"),
        F.min("a.value").alias("least"),
        # Every judged line has exactly one total, so its rows count each line once.
        F.count("far").alias("n_far"), F.max("far").alias("farthest"),
    )
    name, is_total = F.col("name"), F.col("name") == "total"
    found = F.array(
        _finding("non_numeric", "fail", name, F.col("n_null"), nothing),
        F.when(is_total, _finding("negative_total", "fail", nothing, F.col("n_negative"), F.col("least")))
        .otherwise(_finding("negative_component", "warn", name, F.col("n_negative"), F.col("least"))),
        _finding("reconciliation", "warn", nothing, F.when(is_total, F.col("n_far")).otherwise(0), F.col("farthest")),
    )
    return headers.unionByName(sums.select("feed_id", F.inline(found))).filter(F.col("n_rows") > 0)
