"""Validation jobs: rule suites, single checks and quarantine views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import COMPONENTS, VALUE_COLUMNS
from snapline.operators import history as hist
from snapline.operators import quality as q
from snapline.operators import reconcile, responses
from snapline.plans.common import DATES_ONLY, TOTAL_ONLY, history
from snapline.sources import fetchlog, outputs, tables


def _wide_findings(spark, tables_dir) -> DataFrame:
    landing = tables.landing_rows(spark, tables_dir)
    undated = hist.undated_rows(landing).select("feed_id", "batch_id", "line_no")
    return q.wide_findings(hist.landing_history(landing), undated)


def validate_wide(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The wide rule suite per feed, written as a findings table, with the
    offending rows written beside it.  ``strict`` raises on the first failure.

    The history is built once and stored; findings and offending rows both
    read the stored copy.
    """
    landing = tables.landing_rows(spark, tables_dir)
    h = outputs.stage(hist.landing_history(landing), spark, "wide_history")
    undated = hist.undated_rows(landing).select("feed_id", "batch_id", "line_no")
    findings_path = outputs.write_parquet(q.wide_findings(h, undated), outputs.new_path(spark, "wide_findings"))
    outputs.write_parquet(q.offending_rows_wide(h), outputs.new_path(spark, "wide_offending"))
    findings = spark.read.parquet(findings_path)
    if strict:
        q.raise_on_failure(findings, "wide")
    return findings


def validate_long(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The long rule suite per feed on the long export, written as a findings table."""
    findings = q.order_long_findings(q.long_findings(tables.holdings_long(spark, tables_dir)))
    path = outputs.write_parquet(findings, outputs.new_path(spark, "long_findings"))
    out = q.order_long_findings(spark.read.parquet(path))
    if strict:
        q.raise_on_failure(out, "long")
    return out


def check_numeric_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and value column: stored cells that are missing or not numeric."""
    h = history(spark, tables_dir)
    counts = h.groupBy("feed_id").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in VALUE_COLUMNS])
    stacked = counts.select(
        "feed_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in VALUE_COLUMNS])),
    )
    return stacked.filter(F.col("n_rows") > 0)


def negative_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose reported total is negative."""
    return history(spark, tables_dir, TOTAL_ONLY).filter(F.col("total") < 0).select("feed_id", "as_of_date", "total")


def negative_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and component with negatives: how many and the least value."""
    h = history(spark, tables_dir, COMPONENTS)
    aggs = []
    for c in COMPONENTS:
        aggs += [F.count_if(F.col(c) < 0).alias(f"n_{c}"), F.min(F.when(F.col(c) < 0, F.col(c))).alias(f"m_{c}")]
    per_feed = h.groupBy("feed_id").agg(*aggs)
    stacked = per_feed.select(
        "feed_id",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("component"), F.col(f"n_{c}").alias("n_rows"), F.col(f"m_{c}").alias("min_value"))
            for c in COMPONENTS
        ])),
    )
    return stacked.filter(F.col("n_rows") > 0)


def profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: stored row count and the stored column list."""
    cols = F.array(*[F.lit(c) for c in q.WIDE_COLUMNS])
    return history(spark, tables_dir, DATES_ONLY).groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("columns", cols)


def component_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored row: sum of the components and its difference from the total."""
    return q.component_sum(history(spark, tables_dir)).select("feed_id", "as_of_date", "comp_sum", "total", "diff")


def reconciliation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored row: whether the component sum is off the total beyond tolerance."""
    return q.reconciliation_flags(history(spark, tables_dir)).select("feed_id", "as_of_date", "diff", "limit", "off")


def reconciliation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed with off rows: how many and the worst difference among them."""
    df = q.reconciliation_flags(history(spark, tables_dir)).filter(F.col("off"))
    return df.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_off"), F.max(F.abs("diff")).cast("decimal(31,2)").alias("worst")
    )


def offending_rows_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: stored wide rows breaking a rule, with the rules; written and returned."""
    path = outputs.write_parquet(q.offending_rows_wide(history(spark, tables_dir)), outputs.new_path(spark, "wide_offending"))
    return spark.read.parquet(path)


def check_numeric_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: long-export rows whose amount is missing or not numeric."""
    t = q.typed_long(tables.holdings_long(spark, tables_dir))
    return t.filter(F.col("value").isNull()).groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_rows"))


def negative_totals_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-export total rows with a negative amount, repeats kept."""
    t = q.typed_long(tables.holdings_long(spark, tables_dir))
    return t.filter(F.col("is_total") & (F.col("value") < 0)).select(
        "feed_id", F.col("date").alias("as_of_date"), "category", F.col("value").alias("amount")
    )


def negatives_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and non-total category with negatives: count and minimum, largest counts first."""
    return q.negatives_by_category(tables.holdings_long(spark, tables_dir))


def profile_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: long-export rows and distinct categories."""
    stats = q.long_category_stats(q.typed_long(tables.holdings_long(spark, tables_dir)))
    return stats.groupBy("feed_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count_distinct("cat").alias("n_categories")
    )


def offending_rows_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: long-export rows breaking a rule, with the rules; written and returned."""
    df = q.offending_rows_long(tables.holdings_long(spark, tables_dir))
    path = outputs.write_parquet(df, outputs.new_path(spark, "long_offending"))
    return spark.read.parquet(path)


def first_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the first failing check in the fixed order a strict run raises on."""
    wide = _wide_findings(spark, tables_dir)
    long = q.long_findings(tables.holdings_long(spark, tables_dir))
    return q.first_failure(wide, long)


def validate_responses(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The wide rules on fetched responses before any row is stored, written as a findings table.

    ``strict`` raises on the first failure.
    """
    classified = fetchlog.classify(tables.fetch_attempts(spark, tables_dir)).filter(F.col("ok"))
    findings = responses.response_findings(fetchlog.distinct_attempts(classified.select("attempt_id", "feed_id", "lines")))
    stored = outputs.stage(findings, spark, "response_findings")
    if strict:
        q.raise_on_failure(stored, "response")
    return stored


def reconcile_long_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the long export that the stored history does not confirm.

    Writes the typed export in date and category order, and the rows without a
    date or category to quarantine.
    """
    long = tables.holdings_long(spark, tables_dir)
    outputs.write_parquet(long.filter(~reconcile.is_placed()), outputs.new_path(spark, "long_quarantine"))
    ordered = outputs.write_parquet(reconcile.in_order(reconcile.typed_cells(long)), outputs.new_path(spark, "long_by_date"))
    return reconcile.unconfirmed_cells(spark.read.parquet(ordered), history(spark, tables_dir))
