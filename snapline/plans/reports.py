"""Report jobs: the tables behind the holdings charts, for every feed at once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.config import COMPONENTS, DEFAULT_ANCHOR, ROLLING_ROWS, TRAILING_YEARS, VALUE_COLUMNS
from snapline.functions.numeric import safe_share as share_of_total
from snapline.functions.text import category_label, is_total
from snapline.operators import asof, changes, composition, ranges, trends
from snapline.plans.common import DATES_ONLY, TOTAL_ONLY, history, loaded
from snapline.sources import outputs, tables


def report_weekly_change(spark: SparkSession, tables_dir: str, n: int = ROLLING_ROWS) -> DataFrame:
    """Each feed's weekly change in total and its ``n``-row rolling mean (doubles)."""
    return changes.weekly_change_report(loaded(spark, tables_dir, TOTAL_ONLY), n)


def period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's change in total from the previous stored row (exact decimals)."""
    df = changes.period_change(loaded(spark, tables_dir, TOTAL_ONLY))
    return df.select("feed_id", "as_of_date", "total", "change")


def rolling_change(spark: SparkSession, tables_dir: str, n: int = ROLLING_ROWS) -> DataFrame:
    """Each feed's mean weekly change over the last ``n`` rows, skipping missing changes."""
    df = changes.rolling_change(changes.period_change(loaded(spark, tables_dir, TOTAL_ONLY)), n)
    return df.select("feed_id", "as_of_date", "change", "rolling_change")


def component_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's week-over-week change of every component and of the total, in long form."""
    return changes.component_change(loaded(spark, tables_dir))


def trailing_years(spark: SparkSession, tables_dir: str, years: int = TRAILING_YEARS) -> DataFrame:
    """Each feed's rows from its last ``years`` calendar years."""
    return ranges.trailing_years(loaded(spark, tables_dir), years)


def range_presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly change narrowed to the 6m, 1y, 2y and all zoom presets."""
    df = changes.period_change(loaded(spark, tables_dir, TOTAL_ONLY))
    return ranges.range_presets(df).select("preset", "feed_id", "as_of_date", "total", "change")


def since_anchor(spark: SparkSession, tables_dir: str, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Each feed's rows on or after its anchor, or all rows when none is that late."""
    df = changes.since_anchor(loaded(spark, tables_dir, TOTAL_ONLY), tables.feeds(spark, tables_dir), default)
    return df.select("feed_id", "as_of_date", "total")


def resolve_anchor(spark: SparkSession, tables_dir: str, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Each feed's anchor, effective anchor and heading date."""
    return changes.resolve_anchor(history(spark, tables_dir, DATES_ONLY), tables.feeds(spark, tables_dir), default)


def change_since_anchor(spark: SparkSession, tables_dir: str, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Each feed's total rebased at its effective anchor."""
    df = changes.change_since_anchor(loaded(spark, tables_dir, TOTAL_ONLY), tables.feeds(spark, tables_dir), default)
    return df.select("feed_id", "as_of_date", "total", "cumulative_change")


def report_cumulative(spark: SparkSession, tables_dir: str, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Change in total since the effective anchor, from that date on (doubles)."""
    df = changes.change_since_anchor(loaded(spark, tables_dir, TOTAL_ONLY), tables.feeds(spark, tables_dir), default)
    return df.select(
        "feed_id", "as_of_date", "anchor_date", F.col("cumulative_change").cast("double").alias("cumulative_change")
    )


def stacked_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's components stacked in column order into band edges."""
    return composition.stacked_bands(loaded(spark, tables_dir))


def safe_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's share of the reported total, 0.0 where the total is 0."""
    return composition.shares(loaded(spark, tables_dir))


def report_composition_levels(spark: SparkSession, tables_dir: str, years: int = TRAILING_YEARS) -> DataFrame:
    """Stacked component levels over the trailing years, with labels."""
    return composition.composition_levels_report(loaded(spark, tables_dir), years)


def report_composition_shares(spark: SparkSession, tables_dir: str, years: int = TRAILING_YEARS) -> DataFrame:
    """Stacked component shares of the reported total over the trailing years."""
    return composition.composition_shares_report(loaded(spark, tables_dir), years)


def report_total(spark: SparkSession, tables_dir: str, years: int = TRAILING_YEARS,
                 default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Trailing-years total with the anchor marker and whether it is in range."""
    return ranges.total_report(loaded(spark, tables_dir, TOTAL_ONLY), tables.feeds(spark, tables_dir), years, default)


def marker_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dated marker falls inside each feed's stored span."""
    return ranges.marker_in_range(tables.markers(spark, tables_dir), history(spark, tables_dir, DATES_ONLY))


def marker_impact(spark: SparkSession, tables_dir: str, n: int = ROLLING_ROWS) -> DataFrame:
    """How fast each portfolio grew or shrank on the ``n`` rows before and after each marker in its span."""
    levels = outputs.stage(loaded(spark, tables_dir, TOTAL_ONLY), spark, "loaded_totals")  # read for the spans and the lookup
    shown = ranges.marker_in_range(tables.markers(spark, tables_dir), levels).filter(F.col("shown"))
    return asof.marker_impact(shown, levels, n)


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All portfolios added up per currency and Wednesday, each at its latest known level."""
    return asof.group_totals(loaded(spark, tables_dir), tables.feeds(spark, tables_dir))


def growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each portfolio's phases of sustained growth and decline, and how much every holding changed in them."""
    return trends.growth_phases(loaded(spark, tables_dir))


def unusual_weeks(spark: SparkSession, tables_dir: str, n: int = trends.RECENT_ROWS, k: int = trends.SPREADS) -> DataFrame:
    """Weeks whose change in total stands out from the portfolio's ``n`` rows before."""
    return trends.unusual_weeks(loaded(spark, tables_dir), n, k)


def category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label and total test for every category text that occurs."""
    long = tables.holdings_long(spark, tables_dir)
    seen = long.select("category").filter(F.col("category").isNotNull())
    known = spark.createDataFrame([(c,) for c in VALUE_COLUMNS], "category string")
    cats = seen.unionByName(known).distinct()
    return cats.select("category", category_label("category").alias("label"), is_total("category").alias("is_total"))


def bundle(wide_loaded: DataFrame, feeds: DataFrame, generated_at: _dt.datetime,
           n: int = ROLLING_ROWS, years: int = TRAILING_YEARS, default: _dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """All five report series from one loaded wide table, as (report, feed_id,
    as_of_date, series, value, generated_at) rows.

    Every series needs only windows partitioned by feed, so they are computed
    in one pass: the loaded table is shuffled once, and each row emits its
    series rows with a single ``inline`` (weekly change and its rolling mean;
    the change since the effective anchor on or after it; stacked levels,
    shares and the total within the trailing years).
    """
    feed = Window.partitionBy("feed_id")
    ordered = feed.orderBy("as_of_date")
    d, total = F.col("as_of_date"), F.col("total")
    df = changes.with_anchor(wide_loaded, feeds, default)
    df = df.withColumn("_change", total - F.lag("total").over(ordered))
    roll = ordered.rowsBetween(-(n - 1), 0)
    df = df.withColumn(
        "_rolling", F.try_divide(F.sum("_change").over(roll).cast("double"), F.count("_change").over(roll).cast("double"))
    )
    df = df.withColumn("_eff", F.coalesce(F.min(F.when(d >= F.col("anchor"), d)).over(feed), F.min(d).over(feed)))
    df = df.withColumn("_cut", F.add_months(F.max(d).over(feed), -12 * years))
    df = df.withColumn("_base", F.first(F.when(d == F.col("_eff"), total), ignorenulls=True).over(feed))
    df = df.withColumn("_lo", F.min(F.when(d >= F.col("_cut"), d)).over(feed)).withColumn("_hi", F.max(d).over(feed))

    def row(report, series, value, keep):
        return F.struct(
            F.lit(report).alias("report"), F.lit(series).cast("string").alias("series"),
            value.cast("double").alias("value"), keep.alias("_keep"),
        )

    since = d >= F.col("_eff")
    trailing = d >= F.col("_cut")
    rows = [
        row("weekly_change", "change", F.col("_change"), F.lit(True)),
        row("weekly_change", "rolling_change", F.col("_rolling"), F.lit(True)),
        row("cumulative", "cumulative_change", total - F.col("_base"), since),
    ]
    rows += [row("levels", c, F.col(c), trailing) for c in COMPONENTS]
    rows += [row("shares", c, share_of_total(c, "total"), trailing) for c in COMPONENTS]
    rows.append(row("total", "total", total, trailing))
    out = df.select("feed_id", "as_of_date", F.inline(F.array(*rows))).filter(F.col("_keep")).drop("_keep")
    out = out.select("report", "feed_id", "as_of_date", "series", "value")
    return out.withColumn("generated_at", F.lit(generated_at).cast("timestamp"))


def report_bundle(spark: SparkSession, tables_dir: str, generated_at: _dt.datetime | None = None) -> DataFrame:
    """All five report series for every feed from one load, written as one table.

    The landing rows are scanned and deduplicated once, and the five series
    come out of a single window pass over the loaded table.
    """
    if generated_at is None:
        generated_at = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    out = bundle(loaded(spark, tables_dir), tables.feeds(spark, tables_dir), generated_at)
    path = outputs.write_parquet(out, outputs.new_path(spark, "report_bundle"))
    return spark.read.parquet(path)
