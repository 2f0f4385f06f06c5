"""Jobs over the landing folder: typed history, its exports and audits."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.functions.parse import amount, iso_date, iso_date_or_datetime
from snapline.operators import audit, composition, periods
from snapline.operators import history as hist
from snapline.plans.common import DATES_ONLY, history, typed_landing
from snapline.sources import outputs, tables

WIDE_CSV_COLUMNS = ["feed_id", "as_of_date", *VALUE_COLUMNS]


def build_history(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Write the typed wide history, sorted by feed and date, to a new folder,
    and the landing rows without a date to a quarantine folder.

    Returns ``(history_path, quarantine_path)``.
    """
    landing = tables.landing_rows(spark, tables_dir)
    quarantine = outputs.write_parquet(hist.undated_rows(landing), outputs.new_path(spark, "landing_quarantine"))
    h = hist.landing_history(landing).orderBy("feed_id", "as_of_date")
    path = outputs.write_parquet(h, outputs.new_path(spark, "wide_history"))
    return path, quarantine


def landing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed wide history from all landing rows: oldest copy per feed and date.

    Written sorted to a new folder (undated rows quarantined); returns the stored table.
    """
    path, _ = build_history(spark, tables_dir)
    return spark.read.parquet(path)


def load_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics load: the history with every missing amount set to zero."""
    return hist.load_wide(history(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landing row with its date and amounts converted (bad cells null)."""
    return typed_landing(spark, tables_dir)


def dedupe_keep_first(spark: SparkSession, tables_dir: str, keys=KEY) -> DataFrame:
    """The first whole landing row per key in ingest order, cells left as text."""
    return hist.dedupe_keep_first(tables.landing_rows(spark, tables_dir), keys)


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landing row's eight value cells as one text row per category."""
    rows = hist.distinct_rows(
        tables.landing_rows(spark, tables_dir).select("batch_id", "line_no", *KEY, *VALUE_COLUMNS)
    )
    return composition.wide_to_long(rows, VALUE_COLUMNS, ("batch_id", "line_no", *KEY))


def stored_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: how many dates are stored, the first and the last (date column only)."""
    h = history(spark, tables_dir, DATES_ONLY).select(*KEY)
    return h.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("as_of_date").alias("first_date"), F.max("as_of_date").alias("last_date")
    )


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored date per feed; null for a registered feed with nothing stored."""
    m = periods.marks(history(spark, tables_dir, DATES_ONLY))
    reg = tables.feeds(spark, tables_dir).select("feed_id")
    return reg.join(m, "feed_id", "full_outer").select("feed_id", "mark")


def next_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First as-of date strictly after each feed's latest stored date."""
    return periods.next_period(history(spark, tables_dir, DATES_ONLY), tables.feeds(spark, tables_dir))


def date_parse_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of landings, long exports and markers, parsed and re-formatted."""
    texts = (
        tables.landing_rows(spark, tables_dir).select(F.col("as_of_date").alias("text"))
        .unionByName(tables.holdings_long(spark, tables_dir).select(F.col("as_of_date").alias("text")))
        .unionByName(tables.markers(spark, tables_dir).select(F.col("marker_date").alias("text")))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    parsed = iso_date_or_datetime("text")
    return texts.select("text", parsed.alias("parsed"), F.date_format(parsed, "yyyy-MM-dd").alias("iso"))


def approx_stored_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: distinct landed dates (bitmap count) and exact distinct landing rows."""
    rows = hist.distinct_rows(
        tables.landing_rows(spark, tables_dir).select(
            "batch_id", "line_no", "feed_id", iso_date("as_of_date").alias("as_of_date")
        )
    )
    return audit.distinct_dates(rows)


def check_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: missing dates and dates going backwards in ingest order."""
    rows = tables.landing_rows(spark, tables_dir).select(
        "batch_id", "line_no", "feed_id", iso_date("as_of_date").alias("as_of_date")
    )
    return audit.date_order(hist.distinct_rows(rows))


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that re-send a stored date with different values."""
    return audit.revision_audit(typed_landing(spark, tables_dir))


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of each feed and date with the time it was valid."""
    return hist.version_history(tables.landing_rows(spark, tables_dir))


def duplicate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed dates delivered more than once, with files and distinct versions."""
    return audit.duplicate_dates(typed_landing(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """Per feed and class, rows landed more than ``lag_days`` after their date."""
    typed = hist.coerce_landing(tables.landing_rows(spark, tables_dir), extra=("landed_at",))
    return audit.late_arrivals(hist.distinct_rows(typed), lag_days)


def export_wide_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed history as CSV with a header row to a new folder; returns it read back as text."""
    h = history(spark, tables_dir).select(*WIDE_CSV_COLUMNS).orderBy("feed_id", "as_of_date")
    path = outputs.write_csv(h, outputs.new_path(spark, "wide_csv"))
    return outputs.read_csv_text(spark, path, WIDE_CSV_COLUMNS)


def export_wide_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed history as Parquet partitioned by year to a new folder; returns it read back."""
    h = history(spark, tables_dir).select(*WIDE_CSV_COLUMNS).withColumn("year", F.year("as_of_date"))
    # Range partitioning gives each task a narrow span of years, so the write
    # makes about one file per task and year folder instead of tasks x years.
    ordered = h.repartitionByRange("year", "feed_id")
    path = outputs.publish(ordered, spark, "wide_parquet_by_year", partition_by=("year",))
    back = spark.read.parquet(path)
    return back.select(*WIDE_CSV_COLUMNS, F.col("year").cast("int").alias("year"))


def refresh(spark: SparkSession, wide: DataFrame) -> dict[str, str]:
    """From a stored wide history, publish wide Parquet, long CSV and long Parquet.

    Each output is written to a new folder and then marked current (see
    :func:`outputs.publish`), so no path the job reads is replaced, a failed
    run leaves the previous versions current, and a rerun produces the same
    contents.  Returns the written paths.
    """
    wide_path = outputs.publish(wide, spark, "wide_parquet")
    stored = spark.read.parquet(wide_path)
    long = composition.wide_to_long(stored)
    long_csv = outputs.publish(long, spark, "long_csv", fmt="csv")
    long_parquet = outputs.publish(long, spark, "long_parquet")
    return {"wide_parquet": wide_path, "long_csv": long_csv, "long_parquet": long_parquet}


LONG_CSV_COLUMNS = ["feed_id", "as_of_date", "category", "amount"]


def export_long_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the long table (eight rows per stored row) as CSV with a header
    to a new folder; returns it read back with every column as text.

    Amounts are plain decimals with two fraction digits; a null amount is an
    empty field and reads back as null.
    """
    paths = refresh(spark, history(spark, tables_dir))
    return outputs.read_csv_text(spark, paths["long_csv"], LONG_CSV_COLUMNS)


def refresh_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild wide Parquet, long CSV and long Parquet from the history; returns the long rows."""
    paths = refresh(spark, history(spark, tables_dir))
    return spark.read.parquet(paths["long_parquet"])


def csv_history_store(spark: SparkSession, tables_dir: str, first_new_batch: int | None = None) -> DataFrame:
    """Keep the history in a CSV store: write it, append the dates it lacks, read it back typed.

    Files before ``first_new_batch`` make the first store, the others the later
    delivery; by default about half of the range of batch ids lies on each side.
    """
    landing = tables.landing_rows(spark, tables_dir)
    if first_new_batch is None:
        low, high = landing.agg(F.min("batch_id"), F.max("batch_id")).first()
        first_new_batch = 0 if low is None else low + (high - low + 1) // 2
    is_new = F.coalesce(F.col("batch_id") >= first_new_batch, F.lit(False))
    path = outputs.new_path(spark, "history_csv")
    for delivery in (landing.filter(~is_new), landing.filter(is_new)):
        append_history_csv(spark, hist.landing_history(delivery), path)
    return read_history_csv(spark, path)


def append_history_csv(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the rows whose feed and date the CSV store lacks; creates a missing store."""
    try:
        stored = read_history_csv(spark, path).select(*[F.col(k).alias(f"stored_{k}") for k in KEY])
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        same = [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in KEY]
        rows = rows.join(stored, same[0] & same[1], "left_anti")
    outputs.append_csv(rows.select(*KEY, *VALUE_COLUMNS), path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of a CSV store; fails where a file's header is not the store's."""
    text = outputs.read_csv_text(spark, path, [*KEY, *VALUE_COLUMNS])
    return text.select(F.col("feed_id").cast("bigint").alias("feed_id"), iso_date("as_of_date").alias("as_of_date"),
                       *[amount(c).alias(c) for c in VALUE_COLUMNS])
