"""Landing files as a stream: typed history, quarantine, long rows, findings, marks.

Files dropped in a landing folder are read with the fixed landing schema.
For each micro-batch the handler keeps, per feed and date, the incoming row
only when it beats the stored one in ingest order (a new date, or a smaller
``(batch_id, line_no)``), so a later revision of a stored date is ignored
and a late new date is accepted.  The comparison reads only the feed parts and
years of the store that the micro-batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import AMOUNT_TYPE, KEY, VALUE_COLUMNS
from snapline.operators import composition, quality
from snapline.operators import history as hist
from snapline.sources.outputs import stage
from snapline.sources.tables import SCHEMAS
from snapline.streaming.changelog import latest_per_key, read_epochs, write_epoch

ORDER = ("batch_id", "line_no")
HISTORY_COLUMNS = [*KEY, *VALUE_COLUMNS, *ORDER]
HISTORY_SCHEMA = f"feed_id bigint, as_of_date date, {', '.join(f'{c} {AMOUNT_TYPE}' for c in VALUE_COLUMNS)}, batch_id bigint, line_no int"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a streaming DataFrame with the fixed landing schema."""
    r = spark.readStream.schema(SCHEMAS["landing_rows"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _earlier(a_batch, a_line, b_batch, b_line):
    return (a_batch < b_batch) | ((a_batch == b_batch) & (a_line < b_line))


@dataclass
class LandingSinks:
    """Changelog folders maintained by :class:`LandingIngest` (None = not kept)."""

    history: str
    quarantine: str | None = None
    long: str | None = None
    findings: str | None = None


class LandingIngest:
    """``foreachBatch`` handler: append winning rows and refresh derived outputs."""

    def __init__(self, sinks: LandingSinks):
        self.sinks = sinks

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        s = self.sinks
        typed = hist.coerce_landing(batch)
        quarantined = None
        if s.quarantine:
            quarantined = write_epoch(hist.undated_rows(batch), s.quarantine, epoch_id)
        dated = typed.filter(F.col("as_of_date").isNotNull())
        incoming, keys = hist.keep_first(dated, KEY).select(*HISTORY_COLUMNS), dated.select(*KEY).distinct()
        prior = read_epochs(spark, s.history, before=epoch_id, keys=keys)
        if prior is not None:
            stored = hist.keep_first(
                prior.select(*KEY, *ORDER).join(keys, list(KEY), "left_semi"), KEY
            ).select(*KEY, F.col("batch_id").alias("_pb"), F.col("line_no").alias("_pl"))
            joined = incoming.join(stored, list(KEY), "left")
            wins = F.col("_pb").isNull() | _earlier(F.col("batch_id"), F.col("line_no"), F.col("_pb"), F.col("_pl"))
            incoming = joined.filter(wins).select(*HISTORY_COLUMNS)
        new_rows = write_epoch(incoming, s.history, epoch_id, by_key=True)
        if s.long:
            long = composition.wide_to_long(new_rows, VALUE_COLUMNS, (*KEY, *ORDER))
            write_epoch(long, s.long, epoch_id, by_key=True, gather=False)
        if s.findings:
            feeds = new_rows.select("feed_id")
            if quarantined is not None:
                feeds = feeds.unionByName(quarantined.select("feed_id"))
            feeds = feeds.distinct()
            h = history_view(spark, s.history, upto=epoch_id, keys=feeds).join(feeds, "feed_id", "left_semi")
            undated = None
            if s.quarantine:
                q = read_epochs(spark, s.quarantine, upto=epoch_id)
                undated = q.join(feeds, "feed_id", "left_semi").select("feed_id", "batch_id", "line_no").distinct()
            findings = quality.wide_findings(h, undated)
            before = read_epochs(spark, s.findings, before=epoch_id)
            if before is not None:
                findings = findings.unionByName(compact_findings(before).drop("epoch").join(feeds, "feed_id", "left_anti"))
            write_epoch(findings, s.findings, epoch_id)


def compact_history(rows: DataFrame) -> DataFrame:
    """Reducer for the history and long changelogs' compaction: per key the row
    first in ingest order, with its epoch."""
    keys = [*KEY, "category"] if "category" in rows.columns else list(KEY)
    return hist.keep_first(rows, keys)


def compact_marks(rows: DataFrame) -> DataFrame:
    """Reducer for the marks changelog: the greatest mark per feed."""
    return rows.groupBy("feed_id").agg(F.max("mark").alias("mark"), F.max("epoch").alias("epoch"))


def compact_findings(rows: DataFrame) -> DataFrame:
    """Reducer for the findings changelog: the latest epoch, which holds every feed's findings."""
    return rows.join(rows.agg(F.max("epoch").alias("epoch")), "epoch", "left_semi")


def history_view(spark: SparkSession, path: str, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Current typed history: per feed and date the stored row first in ingest order.

    With ``keys`` only the parts of the store that can hold them are read.
    """
    df = read_epochs(spark, path, upto=upto, keys=keys)
    if df is None:  # only undated rows have landed so far
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return hist.keep_first(df.drop("epoch"), KEY).select(*HISTORY_COLUMNS)


def long_view(spark: SparkSession, path: str) -> DataFrame:
    """Current long rows: per feed, date and category, the version first in ingest order.

    A micro-batch stores a feed's date once, so only dates stored by several
    of them have versions to choose from; all others are taken as they are.
    """
    df = read_epochs(spark, path)
    epochs = df.groupBy(*KEY).agg(F.min("epoch").alias("first"), F.max("epoch").alias("last"))
    # Stored, they are known to be few before the long rows would be shuffled to join them.
    again = stage(epochs.where("first < last").select(*[F.col(k).alias(f"_{k}") for k in KEY]), spark, "dates_stored_again")
    same = F.col("feed_id").eqNullSafe(F.col("_feed_id")) & (F.col("as_of_date") == F.col("_as_of_date"))
    kept = hist.keep_first(df.join(again, same, "left_semi").drop("epoch"), (*KEY, "category"))
    columns = [*KEY, "category", "amount"]
    return df.join(again, same, "left_anti").select(*columns).unionByName(kept.select(*columns))


def findings_view(spark: SparkSession, path: str) -> DataFrame:
    """Current findings of all feeds: each micro-batch replaces the whole table."""
    return compact_findings(read_epochs(spark, path)).drop("epoch")


def run_landing_stream(spark: SparkSession, folder: str, sinks: LandingSinks, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``folder`` (``availableNow``) and stop.

    Rerunning with the same ``checkpoint`` resumes after the files already
    processed; schedule it, or use a processing-time trigger, to keep up.
    """
    q = (
        landing_stream(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(LandingIngest(sinks))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_mark_stream(spark: SparkSession, folder: str, marks: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Track each feed's latest dated landing row with a stateful streaming aggregation.

    The running ``max`` lives in the state store; each micro-batch emits only
    the feeds whose mark changed ("update" mode) into the marks changelog.
    """
    from snapline.functions.parse import iso_date

    s = landing_stream(spark, folder, max_files_per_trigger)
    agg = (
        s.select("feed_id", iso_date("as_of_date").alias("as_of_date"))
        .filter(F.col("as_of_date").isNotNull())
        .groupBy("feed_id")
        .agg(F.max("as_of_date").alias("mark"))
    )
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch_id: write_epoch(df, marks, epoch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def marks_view(spark: SparkSession, path: str) -> DataFrame:
    """Current mark per feed (the greatest ever emitted, so it never decreases)."""
    return read_epochs(spark, path).groupBy("feed_id").agg(F.max("mark").alias("mark"))


__all__ = [
    "LandingIngest",
    "LandingSinks",
    "compact_findings",
    "compact_history",
    "compact_marks",
    "findings_view",
    "history_view",
    "landing_stream",
    "latest_per_key",
    "long_view",
    "marks_view",
    "run_landing_stream",
    "run_mark_stream",
]
