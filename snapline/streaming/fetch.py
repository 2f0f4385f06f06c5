"""The fetch log as a stream: period outcomes and the backfill history.

Outcomes are a stateful streaming aggregation per period.  Its aggregates
ignore repeats, so a log line repeated in a later micro-batch changes
nothing, and the state store carries them across restarts.

The backfill keeps a changelog of *candidates*: every data row of every
successful, accepted body, and one marker row for each successful body that
was rejected.  For each key touched by a micro-batch the current row is
re-resolved from the candidates exactly as the batch backfill chooses it
(per run the least successful attempt, which yields nothing when rejected;
then the least run_id and earliest line) and written to the history
changelog, so a stored row is replaced only by one from a smaller run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.operators import ingest
from snapline.operators.history import keep_first
from snapline.sources import fetchlog, outputs, payloads
from snapline.sources.tables import SCHEMAS
from snapline.streaming.changelog import latest_per_key, read_epochs, write_epoch


def attempt_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fetch-log folder as a streaming DataFrame with the fixed attempt schema."""
    r = spark.readStream.schema(SCHEMAS["fetch_attempts"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def run_outcome_stream(spark: SparkSession, folder: str, changes: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, aggregates=fetchlog.period_aggregates) -> None:
    """Maintain ``aggregates`` per period; each micro-batch upserts changed periods."""
    classified = fetchlog.classify(attempt_stream(spark, folder, max_files_per_trigger)).drop("body", "lines")
    agg = classified.groupBy(*fetchlog.PERIOD).agg(*aggregates())
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch_id: write_epoch(df, changes, epoch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def outcomes_view(spark: SparkSession, changes: str) -> DataFrame:
    """Current outcome per period from the latest upsert of each period."""
    latest = latest_per_key(read_epochs(spark, changes), list(fetchlog.PERIOD))
    return fetchlog.finish_outcomes(latest)


def run_skip_stream(spark: SparkSession, folder: str, changes: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Maintain what is known of each period's failures, for :func:`skipped_updates`."""
    run_outcome_stream(spark, folder, changes, checkpoint, max_files_per_trigger, fetchlog.failure_aggregates)


def skipped_updates(spark: SparkSession, changes: str, runs: DataFrame) -> DataFrame:
    """Periods of update runs that no attempt has fetched so far, written as a table and read back.

    A period leaves the list once a later micro-batch brings a successful attempt.
    """
    latest = latest_per_key(read_epochs(spark, changes), list(fetchlog.PERIOD))
    updates = runs.filter(F.col("kind") == "update").select("run_id")
    return outputs.stage(fetchlog.finish_skipped(latest).join(updates, "run_id", "left_semi"), spark, "update_skipped_periods")


CANDIDATE_COLUMNS = [*KEY, "run_id", "attempt_no", "line_no", "rejected", *VALUE_COLUMNS]


def candidates(classified: DataFrame) -> DataFrame:
    """Candidate rows of successful attempts: data rows of accepted bodies,
    dated by the requested date, and one marker row per rejected body."""
    ok = classified.filter(F.col("ok"))
    headed = payloads.with_header(ok).withColumn("rejected", payloads.is_rejected(F.col("names")))
    rows = payloads.wide_rows(headed.filter(~F.col("rejected")))
    rows = rows.withColumn("as_of_date", F.col("requested_date")).select(*CANDIDATE_COLUMNS)
    markers = headed.filter(F.col("rejected")).select(
        "feed_id",
        F.col("requested_date").alias("as_of_date"),
        "run_id",
        "attempt_no",
        F.lit(0).alias("line_no"),
        "rejected",
        *[F.lit(None).cast("decimal(24,2)").alias(c) for c in VALUE_COLUMNS],
    )
    return rows.unionByName(markers)


def resolve(cands: DataFrame) -> DataFrame:
    """Current history rows from candidates: per run the first line of its least
    successful attempt (nothing when that body was rejected), then per key the
    least run_id."""
    per_run = keep_first(cands, (*KEY, "run_id"), order=("attempt_no", "line_no"))
    usable = per_run.filter(~F.col("rejected"))
    best = keep_first(usable.drop("rejected", "attempt_no"), KEY, order=("run_id", "line_no"))
    return best.select(*ingest.WIDE_FETCH_COLUMNS)


class FetchBackfill:
    """``foreachBatch`` handler for the streamed backfill."""

    def __init__(self, backfill_runs: DataFrame, candidates_path: str, history_path: str, rejected_path: str):
        self.runs = backfill_runs.select("run_id")
        self.cands = candidates_path
        self.history = history_path
        self.rejected = rejected_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        ok = fetchlog.classify(batch).filter(F.col("ok")).drop("body")
        att = fetchlog.distinct_attempts(ok).join(self.runs, "run_id", "left_semi")
        write_epoch(ingest.rejected_bodies(att), self.rejected, epoch_id)
        keys = write_epoch(candidates(att), self.cands, epoch_id, by_key=True).select(*KEY).distinct()
        stored = read_epochs(spark, self.cands, upto=epoch_id, keys=keys)
        if stored is None:  # no successful response so far
            return
        known = stored.join(keys, list(KEY), "left_semi").drop("epoch")
        best = resolve(known)
        changes = keys.join(best, list(KEY), "left").withColumn("deleted", F.col("run_id").isNull())
        write_epoch(changes, self.history, epoch_id, by_key=True)


def run_backfill_stream(spark: SparkSession, folder: str, runs: DataFrame, paths: dict[str, str], checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Build the backfill history from the fetch-log folder as a stream.

    ``paths`` names the changelog folders: ``candidates``, ``history`` and
    ``rejected``.  ``runs`` is the static run registry.
    """
    handler = FetchBackfill(runs.filter(F.col("kind") == "backfill"), paths["candidates"], paths["history"],
                            paths["rejected"])
    q = (
        attempt_stream(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def backfill_view(spark: SparkSession, history_path: str) -> DataFrame:
    """Current streamed backfill history (latest resolution per key, deletions dropped)."""
    latest = latest_per_key(read_epochs(spark, history_path), list(KEY))
    return latest.filter(~F.col("deleted")).select(*ingest.WIDE_FETCH_COLUMNS)


def compact_changes(keys: list[str]):
    """Reducer for latest-per-key changelogs (outcomes, history changes)."""
    return lambda rows: latest_per_key(rows, keys, keep_epoch=True)


def compact_candidates(rows: DataFrame) -> DataFrame:
    """Reducer for the candidate changelog: per run and key only the candidate
    the resolution can pick (least attempt, then line), with its epoch."""
    return keep_first(rows, (*KEY, "run_id"), order=("attempt_no", "line_no"))
