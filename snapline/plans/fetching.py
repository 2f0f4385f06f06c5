"""Jobs over the fetch log: outcomes, parsing, backfill, rerun and update."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import KEY, VALUE_COLUMNS
from snapline.functions.parse import iso_date
from snapline.operators import ingest, periods, union
from snapline.operators.history import coerce_landing, keep_first
from snapline.plans.common import DATES_ONLY, history
from snapline.plans.landing import refresh
from snapline.sources import fetchlog, outputs, payloads, tables

DEFAULT_RERUN_CUTOFF = _dt.datetime(2015, 1, 1, tzinfo=_dt.timezone.utc)


def attempt_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged attempt classified row by row, without its body.

    Classification happens before any shuffle and the body is dropped right
    after, so outcome jobs never move payloads.  Repeated log lines are kept:
    the outcome aggregates (min and max) are unaffected by them.
    """
    return fetchlog.classify(tables.fetch_attempts(spark, tables_dir)).drop("body", "lines")


def ok_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful attempts (one per attempt_id) with their non-blank lines, no raw body."""
    ok = fetchlog.classify(tables.fetch_attempts(spark, tables_dir)).filter(F.col("ok")).drop("body")
    return fetchlog.distinct_attempts(ok)


def of_kind(attempts: DataFrame, runs: DataFrame, kind: str) -> DataFrame:
    """The attempts of runs of one kind."""
    return attempts.join(runs.filter(F.col("kind") == kind).select("run_id"), "run_id", "left_semi")


def staged_attempts(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    """The classified fetch log, or that of one kind of run, written once: every
    attempt without its raw body, with parsed lines kept for successful attempts
    only.  Outcomes, skipped periods, parsing and quarantine then read stored
    rows instead of re-reading and re-parsing the log."""
    c = fetchlog.classify(tables.fetch_attempts(spark, tables_dir))
    c = c.withColumn("lines", F.when(F.col("ok"), F.col("lines"))).drop("body")
    if kind is not None:
        c = of_kind(c, tables.fetch_runs(spark, tables_dir), kind)
    return outputs.stage(c, spark, "fetch_attempts_classified")


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested period: ok or failed, attempts used, backoff waited, last failure reason."""
    staged = outputs.stage(attempt_status(spark, tables_dir), spark, "fetch_attempt_status")
    return fetchlog.outcomes(staged)


def skipped_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods whose attempts all failed, written as the skipped-periods table."""
    df = fetchlog.skipped_periods(attempt_status(spark, tables_dir))
    path = outputs.write_parquet(df, outputs.new_path(spark, "skipped_periods"))
    return spark.read.parquet(path)


def fetch_retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: retries needed, failures, repeated log lines and backoff waited."""
    status = fetchlog.classify(tables.fetch_attempts(spark, tables_dir)).drop("body", "lines")
    return fetchlog.retry_profile(fetchlog.distinct_attempts(status, count_copies=True))


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful body as cells under its own header: one row per line and column."""
    return payloads.cells(payloads.with_header(ok_bodies(spark, tables_dir)))


def header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct response headers per feed with normalised names and column roles."""
    ok = fetchlog.classify(tables.fetch_attempts(spark, tables_dir)).filter(F.col("ok"))
    heads = ok.select("feed_id", "attempt_id", F.get("lines", 0).alias("header_line"))
    g = heads.groupBy("feed_id", "header_line").agg(F.count_distinct("attempt_id").alias("n_bodies"))
    h = payloads.with_header(g.withColumn("lines", F.array("header_line")))
    names = F.col("names")
    return h.select(
        "feed_id",
        "header_line",
        "n_bodies",
        names.alias("names"),
        F.transform("hcells", lambda c: F.trim(c)).alias("stripped"),
        F.array_contains(names, "as_of_date").alias("has_date"),
        F.array_contains(names, "total").alias("has_total"),
        F.filter(names, lambda n: ~n.isin("as_of_date", "total")).alias("components"),
    )


def stamp_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed data line: the date a backfill stamps and the date an update keeps."""
    ok = fetchlog.classify(tables.fetch_attempts(spark, tables_dir)).filter(F.col("ok"))
    lines = payloads.data_lines(payloads.with_header(ok))
    has = F.array_contains("names", "as_of_date")
    idx = F.array_position("names", "as_of_date")
    body_date = F.when(idx > 0, iso_date(F.get("cells", (idx - 1).cast("int"))))
    df = lines.select("attempt_id", "line_no", "feed_id", "requested_date", has.alias("has_date_column"),
                      body_date.alias("body_date")).distinct()  # log lines occur again; only the dates are shuffled
    return df.select(
        "*",
        F.col("requested_date").alias("backfill_date"),
        F.when(F.col("has_date_column"), F.col("body_date")).otherwise(F.col("requested_date")).alias("update_date"),
        (F.col("has_date_column") & ~F.col("body_date").eqNullSafe(F.col("requested_date"))).alias("differs"),
    ).select("attempt_id", "line_no", "feed_id", "requested_date", "has_date_column", "body_date",
             "backfill_date", "update_date", "differs")


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses whose header lacks the required total column."""
    h = payloads.with_header(fetchlog.classify(tables.fetch_attempts(spark, tables_dir)).filter(F.col("ok")))
    lacking = h.filter(~F.array_contains("names", "total"))
    return fetchlog.distinct_attempts(lacking.select("attempt_id", "feed_id", "requested_date", "header_line"))


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies whose columns do not fit the wide schema, written whole to quarantine."""
    classified = fetchlog.classify(tables.fetch_attempts(spark, tables_dir))
    rej = fetchlog.distinct_attempts(ingest.rejected_bodies(classified))
    path = outputs.write_parquet(rej, outputs.new_path(spark, "rejected_bodies"))
    return spark.read.parquet(path).select("attempt_id", "feed_id", "requested_date", "unknown", "repeated")


def _backfill(staged: DataFrame, runs: DataFrame, started=None) -> DataFrame:
    """Backfill history from staged attempts, optionally only runs whose start
    time lies in ``started`` = (from, before), either end open when None."""
    r = runs.filter(F.col("kind") == "backfill")
    if started is not None:
        lo, hi = started
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("started_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("started_at") < F.lit(hi))
        r = r.filter(cond)
    picked = staged.join(r.select("run_id"), "run_id", "left_semi")
    return ingest.history_from_fetches(picked, "backfill")


def run_backfill(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                 attempts: DataFrame | None = None) -> dict[str, str]:
    """Backfill the wide history from recorded backfill responses.

    Writes, in order: the quarantine of mismatched bodies, the skipped
    periods with their last failure, then the history (appending only dates
    the store lacks, so a rerun never changes a stored row).  ``attempts`` are
    the staged attempts of backfill runs, where they are at hand.
    """
    backfill_attempts = staged_attempts(spark, tables_dir, "backfill") if attempts is None else attempts
    rejected = outputs.write_parquet(ingest.rejected_bodies(backfill_attempts), outputs.new_path(spark, "rejected_bodies"))
    skipped = outputs.write_parquet(
        fetchlog.skipped_periods(backfill_attempts.drop("lines")), outputs.new_path(spark, "skipped_periods")
    )
    rows = ingest.history_from_fetches(backfill_attempts, "backfill")
    store = append_new(spark, rows, store_path or outputs.new_path(spark, "fetch_history"))
    return {"history": store, "skipped": skipped, "rejected": rejected}


class MissingStore(RuntimeError):
    """Raised when an update is asked to run on a store that does not exist."""


def append_new(spark: SparkSession, rows: DataFrame, store_path: str) -> str:
    """Append the rows whose (feed_id, as_of_date) the store at ``store_path`` lacks.

    Creates the store when it does not exist yet.  Repeating the call with
    the same rows appends nothing.
    """
    store = outputs.read_if_written(spark, store_path)
    new = rows if store is None else ingest.only_new(rows, store)
    new.select(*ingest.WIDE_FETCH_COLUMNS).write.mode("append").parquet(store_path)
    return store_path


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's wide history from recorded backfill responses (stored; returned read back)."""
    return spark.read.parquet(run_backfill(spark, tables_dir)["history"])


def backfill_rerun(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = DEFAULT_RERUN_CUTOFF) -> DataFrame:
    """Store from backfill runs started before ``cutoff``, then rerun with the later
    runs on top: only missing dates are appended."""
    staged = staged_attempts(spark, tables_dir, "backfill")
    runs = tables.fetch_runs(spark, tables_dir)
    store_path = outputs.new_path(spark, "fetch_history")
    append_new(spark, _backfill(staged, runs, (None, cutoff)), store_path)
    later = _backfill(staged, runs, (cutoff, None))
    append_new(spark, later, store_path)
    return spark.read.parquet(store_path)


def run_update(spark: SparkSession, tables_dir: str, store_path: str, attempts: DataFrame | None = None) -> dict[str, str]:
    """Apply recorded update runs to the store at ``store_path``.

    Feeds without stored rows are refused and reported; update periods that
    failed are returned as skipped; new dates are appended; wide and long
    outputs are refreshed afterwards.  ``attempts`` are the staged attempts of
    update runs, where they are at hand.
    """
    updates = staged_attempts(spark, tables_dir, "update") if attempts is None else attempts
    store = outputs.read_if_written(spark, store_path)
    if store is None:
        raise MissingStore(f"no stored history at {store_path}: run a backfill first")
    stored_feeds = store.select("feed_id").distinct()
    refused = updates.select("feed_id").distinct().join(stored_feeds, "feed_id", "left_anti")
    refused_path = outputs.write_parquet(refused, outputs.new_path(spark, "update_refused_feeds"))
    skipped = outputs.write_parquet(
        fetchlog.skipped_periods(updates.drop("lines")), outputs.new_path(spark, "update_skipped_periods")
    )
    accepted = updates.join(stored_feeds, "feed_id", "left_semi")
    rows = ingest.history_from_fetches(accepted, "update")
    append_new(spark, rows, store_path)
    refreshed = refresh(spark, spark.read.parquet(store_path))
    return {"history": store_path, "refused": refused_path, "skipped": skipped, **refreshed}


def incremental_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, then apply the update runs on top; returns the updated store."""
    staged, runs = staged_attempts(spark, tables_dir), tables.fetch_runs(spark, tables_dir)
    store = run_backfill(spark, tables_dir, attempts=of_kind(staged, runs, "backfill"))["history"]
    return spark.read.parquet(run_update(spark, tables_dir, store, of_kind(staged, runs, "update"))["history"])


def pending_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each update run, the periods due after the backfilled mark through the run's date."""
    staged = staged_attempts(spark, tables_dir, "backfill")
    runs = tables.fetch_runs(spark, tables_dir)
    marks = periods.marks(_backfill(staged, runs))
    return periods.pending_periods(marks, runs.filter(F.col("kind") == "update"), tables.feeds(spark, tables_dir))


def union_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories from the landing path and the fetch path stacked by column name."""
    cols = [*KEY, *VALUE_COLUMNS]
    return union.union_snapshots(
        {"landing": history(spark, tables_dir).select(*cols), "fetch": backfill_history(spark, tables_dir).select(*cols)}
    )


def merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of the landed and the fetched rows: per feed and date the whole row that arrived first.

    At equal times the landed row is taken; a row without a time comes last.
    ``agrees`` tells whether both hold the same amounts, null where only one has the date.
    """
    typed = coerce_landing(tables.landing_rows(spark, tables_dir), extra=("landed_at",))
    landed = keep_first(typed.filter(F.col("as_of_date").isNotNull()), KEY)
    runs = tables.fetch_runs(spark, tables_dir).groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    fetched = incremental_update(spark, tables_dir).join(runs, "run_id", "left")

    def copies(rows: DataFrame, arrived: str, source: str) -> DataFrame:
        rank = F.struct(F.col(arrived).isNull().alias("undated"), F.col(arrived).alias("at"), F.lit(source != "landing").alias("later"))
        return rows.select(*KEY, rank.alias("rank"), F.struct(*VALUE_COLUMNS).alias("amounts"), F.lit(source).alias("source"))

    both = copies(landed, "landed_at", "landing").unionByName(copies(fetched, "started_at", "fetch"))
    merged = both.groupBy(*KEY).agg(
        F.min(F.struct("rank", "amounts", "source")).alias("first"),
        F.when(F.count(F.lit(1)) > 1, F.min("amounts").eqNullSafe(F.max("amounts"))).alias("agrees"),
    )
    return outputs.stage(merged.select(*KEY, "first.amounts.*", "first.source", "agrees"), spark, "merged_history")


def unfilled_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update periods that failed and that no run of any kind ever fetched."""
    kinds = tables.fetch_runs(spark, tables_dir).select("run_id", "kind")
    per = fetchlog.period_failures(attempt_status(spark, tables_dir)).join(kinds, "run_id", "left")
    failed_update = (F.col("any_ok") == 0) & (F.col("kind") == "update")
    g = per.groupBy("feed_id", "requested_date").agg(
        F.count_if(failed_update).alias("n_skips"),
        F.min(F.when(failed_update, F.col("run_id"))).alias("first_run_id"),
        F.max("any_ok").alias("_any_ok"),
    )
    return g.filter((F.col("n_skips") > 0) & (F.col("_any_ok") == 0)).drop("_any_ok")


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status line per registered feed: stored span, holes, unfilled skips, last fetch."""
    reg = tables.feeds(spark, tables_dir)
    h = history(spark, tables_dir, DATES_ONLY)
    span = h.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("as_of_date").alias("first_stored"), F.max("as_of_date").alias("last_stored")
    )
    gaps = periods.gap_report(h, reg).groupBy("feed_id").agg(F.sum("n_missing").cast("bigint").alias("n_missing"))
    unfilled = unfilled_skips(spark, tables_dir).groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_unfilled"))
    last = tables.fetch_attempts(spark, tables_dir).groupBy("feed_id").agg(F.max("started_at").alias("last_attempt_at"))
    out = reg.select("feed_id", "feed_code").join(span, "feed_id", "left").join(gaps, "feed_id", "left")
    out = out.join(unfilled, "feed_id", "left").join(last, "feed_id", "left")
    return out.select(
        "feed_id",
        "feed_code",
        F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates"),
        "first_stored",
        "last_stored",
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce("n_unfilled", F.lit(0)).cast("bigint").alias("n_unfilled"),
        "last_attempt_at",
    )
