"""Jobs that ask the feed endpoint: due periods, missing weeks and revised weeks.

``ask`` says how to reach the endpoint (see :mod:`snapline.sources.endpoint`);
pass :func:`snapline.sources.live.fetch_periods` to send HTTP requests.  By
default the replies recorded in table ``endpoint_replies`` answer, so a run can
be repeated exactly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import DEFAULT_CALENDAR_END, KEY, VALUE_COLUMNS
from snapline.operators import ingest, periods
from snapline.plans.common import history
from snapline.plans.fetching import backfill_history
from snapline.sources import endpoint, fetchlog, outputs, tables
from snapline.streaming import live

WIDE = [*KEY, *VALUE_COLUMNS]


def _recorded(spark: SparkSession, tables_dir: str) -> endpoint.Ask:
    return endpoint.replay(tables.endpoint_replies(spark, tables_dir))


def due_periods(spark: SparkSession, tables_dir: str, end: _dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Per feed, the calendar dates after its latest run's date through ``end``, with URLs.

    A feed without runs is due from its first date.
    """
    last = tables.fetch_runs(spark, tables_dir).groupBy("feed_id").agg(F.max("run_date").alias("last_run"))
    calendar = periods.weekly_calendar(tables.feeds(spark, tables_dir), end, with_url=True).join(last, "feed_id", "left")
    due = calendar.filter(F.col("last_run").isNull() | (F.col("as_of_date") > F.col("last_run")))
    return due.select("feed_id", F.col("as_of_date").alias("requested_date"), "url")


def fetch_live_periods(spark: SparkSession, tables_dir: str, end: _dt.date = DEFAULT_CALENDAR_END,
                       ask: endpoint.Ask | None = None) -> DataFrame:
    """Request the due periods with retries and store the raw responses: one row per attempt."""
    return endpoint.store_answers(spark, due_periods(spark, tables_dir, end), ask or _recorded(spark, tables_dir))


def _answers(spark: SparkSession, requests: DataFrame, ask: endpoint.Ask) -> tuple[DataFrame, DataFrame]:
    """The stored log of asking for ``requests``, and its attempts classified, with the lines of good responses."""
    log = endpoint.store_answers(spark, requests, ask)
    classified = fetchlog.classify(log).withColumn("run_id", F.lit(0).cast("bigint"))
    good_lines = F.when(F.col("ok"), F.col("lines"))
    return log, outputs.stage(classified.withColumn("lines", good_lines).drop("body", "url"), spark, "endpoint_answers_classified")


def fill_history(spark: SparkSession, feeds: DataFrame, stored: DataFrame, ask: endpoint.Ask,
                 end: _dt.date = DEFAULT_CALENDAR_END) -> dict[str, str | DataFrame]:
    """Ask for every calendar date that ``stored`` lacks and write the filled history to a new folder.

    ``stored`` has the wide columns and ``source``; its rows stay as they are.
    Returns the ``history``, the ``rejected`` bodies and the ``missing`` dates
    (with their last failure) as paths, and the ``log`` of attempts.  With the
    history as the next run's ``stored``, only the missing dates are asked for.
    """
    requests = periods.backfill_requests(feeds, stored, end).select("feed_id", F.col("as_of_date").alias("requested_date"), "url")
    log, answers = _answers(spark, requests, ask)
    rejected = outputs.write_parquet(ingest.rejected_bodies(answers), outputs.new_path(spark, "rejected_bodies"))

    filled = ingest.history_from_fetches(answers, "backfill").select(*WIDE, F.lit("endpoint").alias("source"))
    path = outputs.write_parquet(stored.select(*WIDE, "source").unionByName(filled), outputs.new_path(spark, "filled_history"))

    failed = fetchlog.skipped_periods(answers.drop("lines")).drop("run_id")
    refused = spark.read.parquet(rejected).select("feed_id", "requested_date", F.lit("rejected").alias("last_reason"))
    missing = outputs.write_parquet(failed.unionByName(refused, allowMissingColumns=True), outputs.new_path(spark, "missing_dates"))
    return {"history": path, "rejected": rejected, "missing": missing, "log": log}


def fill_missing_weeks(spark: SparkSession, tables_dir: str, ask: endpoint.Ask | None = None) -> DataFrame:
    """The landed history with its missing weeks filled from the endpoint; ``source`` tells which row came from where."""
    landed = outputs.stage(history(spark, tables_dir).select(*WIDE, F.lit("landing").alias("source")), spark, "landed_history")
    filled = fill_history(spark, tables.feeds(spark, tables_dir), landed, ask or _recorded(spark, tables_dir))
    return spark.read.parquet(filled["history"])


def refresh_history(spark: SparkSession, feeds: DataFrame, stored: DataFrame, ask: endpoint.Ask) -> dict[str, str]:
    """Ask again for every stored date and take over revised amounts.

    A row keeps its amounts where the endpoint gives no usable response, or
    leaves out an amount that is stored.  Writes the refreshed ``history``, with
    a ``status`` per row, and the ``rejected`` bodies; returns their paths.
    """
    url = F.replace("url_template", F.lit("{date}"), F.date_format("as_of_date", "yyyy-MM-dd"))
    requests = stored.join(feeds.select("feed_id", "url_template"), "feed_id").select(
        "feed_id", F.col("as_of_date").alias("requested_date"), url.alias("url")
    )
    _, answers = _answers(spark, requests, ask)
    rejected = outputs.write_parquet(ingest.rejected_bodies(answers), outputs.new_path(spark, "rejected_bodies"))
    served = ingest.history_from_fetches(answers, "backfill").select(*KEY, F.struct(*VALUE_COLUMNS).alias("served"))
    both = stored.select(*KEY, F.struct(*VALUE_COLUMNS).alias("stored")).join(served, list(KEY), "left")

    lost = F.lit(False)
    for c in VALUE_COLUMNS:
        lost = lost | (F.col(f"stored.{c}").isNotNull() & F.col(f"served.{c}").isNull())
    status = F.when(F.col("served").isNull() | lost, "kept").when(F.col("served") == F.col("stored"), "same").otherwise("revised")
    judged = both.withColumn("status", status)
    amounts = F.when(F.col("status") == "revised", F.col("served")).otherwise(F.col("stored"))
    refreshed = judged.withColumn("amounts", amounts).select(*KEY, "amounts.*", "status")
    return {"history": outputs.write_parquet(refreshed, outputs.new_path(spark, "refreshed_history")), "rejected": rejected}


def refetch_history(spark: SparkSession, tables_dir: str, ask: endpoint.Ask | None = None) -> DataFrame:
    """The landed history after asking the endpoint for every stored week once more."""
    landed = outputs.stage(history(spark, tables_dir).select(*WIDE), spark, "landed_history")
    done = refresh_history(spark, tables.feeds(spark, tables_dir), landed, ask or _recorded(spark, tables_dir))
    return spark.read.parquet(done["history"])


def stream_live_updates(spark: SparkSession, tables_dir: str, ask: endpoint.Ask | None = None,
                        end: _dt.date = DEFAULT_CALENDAR_END, days_per_batch: int = 3660) -> DataFrame:
    """The backfilled history kept current from the endpoint, read as a stream of due weeks through ``end``.

    Also writes the periods asked for in vain, with their last failure.  Micro-batches are long, since this catches up with years.
    """
    base = outputs.new_path(spark, "live_updates")
    sinks = live.LiveSinks(*(f"{base}/{name}" for name in ("answers", "rejected", "rows")))
    stored = backfill_history(spark, tables_dir)
    due = outputs.stage(due_periods(spark, tables_dir, end), spark, "due_periods")
    first_day = due.agg(F.min("requested_date")).first()[0]
    if first_day is not None:
        live.run_live_updates(spark, due, ask or _recorded(spark, tables_dir), sinks, f"{base}/checkpoint", first_day, end, days_per_batch)
        outputs.write_parquet(live.skipped_periods(spark, sinks), f"{base}/skipped")
    return outputs.stage(live.live_history(spark, sinks, stored), spark, "live_history")
