"""Follow the feed endpoint as a stream: ask for each week as it falls due.

The source is a calendar.  It hands out days up to today, and its offset, kept
in the checkpoint, is the last day handed out.  A micro-batch asks for the
periods due on its days and stores the answers first; everything else is
derived from them.  A restart therefore goes on with the next day, and a
replayed micro-batch finds its answers stored and asks for nothing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from snapline.config import KEY, VALUE_COLUMNS
from snapline.operators import ingest
from snapline.operators.history import keep_first
from snapline.sources import fetchlog
from snapline.sources.endpoint import Ask
from snapline.streaming.changelog import read_epochs, write_epoch


class _DayReader(SimpleDataSourceStreamReader):
    """Hands out days in order, ``days_per_batch`` at a time, up to ``last_day`` or today."""

    def __init__(self, options: dict[str, str]):
        self.first = _dt.date.fromisoformat(options["first_day"])
        self.last = options.get("last_day")
        self.step = int(options.get("days_per_batch", 7))

    def initialOffset(self) -> dict:
        return {"last_day": str(self.first - _dt.timedelta(days=1))}

    def read(self, start: dict) -> tuple:
        last = _dt.date.fromisoformat(self.last) if self.last else _dt.datetime.now(_dt.timezone.utc).date()
        done = _dt.date.fromisoformat(start["last_day"])
        end = {"last_day": str(max(done, min(last, done + _dt.timedelta(days=self.step))))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict):
        first, last = (_dt.date.fromisoformat(o["last_day"]) for o in (start, end))
        return iter([(first + _dt.timedelta(days=i),) for i in range(1, (last - first).days + 1)])


class Days(DataSource):
    """Streaming source ``days``: options ``first_day``, ``last_day`` and ``days_per_batch``."""

    @classmethod
    def name(cls) -> str:
        return "days"

    def schema(self) -> str:
        return "day date"

    def simpleStreamReader(self, schema) -> _DayReader:
        return _DayReader(self.options)


@dataclass
class LiveSinks:
    """Folders that the stream keeps: all answers, bodies it refused, and rows that the others brought."""

    answers: str
    rejected: str
    rows: str


def _classified(answers: DataFrame) -> DataFrame:
    # Numbering requests by their date makes the earliest one win where several bring the same row.
    return fetchlog.classify(answers).withColumn("run_id", F.unix_date("requested_date").cast("bigint"))


class LiveUpdates:
    """``foreachBatch`` handler: ask for the periods of ``due`` (feed_id, requested_date, url) that fall on a batch's days."""

    def __init__(self, due: DataFrame, ask: Ask, sinks: LiveSinks):
        self.due, self.ask, self.sinks = due, ask, sinks

    def __call__(self, days: DataFrame, epoch_id: int) -> None:
        requests = self.due.join(days.withColumnRenamed("day", "requested_date"), "requested_date", "left_semi")
        log = self.ask(requests).withColumn("attempt_id", F.monotonically_increasing_id())
        answers = _classified(write_epoch(log, self.sinks.answers, epoch_id))
        write_epoch(ingest.rejected_bodies(answers), self.sinks.rejected, epoch_id)
        rows = ingest.parsed_rows(ingest.chosen_attempts(answers), "update")
        write_epoch(rows, self.sinks.rows, epoch_id, by_key=True)


def run_live_updates(spark: SparkSession, due: DataFrame, ask: Ask, sinks: LiveSinks, checkpoint: str,
                     first_day: _dt.date, last_day: _dt.date | None = None, days_per_batch: int = 7) -> None:
    """Ask for everything due up to ``last_day`` (today by default) and stop; run again to go on from there."""
    spark.dataSource.register(Days)
    source = spark.readStream.format("days").option("first_day", str(first_day)).option("days_per_batch", days_per_batch)
    source = source.option("last_day", str(last_day)) if last_day else source
    q = source.load().writeStream.foreachBatch(LiveUpdates(due, ask, sinks)).option("checkpointLocation", checkpoint).start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def live_history(spark: SparkSession, sinks: LiveSinks, stored: DataFrame) -> DataFrame:
    """``stored`` (wide columns) with the rows that it lacks and the stream has brought; ``source`` tells them apart."""
    wide = [*KEY, *VALUE_COLUMNS]
    kept = stored.select(*wide, F.lit("backfill").alias("source"))
    brought = read_epochs(spark, sinks.rows)
    if brought is None:
        return kept
    first = keep_first(brought.drop("epoch"), KEY, order=("run_id", "line_no"))
    return kept.unionByName(ingest.only_new(first, stored).select(*wide, F.lit("endpoint").alias("source")))


def skipped_periods(spark: SparkSession, sinks: LiveSinks) -> DataFrame:
    """Periods that the stream asked for in vain, with their last failure."""
    return fetchlog.skipped_periods(_classified(read_epochs(spark, sinks.answers))).drop("run_id")
