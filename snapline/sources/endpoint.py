"""Ask a feed endpoint for periods: over HTTP, or from replies recorded earlier.

A way to ask is a function from requests (feed_id, requested_date, url) to the
log of attempts made for them.  A request is tried until a usable response
comes, at most ``attempts`` times.  Answers are stored before anything reads
them, so no request is made twice in a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import MAX_ATTEMPTS
from snapline.sources import fetchlog, outputs

Ask = Callable[[DataFrame], DataFrame]
NO_REPLY = "no reply is recorded for this request"


def replay(replies: DataFrame, earlier: DataFrame | None = None, attempts: int = MAX_ATTEMPTS) -> Ask:
    """Answer request n to a URL with its recorded reply number n.

    Requests in the log ``earlier`` have been answered before, so a later run goes
    on with the next reply.  A request without a recorded reply fails with an error.
    """
    def ask(requests: DataFrame) -> DataFrame:
        asked = requests.select("feed_id", "requested_date", "url")
        if earlier is None:
            asked = asked.withColumn("before", F.lit(0))
        else:
            counts = earlier.groupBy("url").agg(F.count("*").alias("before"))
            asked = asked.join(counts, "url", "left").fillna(0, ["before"])
        known = fetchlog.classify(replies).drop("lines", "reason").withColumnRenamed("url", "reply_url")
        # Joining on the URL alone leaves all replies of a request in one partition for the grouping.
        nth = F.col("request_no") - F.col("before")
        answered = asked.join(known, (F.col("url") == F.col("reply_url")) & nth.between(1, attempts), "left")
        reply = F.struct(nth.cast("int").alias("attempt_no"), "ok", "http_status", "error", "body")
        periods = answered.groupBy("url", "feed_id", "requested_date").agg(
            F.collect_list(F.when(F.col("reply_url").isNotNull(), reply)).alias("replies")
        )
        # Requests end with the first usable response; without one, all attempts are made.
        last = F.coalesce(F.array_min(F.transform(F.filter("replies", lambda r: r["ok"]), lambda r: r["attempt_no"])), F.lit(attempts))
        tries = periods.select("*", F.explode(F.sequence(F.lit(1), last)).alias("attempt_no"))
        got = F.get(F.filter("replies", lambda r: r["attempt_no"] == F.col("attempt_no")), F.lit(0))
        return tries.withColumn("got", got).select(
            "feed_id", "requested_date", "url", "attempt_no", F.current_timestamp().alias("started_at"), "got.http_status",
            F.when(F.col("got").isNull(), NO_REPLY).otherwise(F.col("got.error")).alias("error"), "got.body", F.lit(0).alias("elapsed_ms"),
        )

    return ask


def store_answers(spark: SparkSession, requests: DataFrame, ask: Ask, name: str = "endpoint_answers") -> DataFrame:
    """Ask once, store every attempt and return the stored log, with an ``attempt_id``."""
    return outputs.stage(ask(requests).withColumn("attempt_id", F.monotonically_increasing_id()), spark, name)
