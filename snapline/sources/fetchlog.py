"""The fetch log: one row per HTTP attempt, and the outcome of each period.

A period is (run_id, feed_id, requested_date).  Each period is tried a few
times (three by default) with exponential backoff (1.5 s, then 2.25 s).  An
attempt succeeds when it raised no error, got a 2xx status and its body has
a header line and at least one data line.  Failures are rows, not errors:
a period that never succeeds is skipped and the run goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.config import BACKOFF_BASE
from snapline.functions.numeric import backoff_wait
from snapline.functions.text import nonblank_lines

PERIOD = ("run_id", "feed_id", "requested_date")


def distinct_attempts(attempts: DataFrame, count_copies: bool = False) -> DataFrame:
    """One row per attempt_id (log lines written twice are copies).

    With ``count_copies`` adds ``n_copies``, the log lines seen for the attempt.
    The grouping combines on the mappers, so repeated lines are dropped
    before the shuffle.
    """
    rest = [c for c in attempts.columns if c != "attempt_id"]
    aggs = [F.min(F.struct(*rest)).alias("_a")]
    if count_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    out = attempts.groupBy("attempt_id").agg(*aggs).select("attempt_id", *[F.col(f"_a.{c}").alias(c) for c in rest],
                                                            *(["n_copies"] if count_copies else []))
    return out


def classify(attempts: DataFrame) -> DataFrame:
    """Adds ``lines`` (non-blank payload lines), ``ok`` and ``reason``.

    reason is 'error' (an exception, no response), 'http' (status not 2xx),
    'empty' (no non-blank line) or 'no_rows' (a header only); null when ok.
    """
    attempts = attempts.withColumn("lines", nonblank_lines("body"))
    n = F.coalesce(F.size("lines"), F.lit(0))
    is_2xx = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(~is_2xx, F.lit("http"))
        .when(n == 0, F.lit("empty"))
        .when(n == 1, F.lit("no_rows"))
    )
    return attempts.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def period_aggregates() -> list[Column]:
    """What :func:`finish_outcomes` needs of a period's attempts, however many there are.

    Repeated log lines change none of these.
    """
    return [
        F.min(F.when(F.col("ok"), F.struct("attempt_no", "attempt_id"))).alias("_used"),
        F.max("attempt_no").alias("_max_no"),
        F.collect_set(F.when(~F.col("ok"), F.struct("attempt_no", "reason"))).alias("_reasons"),
    ]


def outcomes(classified: DataFrame, base: float = BACKOFF_BASE) -> DataFrame:
    """Per period: status, attempts used, the used attempt, backoff waited and
    the last failure reason.

    ``attempts`` is the successful attempt's number when ok, else the largest
    number tried.  ``last_reason`` is the reason of the attempt before the
    successful one, or of the last attempt when the period failed.
    """
    return finish_outcomes(classified.groupBy(*PERIOD).agg(*period_aggregates()), base)


def finish_outcomes(g: DataFrame, base: float = BACKOFF_BASE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn :func:`period_aggregates` into outcome rows."""
    ok = F.col("_used").isNotNull()
    a = F.when(ok, F.col("_used.attempt_no")).otherwise(F.col("_max_no"))
    failed_no = F.when(ok, a - 1).otherwise(a)
    last = F.array_max(F.filter("_reasons", lambda r: r.attempt_no == failed_no)).reason
    return g.select(
        *PERIOD,
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        a.cast("int").alias("attempts"),
        F.col("_used.attempt_id").alias("used_attempt_id"),
        backoff_wait(a, base).alias("wait_seconds"),
        last.alias("last_reason"),
        *keep,
    )


def skipped_periods(classified: DataFrame) -> DataFrame:
    """Periods whose attempts all failed, with the last attempt's number,
    reason, error text and status, so a later backfill can fill them."""
    return finish_skipped(classified.groupBy(*PERIOD).agg(*failure_aggregates()))


def failure_aggregates() -> list[Column]:
    """What :func:`finish_skipped` needs of a period's attempts; repeated log lines change nothing."""
    return [
        F.max(F.col("ok").cast("int")).alias("_any_ok"),
        F.max(F.struct("attempt_no", "reason", "error", "http_status")).alias("_last"),
    ]


def finish_skipped(g: DataFrame) -> DataFrame:
    """Turn :func:`failure_aggregates` into rows of the periods that no attempt fetched."""
    return g.filter(F.col("_any_ok") == 0).select(
        *PERIOD,
        F.col("_last.attempt_no").alias("attempts"),
        F.col("_last.reason").alias("last_reason"),
        F.col("_last.error").alias("last_error"),
        F.col("_last.http_status").alias("last_status"),
    )


def retry_profile(classified_with_copies: DataFrame, base: float = BACKOFF_BASE) -> DataFrame:
    """Per feed: periods, ok and failed periods, ok periods by the attempt that
    succeeded, repeated log lines and total backoff waited.

    Input is classified attempts with ``n_copies`` (see :func:`distinct_attempts`).
    """
    per_period = classified_with_copies.groupBy(*PERIOD).agg(
        *period_aggregates(),
        F.sum(F.col("n_copies") - 1).alias("_repeats"),
    )
    done = finish_outcomes(per_period, base, keep=("_repeats",))
    ok = F.col("status") == "ok"
    return done.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(~ok).alias("n_failed"),
        *[F.count_if(ok & (F.col("attempts") == k)).alias(name) for k, name in ((1, "n_first"), (2, "n_second"), (3, "n_third"))],
        F.sum("_repeats").cast("bigint").alias("n_log_repeats"),
        F.sum("wait_seconds").alias("wait_seconds"),
    )


def period_failures(classified: DataFrame) -> DataFrame:
    """Per period: whether any attempt succeeded (``any_ok``)."""
    return classified.groupBy(*PERIOD).agg(F.max(F.col("ok").cast("int")).alias("any_ok"))
