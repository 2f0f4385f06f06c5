"""Fetch due periods from a feed endpoint, spread over executors.

Each request row (feed_id, requested_date, url) is fetched inside a Spark
task with retries: up to ``attempts`` tries, sleeping ``backoff**k``
seconds after the k-th failure.  An attempt fails on an exception, a status
outside 2xx, an empty body or a body with a header but no data line.  Every
attempt is returned as a row in the fetch-log schema, so failures are data
and the run goes on.  The partition count caps concurrent requests.

The transport is pluggable: ``transport_factory()`` is called once per task
and returns ``fetch(url, timeout) -> (status, body)``, which may raise.  The
default uses the standard library.  Fetching is a side effect in a lazy
plan, so the caller stores the result once (see :func:`snapline.sources.endpoint.store_answers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapline.config import BACKOFF_BASE, MAX_ATTEMPTS, REQUEST_TIMEOUT_S

ATTEMPT_LOG_SCHEMA = (
    "feed_id bigint, requested_date date, url string, attempt_no int, started_at timestamp, "
    "http_status int, error string, body string, elapsed_ms int"
)


def urllib_transport():
    """Default transport: HTTP GET with the standard library."""
    import urllib.error
    import urllib.request

    def fetch(url: str, timeout: float):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")

    return fetch


def _no_sleep_factory():
    import time

    return time.sleep


def fetch_periods(requests: DataFrame, transport_factory=urllib_transport, attempts: int = MAX_ATTEMPTS,
                  backoff: float = BACKOFF_BASE, timeout: float = REQUEST_TIMEOUT_S, partitions: int = 4,
                  sleep_factory=_no_sleep_factory) -> DataFrame:
    """One row per attempt for every request in ``requests``.

    ``requests`` needs feed_id, requested_date and url.  ``sleep_factory``
    returns the sleep function used between attempts (tests pass a no-op).
    """

    def run(batches):
        import datetime as dt
        import re
        import time

        import pandas as pd

        fetch = transport_factory()
        sleep = sleep_factory()

        def has_data(body):
            if body is None:
                return False
            lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
            return sum(1 for ln in lines if re.search(r"\S", ln)) >= 2

        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                for k in range(1, attempts + 1):
                    started = dt.datetime.now(dt.timezone.utc)
                    t0 = time.monotonic()
                    status = body = error = None
                    try:
                        status, body = fetch(r.url, timeout)
                    except Exception as e:
                        error = f"{type(e).__name__}: {e}"
                    elapsed = int((time.monotonic() - t0) * 1000)
                    out.append((r.feed_id, r.requested_date, r.url, k, started, status, error, body, elapsed))
                    ok = error is None and status is not None and 200 <= status <= 299 and has_data(body)
                    if ok:
                        break
                    if k < attempts:
                        sleep(backoff ** k)
            cols = ["feed_id", "requested_date", "url", "attempt_no", "started_at", "http_status", "error", "body",
                    "elapsed_ms"]
            frame = pd.DataFrame(out, columns=cols)
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    reqs = requests.select("feed_id", "requested_date", "url").repartition(partitions)
    return reqs.mapInPandas(run, ATTEMPT_LOG_SCHEMA)
