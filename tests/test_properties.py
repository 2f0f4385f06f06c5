"""Properties: per-feed independence and the survivor rule on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapline.config import VALUE_COLUMNS
from snapline.operators import changes
from snapline.operators import history as hist
from snapline.sources import tables
from snapline.sources.tables import SCHEMAS
from tests import bruteforce as bf
from tests.helpers import assert_same_rows, rows_of


def test_all_feeds_equal_separate_runs(spark, medium):
    landing = tables.landing_rows(spark, medium)
    whole = changes.weekly_change_report(hist.load_wide(hist.landing_history(landing)))
    feeds = [r.feed_id for r in landing.select("feed_id").distinct().limit(4).collect()]
    for f in feeds:
        alone = changes.weekly_change_report(hist.load_wide(hist.landing_history(landing.filter(F.col("feed_id") == f))))
        assert_same_rows(rows_of(alone), rows_of(whole.filter(F.col("feed_id") == f)))


# Random landing rows, made up for the test: few keys so copies and revisions are common.
DATES = st.sampled_from(["2025-01-01", "2025-01-08", " 2025-01-15", "01/22/2025", "", None, "2025-02-30"])
CELLS = st.sampled_from(["1", "-2.5", " 3 ", "1,000", "n/a", "NaN", "inf", "", None, "0.005", "12.345"])
ROW = st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(1, 2), DATES, CELLS, CELLS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_history_matches_bruteforce(spark, rows):
    seen, data = {}, []
    for b, ln, feed, day, mbs, total in rows:
        if (b, ln) in seen:
            b, ln, feed, day, mbs, total = seen[(b, ln)]
        seen[(b, ln)] = (b, ln, feed, day, mbs, total)
        cells = {c: None for c in VALUE_COLUMNS}
        cells["mbs"], cells["total"] = mbs, total
        data.append((b, ln, "f", dt.datetime(2025, 3, 1), feed, day, *[cells[c] for c in VALUE_COLUMNS]))
    df = spark.createDataFrame(data, SCHEMAS["landing_rows"])
    best = {}
    for b, ln, _, _, feed, day, *vals in data:
        d = bf.iso(day)
        if d is None:
            continue
        if (feed, d) not in best or (b, ln) < best[(feed, d)][0]:
            best[(feed, d)] = ((b, ln), [bf.amount(v) for v in vals])
    expected = [(f, d, *v, b, ln) for (f, d), ((b, ln), v) in best.items()]
    for parts in (1, 3):
        assert_same_rows(rows_of(hist.landing_history(df.repartition(parts))), expected)
