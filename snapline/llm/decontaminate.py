"""Find benchmark passages in training documents by winnowing.

Texts are cut into words, and each run of ``GRAM`` words gets a hash.  In every
window of ``WINDOW`` consecutive hashes the smallest is kept as a fingerprint.
Two texts that share ``SPAN = WINDOW + GRAM - 1`` words keep the same
fingerprint inside them, so joining fingerprints misses no shared span.  Each
hit is then extended to every ``SPAN`` words around it, and counts where an item
has the same words.  A phrase that is common in documents and items but shorter
than a span therefore pairs nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.bits import build_bits, has_bits
from snapline.llm.text import ascii_lower, bind
from snapline.sources.outputs import stage

SPAN = 13
GRAM = 5
WINDOW = SPAN - GRAM + 1
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MOST_FILTERED = 1_000_000  # fingerprints held as a filter; with more, every document fingerprint is joined


def words_of(text: Column) -> Column:
    """Words with A-Z lower-cased: runs of digits, letters and all non-ASCII characters."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _run_hash(words: Column, at: Column, n: int) -> Column:
    """31-bit hash of the ``n`` words from position ``at`` (from 0)."""
    return F.shiftrightunsigned(F.xxhash64(*[F.get(words, at + i) for i in range(n)]), 33)


def fingerprints(words: Column) -> Column:
    """The kept fingerprints: hash in the upper half, position (from 0) in the lower.

    Smallest values over 2, 4, 8 and 9 neighbours are built on each other.
    Texts shorter than a window keep their smallest hash, those shorter than
    one run of words none.
    """
    assert WINDOW == 9

    def runs(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (GRAM - 1), F.lit(0))),
            lambda _, i: F.shiftleft(_run_hash(w, i, GRAM), 32).bitwiseOR(i.cast("bigint")),
        )

    def wider(values: Column, others: Column, by: int) -> Column:
        return F.transform(values, lambda x, i: F.least(x, F.get(others, i + by)))

    return bind(words, lambda w: bind(runs(w), lambda one: bind(wider(one, one, 1), lambda two: bind(
        wider(two, two, 2), lambda four: F.array_distinct(wider(wider(four, four, 4), one, 8))))))


def _window(words: Column, at: Column, n: Column | int) -> Column:
    """128-bit digest of ``n`` words from position ``at``."""
    return F.unhex(F.md5(F.array_join(F.slice(words, at + 1, n), " ")))


def _extended(words: Column, marks: Column) -> Column:
    """Positions of all windows of ``SPAN`` words that hold one of the fingerprints."""
    def around(mark: Column) -> Column:
        at, last = mark.bitwiseAND(0xFFFFFFFF).cast("int"), F.size(words) - SPAN
        first, end = F.greatest(at - (WINDOW - 1), F.lit(0)), F.least(at, last)
        return F.when(first <= end, F.sequence(first, end)).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.flatten(F.transform(marks, around)))


def find_shared_spans(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                      most_filtered: int = MOST_FILTERED) -> DataFrame:
    """Per document, the words that lie in spans shared with benchmark items.

    A span is ``SPAN`` consecutive words of an item, or the whole item if it
    has fewer.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words in any shared
    span) and ``item_ids`` (distinct items with shared spans).  Null and empty
    texts have no words.  Each input row gives one row, also where ids repeat.

    Document fingerprints are checked against the benchmark's in place, so
    only likely hits leave the scan.
    """
    items = stage(
        benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
        .groupBy("words").agg(F.collect_set("item_id").alias("items")), spark, "benchmark_words",
    )
    short = items.where(F.size("words") < SPAN).select("items", F.size("words").alias("n"), "words")
    lengths = sorted(r["n"] for r in short.select("n").distinct().collect())
    long = items.where(F.size("words") >= SPAN)
    places = F.sequence(F.lit(0), F.size("words") - SPAN)
    windows = long.select("items", F.lit(SPAN).alias("n"), F.explode(F.transform(places, lambda i: _window(F.col("words"), i, SPAN))).alias("window"))
    windows = windows.union(short.select("items", "n", _window(F.col("words"), F.lit(0), F.col("n"))))
    # An item has few words, but a window may occur in many items: these come together once, not for each document.
    windows = stage(
        windows.groupBy("window", "n").agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")), spark, "benchmark_windows",
    )

    def listed(keys: DataFrame, salt: int):
        """A test whether a hash may be among ``keys``; always true if there are too many."""
        n = keys.count()
        if n > most_filtered:
            return lambda h: F.lit(True)
        bits = build_bits(keys, "h", 64 * max(16, n // 4), salt)
        return lambda h: has_bits(bits, h, salt)

    marked = long.select(F.explode(fingerprints(F.col("words"))).alias("m"))
    by_run = listed(marked.select(F.shiftrightunsigned("m", 32).alias("h")).distinct(), 0)
    docs = documents.select("doc_id", words_of(F.col("text")).alias("words")).withColumn(
        "marks", F.filter(fingerprints(F.col("words")), lambda m: by_run(F.shiftrightunsigned(m, 32)))
    )

    def whole_items(n: int) -> Column:
        """Positions where an item of ``n`` words may lie."""
        w = F.col("words")
        known = listed(short.where(F.col("n") == n).select(_run_hash(F.col("words"), F.lit(0), n).alias("h")), n)
        places = F.transform(F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(0))), lambda _, i: i)
        return F.filter(places, lambda i: known(_run_hash(w, i, n)))

    def hits(places: Column, n: int) -> Column:
        return F.transform(places, lambda i: F.struct(i.alias("at"), F.lit(n).alias("n"), _window(F.col("words"), i, n).alias("window")))

    likely = F.concat(hits(_extended(F.col("words"), F.col("marks")), SPAN), *[hits(whole_items(n), n) for n in lengths])
    # Written once: the row numbers below must not change between the two reads.
    seen = stage(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("bigint").alias("n_words"), likely.alias("hits")),
        spark, "document_hits",
    )
    found = seen.select("row", F.inline("hits")).join(windows, ["window", "n"]).select(
        "row", F.col("at").alias("first"), (F.col("at") + F.col("n")).alias("end"), "items"
    )
    spans = found.groupBy("row").agg(
        F.collect_set(F.struct("first", "end")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids")
    )
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["first"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return seen.select("row", "doc_id", "n_words").join(spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
    )


def contaminated(n_hit: Column, n_words: Column, least_share: int = 20) -> Column:
    """Whether shared spans cover at least one word in ``least_share``."""
    return (n_hit > 0) & (n_hit * least_share >= n_words)


def contamination_report(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Shared words and items of each document, and whether it counts as contaminated."""
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return find_shared_spans(spark, documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
