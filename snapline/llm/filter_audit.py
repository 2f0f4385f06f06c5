"""How text filters interact: what each one removes in every order in which they could run.

Every document is reduced to a mask of the filters that it fails.  Counts per
mask add up, so all orders follow from at most 32 counts a part, without
filtering the documents again.

One filter fails repeated texts.  A counting Bloom filter over all texts clears
those that cannot occur twice.  Only the others are shuffled in full, to find
the smallest id of each text.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.text import bind
from snapline.sources.outputs import stage

#: Filters by letter; a text fails A below this many words, B when fewer of its
#: words are distinct, C with more capitals, D with any of the symbols, and E when
#: a document with a smaller id has the same text.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

CELLS_PER_TEXT = 16
HASHES = 2
#: The Bloom filter is broadcast with one bit a cell: 128 MB at most.  On a larger
#: corpus it clears fewer texts; the counts stay exact.
MOST_CELLS = 1 << 30


def failed_filters(text: Column) -> Column:
    """Mask of the filters A to D that a text fails: bit 0 for A, bit 1 for B and so on."""
    def of_words(words: Column) -> Column:
        n, distinct = F.size(words), F.size(F.array_distinct(words))
        return (n < MIN_WORDS).cast("int") + 2 * (100 * distinct < MIN_DISTINCT_PERCENT * n).cast("int")

    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.char_length(text)
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return bind(words, of_words) + 4 * capitals.cast("int") + 8 * text.rlike(SYMBOLS).cast("int")


def _cell(text_hash: Column, nth: int, n_cells: int) -> Column:
    return F.pmod(F.xxhash64(text_hash, F.lit(nth)), F.lit(n_cells))


def repeat_filter(hashes: DataFrame, n_cells: int) -> DataFrame:
    """Cells of a counting Bloom filter that were hit more than once, as bitmaps of 32,768 cells.

    ``hashes`` has a column ``text_hash``.  Tasks count their own texts first, so a
    frequent text reaches the merge as one count a task.
    """
    cells = hashes.select(F.explode(F.array(*[_cell(F.col("text_hash"), i, n_cells) for i in range(HASHES)])).alias("cell"))
    repeated = cells.groupBy("cell").count().where("count > 1")
    return repeated.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )


def with_possible_repeat(rows: DataFrame, sketch: DataFrame, n_cells: int) -> DataFrame:
    """Add ``maybe_repeated``: false only for texts that occur once.  ``rows`` has a column ``text_hash``."""
    hit = F.lit(True)
    for i in range(HASHES):
        cell = _cell(F.col("text_hash"), i, n_cells)
        part = F.broadcast(sketch.select(F.col("bucket").alias(f"bucket_{i}"), F.col("bits").alias(f"bits_{i}")))
        rows = rows.join(part, F.bitmap_bucket_number(cell) == F.col(f"bucket_{i}"), "left")
        at = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(f"bits_{i}", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hit = hit & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    drop = [f"{c}_{i}" for i in range(HASHES) for c in ("bucket", "bits")]
    return rows.withColumn("maybe_repeated", hit).drop(*drop)


def filter_masks(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per document: doc_id, part (its source, null as the empty string) and the ``mask`` of all filters it fails.

    Null texts count as empty.  Rows that share an id are not copies of each
    other, and a row without an id neither is a copy nor has any.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    facts = stage(documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("mask"), F.xxhash64(text).alias("text_hash")
    ), spark, "filter_facts")
    n_cells = min(MOST_CELLS, max(1, facts.count()) * CELLS_PER_TEXT)
    sketch = stage(repeat_filter(facts, n_cells), spark, "filter_repeats")

    possible = with_possible_repeat(texts, sketch, n_cells).where("maybe_repeated")
    first = possible.groupBy("text").agg(F.min("doc_id").alias("first_id"))
    first = first.select("first_id", F.xxhash64("text").alias("first_hash"))
    judged = with_possible_repeat(facts, sketch, n_cells).join(
        first, (F.col("doc_id") == F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")), "left"
    )
    is_copy = F.col("maybe_repeated") & F.col("first_id").isNull() & F.col("doc_id").isNotNull()
    return judged.select("doc_id", "part", (F.col("mask") + 16 * is_copy.cast("int")).alias("mask"))


def interaction_counts(spark: SparkSession, masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts for every part, order of the filters and step, from rows (part, mask, n, good, toxic) that add up.

    A filter's removals depend only on which filters ran before it, so they are
    counted once for each such set and then dealt to the orders.
    """
    k = len(filters)
    sums = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    step = sums.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("nth")).withColumn(
        "bit", F.call_function("shiftleft", F.lit(1), F.col("nth"))
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(2**k - 1))).alias("earlier")).where("earlier & bit = 0")
    fails, gone = F.expr("mask & bit <> 0"), F.expr("mask & earlier <> 0")

    def total(rows: Column, of: str = "n") -> Column:
        return F.sum(F.when(rows, F.col(of)).otherwise(0)).cast("bigint")

    share = F.lit(factorial(k)) / F.greatest(F.bit_count("mask"), F.lit(1))  # orders in which this filter comes first of those failed
    counts = step.groupBy("part", "nth", "earlier").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.expr("mask = bit")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("bigint")).otherwise(0)).cast("bigint").alias("shapley"),
    )
    orders = [("".join(o), i + 1, filters.index(f), sum(1 << filters.index(e) for e in o[:i]))
              for o in permutations(filters) for i, f in enumerate(o)]
    steps = spark.createDataFrame(orders, "filter_order string, step int, nth int, earlier int")
    return counts.join(F.broadcast(steps), ["nth", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters do to ``documents`` in all 120 orders, by source.

    ``labels`` (doc_id, quality, toxic) tell good and toxic documents; one that
    is labelled more than once counts as good or toxic if any label says so.
    An empty table gives no rows; other columns of the documents are ignored.
    """
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    masks = filter_masks(spark, documents).join(known, F.col("doc_id") == F.col("labelled_id"), "left")
    one = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    return interaction_counts(spark, masks.select("part", "mask", F.lit(1).alias("n"), *one))
