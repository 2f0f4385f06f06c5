"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is placed on a grid by the number of set bits in each of its 16
segments.  Two fingerprints that differ in d bits lie at most d apart there
in Manhattan distance, so only grid neighbours are joined, and their bits are
then compared exactly.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.components import connected_components
from snapline.sources.outputs import stage

SEED = 42
SEGMENTS = 16
CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over the text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):  # bounds memory for very long texts
        size = min(CHUNK, n - at)
        shingles = map(b" ".join, zip(*(words[at + i:at + i + size] for i in range(k))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", size)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """:func:`text_fingerprint` as a column of signed 64-bit integers."""

    @F.pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return run(text)


def _cell(bits: Column) -> Column:
    """The 16 segment counts (0 to 4), packed three bits each."""
    cell = F.lit(0).cast("bigint")
    for i in range(SEGMENTS):
        count = F.bit_count(F.shiftrightunsigned(bits, 4 * i).bitwiseAND(15)).cast("bigint")
        cell = cell.bitwiseOR(F.shiftleft(count, 3 * i))
    return cell


def _neighbours(cell: Column, step: int) -> Column:
    """Cells one count higher (or lower) in one segment."""
    edge = 4 if step > 0 else 0
    moved = [
        F.when(F.shiftrightunsigned(cell, 3 * i).bitwiseAND(7) != edge, cell + step * (1 << 3 * i)) for i in range(SEGMENTS)
    ]
    return F.filter(F.array(*moved), lambda c: c.isNotNull())


def link_fingerprints(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of rows whose fingerprints differ in at most ``max_bits`` (0 to 2) bits.

    ``classes`` has one row per distinct fingerprint: ``id`` and ``bits``.
    Cells two steps apart share a cell one step from each, so every row visits
    its own cell and the cells one step away, and pairs meet there.  Both sides
    are shuffled: Spark takes the visits, 17 or 33 a row, for no larger than
    ``classes`` and would else send them all through the driver.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    at = classes.select("id", "bits", _cell(F.col("bits")).alias("home"))
    home = F.array(F.struct(F.col("home").alias("cell"), F.lit(0).alias("step")))

    def steps(step: int) -> Column:
        return F.transform(_neighbours(F.col("home"), step), lambda c: F.struct(c.alias("cell"), F.lit(step).alias("step")))

    left = at.select(F.col("id").alias("a"), F.col("bits").alias("a_bits"), F.col("home").alias("a_home"),
                     F.inline(F.concat(home, steps(1)))).withColumnRenamed("step", "a_step")
    right = at.select(F.col("id").alias("b"), F.col("bits").alias("b_bits"), F.col("home").alias("b_home"),
                      F.inline(F.concat(home, steps(1), steps(-1)))).withColumnRenamed("step", "b_step")
    # (0, 0): same cell.  (1, 0): one step.  (1, 1): two steps, up and down.  (1, -1): two steps up.
    meet = F.expr(
        "(a_step = 0 and b_step = 0 and a < b) or (a_step = 1 and b_step = 0)"
        " or (a_step = 1 and b_step = 1 and a < b and a_home <> b_home)"
        " or (a_step = 1 and b_step = -1 and a_home <> b_home)"
    )
    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= max_bits
    return left.join(right.hint("merge"), (left["cell"] == right["cell"]) & meet & close).select("a", "b").distinct()


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and component: ``doc_id``, ``bits``, ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is named by its smallest id.  Null and empty texts
    have fingerprint 0.  Documents with one fingerprint are joined as one row,
    however many they are.  Rows with a null id keep a component only through
    other rows of the same fingerprint.  Both joins are shuffled: the stored
    tables are small as files, but hold a row per document or fingerprint,
    which the driver would have to keep in memory to broadcast them.
    """
    marked = stage(
        documents.select(F.col(key).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("bits")), spark, "simhash"
    )
    classes = stage(
        marked.groupBy("bits").agg(F.min("doc_id").alias("id")).where("id is not null"), spark, "simhash_classes"
    )
    groups = connected_components(spark, link_fingerprints(classes, max_bits), "simhash_components")
    named = classes.join(groups.hint("merge"), classes["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component_id", "id").alias("component_id")
    )
    return marked.join(named.hint("merge"), "bits", "left").select("doc_id", "bits", "component_id")


def fingerprint_report(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Fingerprints in hexadecimal and the component of each document."""
    return near_duplicates(spark, documents).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
