"""A Merkle manifest of a dataset: one root digest, and short proofs that records belong to it.

Records are leaves.  In each group of records every 16 neighbours are digested
to one node, level by level, until one is left; the groups' last nodes form a
tree of their own, whose last node is the root.

Only every second level is stored.  To prove records, each stretch of 256 stored
nodes below one stored node is read together, the level between them is computed
again, each node's siblings are passed on, and the level is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.text import bind
from snapline.sources.outputs import stage

FANOUT = 16
LEVELS_PER_STORE = 2
PROOF_TYPE = "array<struct<before: string, after: string>>"
#: Fields of a document that its leaf covers, in order.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: Sequence[Column]) -> Column:
    """Digest of a record: each field as its UTF-8 length, ``:`` and its value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    framed = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def number_in_order(spark: SparkSession, rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Store ``rows`` sorted by ``order`` and add ``place``, their gapless number from 0.

    Each task sorts one range of rows; only the number of rows in each range is
    added up in one place.  ``rows`` should be stored, as they are read twice.
    """
    # Equal rows may be many: a row number of the input tells them apart, so that ranges stay even.
    ranges = rows.withColumn("row_no", F.monotonically_increasing_id()).repartitionByRange(*order, "row_no")
    ordered = ranges.sortWithinPartitions(*order, "row_no").drop("row_no")
    stored = stage(ordered.withColumn("at", F.monotonically_increasing_id()), spark, name)
    range_no, nth = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy(range_no.alias("range_no")).agg(F.count("*").alias("n_rows")).select(
        "range_no", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start")
    )
    return stored.withColumn("range_no", range_no).join(starts, "range_no").select(*rows.columns, (F.col("start") + nth).alias("place"))


def _parents(nodes: Column) -> Column:
    """Digests of the runs of 16 nodes in an array."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FANOUT).cast("int") - 1)
    return F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(nodes, r * FANOUT + 1, FANOUT), ""), 256))


def _climb(nodes: Column, level: int) -> Column:
    """The next level of a stretch; the single node of a finished tree moves up as it is."""
    return F.when(F.col("n_nodes") > FANOUT**level, _parents(nodes)).otherwise(nodes)


def _with_levels(nodes: Column, use: Callable[[list[Column]], Column], below: Sequence[Column] = ()) -> Column:
    """``use`` applied to a stretch's stored nodes and the levels that are not stored, each computed once."""
    levels = [*below, nodes]
    if len(levels) == LEVELS_PER_STORE:
        return use(levels)
    return bind(_climb(nodes, len(below)), lambda up: _with_levels(up, use, levels))


def _stretches(nodes: DataFrame) -> DataFrame:
    """The stored nodes below each node of the next stored level, in order, in column ``nodes``."""
    carried = [c for c in nodes.columns if c not in ("tree", "n_nodes")]
    above = F.floor(F.col("idx") / FANOUT**LEVELS_PER_STORE)
    return nodes.groupBy("tree", above.alias("above")).agg(
        F.max("n_nodes").alias("n_nodes"), F.sort_array(F.collect_list(F.struct(*carried))).alias("nodes")
    )


def grow(spark: SparkSession, leaves: DataFrame, most: int) -> list[DataFrame]:
    """The stored levels of trees over ``leaves`` (tree, idx, digest, n_nodes): leaves first, last nodes last.

    ``n_nodes`` is the number of nodes that the tree has on that level, ``most`` the greatest one.
    """
    levels = [leaves]
    while most > 1:
        below = _stretches(levels[-1].select("tree", "idx", "digest", "n_nodes"))
        top = bind(F.col("nodes.digest"), lambda nodes: _with_levels(nodes, lambda found: _climb(found[-1], len(found) - 1)[0]))
        n_above = F.ceil(F.col("n_nodes") / FANOUT**LEVELS_PER_STORE)
        parents = below.select("tree", F.col("above").alias("idx"), top.alias("digest"), n_above.alias("n_nodes"))
        levels.append(stage(parents, spark, "merkle_level"))
        most = -(-most // FANOUT**LEVELS_PER_STORE)
    return levels


def _siblings(nodes: Column, position: Column) -> Column:
    """The rest of the run around a node: the digests ``before`` and ``after`` it, joined."""
    nth = position % FANOUT
    return F.struct(
        F.array_join(F.slice(nodes, position - nth + 1, nth), "").alias("before"),
        F.array_join(F.slice(nodes, position + 2, FANOUT - 1 - nth), "").alias("after"),
    )


def _proven(levels: list[Column]) -> Column:
    """Each node of a stretch with its siblings on every level below the next stored one, then the proof from there."""
    def one(node: Column, i: Column) -> Column:
        own = [F.when(F.col("n_nodes") > FANOUT**up, _siblings(nodes, F.floor(i / FANOUT**up).cast("int")))
               for up, nodes in enumerate(levels)]
        return F.struct(node.alias("node"), F.concat(F.array_compact(F.array(*own)), F.col("proof")).alias("proof"))

    return F.transform("nodes", one)


def prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its ``proof``: the siblings on each level up to the root, lowest first.

    ``tops`` has a row for each tree: its number, the proof of its last node,
    and other columns that its leaves should carry.
    """
    extra = [c for c in tops.columns if c not in ("tree", "proof")]
    if len(levels) == 1:
        return levels[0].drop("n_nodes").join(tops, "tree")
    known = tops.withColumn("idx", F.lit(0).cast("bigint"))
    for nodes in reversed(levels[:-1]):
        above = known.select("tree", F.col("idx").alias("above"), *extra, "proof")
        joined = _stretches(nodes).join(above, ["tree", "above"])
        proven = bind(F.col("nodes.digest"), lambda digests: _with_levels(digests, _proven))
        carried = [F.col(f"p.node.{c}").alias(c) for c in nodes.columns if c not in ("tree", "n_nodes")]
        known = joined.select("tree", *extra, F.explode(proven).alias("p")).select("tree", *extra, *carried, "p.proof")
    return known


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, lowest level first."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


@dataclass
class Manifest:
    """Stored levels of the records' trees and of the tree over the groups."""

    records: list[DataFrame]
    groups: list[DataFrame]


def build_manifest(spark: SparkSession, leaves: DataFrame) -> Manifest:
    """Build the trees over ``leaves``: columns group, key, digest and any others, which stay with their leaf.

    Groups go in order of their value and leaves in order of their key, nulls
    first; leaves that share a key go by digest, so the order of the input never matters.
    """
    stored = stage(leaves, spark, "merkle_leaves")
    placed = number_in_order(spark, stored, ("group", "key", "digest"), "merkle_order")
    spans = stage(placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n_nodes")), spark, "merkle_groups")
    trees = number_in_order(spark, spans, ("first",), "merkle_group_order").withColumnRenamed("place", "tree")
    trees = trees.select(F.col("group").alias("tree_group"), "first", "n_nodes", "tree")
    in_tree = placed.join(trees, F.col("group").eqNullSafe(F.col("tree_group")))
    nodes = in_tree.select("tree", (F.col("place") - F.col("first")).alias("idx"), *leaves.columns, "n_nodes")
    n_groups, most = spans.agg(F.count("*"), F.coalesce(F.max("n_nodes"), F.lit(0))).first()
    records = grow(spark, nodes, most)
    subroots = records[-1].select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("idx"), "digest", F.lit(n_groups).cast("bigint").alias("n_nodes")
    )
    return Manifest(records, grow(spark, subroots, n_groups))


def record_proofs(manifest: Manifest) -> DataFrame:
    """Every leaf of a manifest with its ``proof``, the ``subroot`` of its group and the ``root``."""
    root = manifest.groups[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PROOF_TYPE).alias("proof"))
    groups = prove(manifest.groups, root)
    tops = groups.select(F.col("idx").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return prove(manifest.records, tops)


def check_copies(spark: SparkSession, documents: DataFrame, copied_text: str) -> DataFrame:
    """Build a manifest of ``documents`` and check a copy of each against it.

    The copy differs at most in its text, which column ``copied_text`` holds.
    ``verified`` tells whether the copy leads to the root; ``folded_root`` is
    where it leads.  Any field may be null, rows may repeat, and other columns
    are ignored; an empty table gives no rows.
    """
    copy = [F.col(copied_text if f == "text" else f) for f in DOCUMENT_FIELDS]
    leaves = documents.select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"),
        record_digest([F.col(f) for f in DOCUMENT_FIELDS]).alias("digest"), record_digest(copy).alias("copy"),
    )
    proven = record_proofs(build_manifest(spark, leaves)).withColumn("folded_root", fold(F.col("copy"), F.col("proof")))
    return proven.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
