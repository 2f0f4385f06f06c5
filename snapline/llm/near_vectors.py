"""Group vectors that point almost the same way, within each label.

Vectors are spread over overlapping clusters.  Each cluster builds a flat
proximity graph; the neighbour lists a vector gets in its clusters are united,
and every vector is then searched for in each of its clusters.  Clusters too
large for one task, such as a dense group of copies, are cut into parts, and
each pair of parts is compared exactly in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm import flat_graph
from snapline.llm.components import connected_components
from snapline.sources.outputs import stage

SAMPLE_ROWS = 20_000  # vectors that cluster centres are fitted on, at least
SAMPLE_PER_CLUSTER = 10
MOST_CLUSTERS = 20_000  # of a label; the sample then has 200,000 vectors
CLUSTER_ROWS = 2_000
GRAPH_ROWS = 5_000  # largest cluster that is searched with a graph
PART_ROWS = 20_000  # vectors in a part of a larger cluster
STRIPE = 256  # vectors compared with a whole part at once
OVERLAP = 0.1  # a vector joins each cluster whose centre is at most this much less similar than the best
AUDITED = 64  # searches per cluster that are repeated against all its vectors
ROUNDING = 1e-6


def _unit(vectors) -> np.ndarray:
    v = np.stack([np.asarray(x, np.float64) for x in vectors])
    v = v / np.abs(v).max(1, keepdims=True)  # keeps squares finite
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters of directions."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:k]]
    for _ in range(rounds):
        home = np.concatenate([(sample[i:i + STRIPE] @ centres.T).argmax(1) for i in range(0, len(sample), STRIPE)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def _components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _search(vectors: np.ndarray, nodes: np.ndarray, targets: np.ndarray, least: float, widest: int = 8 * flat_graph.BEAM) -> Iterable[np.ndarray]:
    """Range search for every vector, repeated with wider beams until an audit finds 99 % of the links.

    Where even the widest beam fails the audit, all vectors are compared.
    """
    fast = vectors.astype(np.float32)
    audited = np.unique(np.linspace(0, len(vectors) - 1, AUDITED).astype(int))
    truth = (vectors[audited] @ vectors.T >= least).sum()
    beam = flat_graph.BEAM
    while beam <= widest:
        found = flat_graph.range_search(fast, nodes, targets, least - ROUNDING, min(beam, len(vectors)))
        if sum((vectors[found[i]] @ vectors[i] >= least).sum() for i in audited) >= 0.99 * truth:
            return found
        beam *= 2
    return (np.flatnonzero(row) for i in range(0, len(vectors), STRIPE) for row in vectors[i:i + STRIPE] @ vectors.T >= least - ROUNDING)


def _compare_parts(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """All links between two parts, or within one: link counts, and the smallest id each vector is connected to.

    Links are added up stripe by stripe, so memory grows with the parts and not with their links.
    """
    rows = rows.sort_values("id")
    ids, vectors, part = rows.id.to_numpy(), _unit(rows.embedding), rows.part.to_numpy()
    counted, total, root = rows.home.to_numpy() * rows.copies.to_numpy(), np.zeros(len(ids), np.int64), np.arange(len(ids))
    left, right = np.flatnonzero(part == rows.low.iloc[0]), np.flatnonzero(part == rows.high.iloc[0])
    across = rows.low.iloc[0] != rows.high.iloc[0]
    for at in range(0, len(left), STRIPE):
        some = left[at:at + STRIPE]
        linked = (vectors[some] @ vectors[right].T >= least) & (some[:, None] != right)
        total[some] += linked @ counted[right]
        if across:
            total[right] += counted[some] @ linked
        a, b = np.nonzero(linked & (root[some][:, None] != root[right]))
        if len(a):
            root = _components(np.concatenate([np.arange(len(ids)), some[a]]), np.concatenate([root, right[b]]), len(ids))
    return pd.DataFrame({"id": ids, "links": total, "lowest": ids[root]})


def near_duplicates(
    spark: SparkSession, embeddings: DataFrame, least: float = 0.98, cluster_rows: int = CLUSTER_ROWS,
    graph_rows: int = GRAPH_ROWS, part_rows: int = PART_ROWS,
) -> DataFrame:
    """Links and groups of vectors: ``vec_id``, ``n_links``, ``component_id``.

    Vectors of one label are linked from a cosine of ``least`` on, checked in
    double precision, if they have the same length.  Vectors that are null, zero
    or hold null or non-finite parts, and those without a label, have no links.
    Equal vectors are searched for once, however many there are.
    """
    v = F.col("embedding")
    fine = v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
    usable = embeddings.where(F.col("label").isNotNull() & fine & F.expr("forall(embedding, x -> not isnan(x))"))
    classes = stage(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("id is not null"),
        spark, "vector_classes",
    )
    classes = classes.withColumn("width", F.size("embedding"))
    largest = classes.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    k = min(-(-largest // cluster_rows), MOST_CLUSTERS)
    sample = classes.select("embedding").orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE_ROWS, SAMPLE_PER_CLUSTER * k)).toPandas().embedding
    centres = {width: fit_centres(_unit(some), k) for width, some in sample.groupby(sample.map(len))}

    def nearest(vectors: pd.Series, width: int) -> list[list[int]]:
        """The best cluster of each vector and then those nearly as good; one for all if no vector of this length was sampled."""
        if width not in centres:
            return [[0]] * len(vectors)
        out = []
        for at in range(0, len(vectors), STRIPE):
            near = _unit(vectors.iloc[at:at + STRIPE]) @ centres[width].T
            best = near.argmax(1)
            out += [[int(b), *(int(c) for c in np.flatnonzero(row >= row[b] - OVERLAP) if c != b)] for b, row in zip(best, near)]
        return out

    @F.pandas_udf("array<int>")
    def clusters(vectors: pd.Series) -> pd.Series:
        parts = [pd.Series(nearest(some, width), some.index) for width, some in vectors.groupby(vectors.map(len))]
        return pd.concat(parts).reindex(vectors.index) if parts else pd.Series([], dtype="object")

    placed = stage(
        classes.select("label", "width", "id", "copies", "embedding", F.posexplode(clusters("embedding")).alias("nth", "cluster"))
        .withColumn("home", F.col("nth") == 0).drop("nth"), spark, "vector_clusters",
    )

    cluster = ["label", "width", "cluster"]
    large = stage(
        placed.groupBy(*cluster).count().where(F.col("count") > graph_rows)
        .select(*cluster, F.ceil(F.col("count") / part_rows).cast("int").alias("parts")), spark, "vector_large_clusters",
    )
    dense = None
    if not large.isEmpty():
        other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        pairs = (
            placed.join(large, cluster).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn("other", other)
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts")
        )
        dense = pairs.groupBy(*cluster, "low", "high").applyInPandas(
            lambda rows: _compare_parts(rows, least), "id bigint, links bigint, lowest bigint")
        placed = placed.join(large, cluster, "left_anti")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, edges = rows.id.to_numpy(), flat_graph.build(_unit(rows.embedding).astype(np.float32))
        return pd.DataFrame({"id": ids, "near": [ids[e[e >= 0]] for e in edges]})

    # A given number of partitions is kept, where small inputs would otherwise be merged into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = placed.repartition(tasks, *cluster)
    lists = spread.groupBy(*cluster).applyInPandas(build, "id bigint, near array<bigint>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, vectors, copies = rows.id.to_numpy(), _unit(rows.embedding), rows.copies.to_numpy()
        targets = np.concatenate(list(rows.near))
        nodes = np.repeat(np.arange(len(ids)), rows.near.map(len))
        at = np.minimum(np.searchsorted(ids, targets), len(ids) - 1).astype(int)
        here = ids[at] == targets  # neighbours from other clusters may be missing in this one
        counted, total, root = rows.home.to_numpy() * copies, np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, found in enumerate(_search(vectors, nodes[here], at[here], least)):
            linked = found[(found != i) & (vectors[found] @ vectors[i] >= least)]
            total[i] = counted[linked].sum()
            joined = np.unique(root[np.append(linked, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return pd.DataFrame({"id": ids, "links": total, "lowest": ids[root]})

    searched = placed.join(united, "id").repartition(tasks, *cluster).groupBy(*cluster).applyInPandas(
        search, "id bigint, links bigint, lowest bigint")
    found = stage(searched if dense is None else searched.union(dense), spark, "vector_links")
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("lowest").alias("b")), "vector_components")
    named = (
        found.groupBy("id").agg(F.sum("links").alias("links"))
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .join(classes.select("id", "label", "embedding", "copies"), "id")
        .select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "id").alias("component"))
    )
    return embeddings.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Links and group of every vector, and whether it is the one of its group to keep."""
    return near_duplicates(spark, embeddings).withColumn("kept", F.col("vec_id") == F.col("component_id"))
