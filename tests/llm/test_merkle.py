"""Merkle manifests against a direct computation, tampered copies included."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snapline.llm import merkle
from tests.llm.rows import SCHEMA, documents, odd_texts


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars) -> str:
    fields = [None if f is None else str(f) for f in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Last node of a tree, and for each leaf its siblings in order."""
    siblings, place, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for leaf, p in enumerate(place):
            run = level[p - p % 16 : p - p % 16 + 16]
            siblings[leaf] += run[: p % 16] + run[p % 16 + 1 :]
            place[leaf] = p // 16
        level = [digest("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[3]].append((r[0], leaf_of(*r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    return {
        doc_id: (leaf, trees[g][0], root, digest("".join(own + above[i])))
        for i, g in enumerate(names)
        for (doc_id, leaf), own in zip(sorted(groups[g]), trees[g][1])
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 16, "é": 300, "z": 257}, {str(i): 1 for i in range(40)}])
def test_equals_direct_computation(spark, sizes):
    rows, texts = [], odd_texts()
    for source, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append((i * 7 % 10_007, texts[i % len(texts)], None if i % 5 == 0 else "en", source, None if i % 3 == 0 else i))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.lower("text")).withColumn("tree", F.lit("clash"))
    want = expected(rows)
    got = merkle.check_copies(spark, docs, "copy").collect()
    assert len(got) == len(rows)
    lowered = {r[0]: r[1] is None or r[1].lower() == r[1] for r in rows}
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]
        assert r.verified == lowered[r.doc_id] == (r.folded_root == r.root)


def test_repeated_null_and_missing_rows(spark):
    docs = documents(spark, ["same"] * 40).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit(7)))
    got = merkle.check_copies(spark, docs.union(docs), "text")
    assert got.count() == 80 and got.where("verified").count() == 80
    assert got.select("root").distinct().count() == 1
    assert merkle.check_copies(spark, documents(spark, []), "text").count() == 0
