"""SimHash fingerprints and groups against direct computation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from snapline.llm import simhash
from snapline.llm.components import connected_components
from tests.llm.rows import documents, odd_texts, prose


def plain_fingerprint(text, k):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    grams = [b" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))]
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 1000)
    rng = random.Random(4)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    for _ in range(80):
        w = rng.choice(texts[-40:]).split()
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    prints = [plain_fingerprint(t, 3) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = plain_components(range(len(texts)), links)
    for r in simhash.fingerprint_report(spark, documents(spark, texts)).collect():
        assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], want[r.doc_id])


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_grid_finds_every_link(spark, max_bits):
    rng = random.Random(max_bits)
    base = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1) for b in base for _ in range(12)})
    signed = [p - (1 << 64) * (p >> 63) for p in prints]
    got = {(min(r), max(r)) for r in simhash.link_fingerprints(
        spark.createDataFrame(list(enumerate(signed)), "id bigint, bits bigint"), max_bits).collect()}
    assert got == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= max_bits}


def test_visits_are_never_broadcast(spark, tmp_path):
    spark.range(2000).selectExpr("id", "xxhash64(id) as bits").write.parquet(str(tmp_path / "classes"))
    links = simhash.link_fingerprints(spark.read.parquet(str(tmp_path / "classes")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_are_never_broadcast(spark):
    groups = simhash.near_duplicates(spark, documents(spark, ["a b c", "a b c", "d e f", None]))
    for rows in (groups, groups.where("doc_id <> component_id")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(300 + i, 300 + (i + 1) % 30) for i in range(30)]
    links += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)] + [(7, 7), (None, 8)]
    rng.shuffle(links)
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = {n: c for n, c in plain_components({n for e in real for n in e}, real).items() if n != c}
    got = connected_components(spark, spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component_id for r in got.collect()} == want


def test_empty_table_and_null_ids(spark):
    assert simhash.fingerprint_report(spark, documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c", 1), (5, "a b c", 1), (None, "z", 1)], "doc_id bigint, text string, bits int")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in simhash.fingerprint_report(spark, rows).collect()) == [
        ("5", "5"), ("None", "5"), ("None", "None")]
