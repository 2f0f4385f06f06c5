"""Quality scores on held-out texts, and language-model probabilities that add up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from snapline.llm import lm, near_vectors, quality
from tests.llm.rows import documents, odd_texts, prose


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(6)
    texts = [prose(rng, 80) if i % 5 else (prose(rng, 4) + " ") * 20 for i in range(900)] + odd_texts()
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(900)], "doc_id bigint, quality int, toxic int")
    rows = quality.quality_report(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == int(r.doc_id % 5 > 0) for r in tested) > 0.95 * len(tested)
    assert {r.score for r in quality.quality_report(documents(spark, texts), labels.limit(0)).collect()} == {0.5}
    assert quality.quality_report(documents(spark, []), labels).count() == 0


@pytest.mark.parametrize("order", [2, 3, 4])
@pytest.mark.parametrize("bucket_bytes", [lm.BYTES_PER_BUCKET, 400])
def test_language_model_equals_direct_counts(spark, monkeypatch, bucket_bytes, order):
    monkeypatch.setattr(lm, "BYTES_PER_BUCKET", bucket_bytes)  # with small buckets some contexts are frequent
    rng = random.Random(7)
    texts = [prose(rng, 30) for _ in range(60)] + odd_texts()[:7]
    model = lm.train(spark, documents(spark, texts), order)
    assert (len(model.layout.frequent) > 0) == (bucket_bytes == 400)

    def padded(t):
        return ["start"] * (order - 1) + (t or "").encode().lower().split() + ["end"]

    single = Counter(w for t in texts for w in padded(t)[order - 1:])
    counts = {order: Counter(tuple(p[i:i + order]) for p in map(padded, texts) for i in range(len(p) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    follow = {n: defaultdict(list) for n in counts}
    for n, grams in counts.items():
        for g, times in grams.items():
            follow[n][g[:-1]].append(times)
    assert (model.tokens, model.words, model.pairs) == (sum(single.values()), len(single), len(counts[2]))

    def probability(gram):
        if not gram:
            return 1 / (len(single) + 1)
        after, d = follow[len(gram)][gram[:-1]], (0, *model.discounts[len(gram)])
        lower = probability(gram[1:])
        if not after:
            return lower
        times = counts[len(gram)][gram]
        return (max(times - d[min(times, 3)], 0) + sum(d[min(x, 3)] for x in after) * lower) / sum(after)

    context = tuple(padded(texts[0])[order:2 * order - 1])
    assert abs(sum(probability((*context, w)) for w in [*single, "never seen"]) - 1) < 1e-9
    asked = [*texts[:5], *odd_texts()[:7], "never seen", texts[0] + " never " + texts[1]]
    for t, r in zip(asked, lm.score_texts(model, asked).itertuples(), strict=True):
        p = padded(t)
        w = p[order - 1:]
        assert (r.n_tokens, r.n_known) == (len(w), sum(x in single for x in w))
        assert math.isclose(r.base_score, sum(math.log10((single[x] + 1) / (model.tokens + model.words + 1)) for x in w), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(tuple(p[i:i + order]))) for i in range(len(w))), rel_tol=1e-9)


def test_no_texts_give_no_scores(spark):
    assert lm.score_report(spark, documents(spark, [])).count() == 0


def test_stored_counts_are_found_again(tmp_path):
    rng = np.random.default_rng(3)
    keys, values = rng.integers(0, 1 << 63, 50_000).astype(np.uint64) * np.uint64(2), rng.integers(0, 6_000_000_000, (50_000, 2))
    lm._save(str(tmp_path), "a", keys, values)
    stored = lm._mapped(str(tmp_path), "a")
    found, places = lm._find(stored, np.concatenate([keys, keys + np.uint64(1)]))
    assert found.tolist() == list(range(50_000)) and (stored[0][stored[3][places]] == values).all()


def test_ngrams_of_a_frequent_phrase_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(lm, "BYTES_PER_BUCKET", 4000)
    model = lm.train(spark, documents(spark, [" ".join(f"on the w{i * 50 + j}" for j in range(50)) for i in range(80)]))
    sizes = [len(lm._mapped(model.layout.folder, f"grams3_2-{b}")[1]) for b in range(1 << model.layout.bits)]
    assert sum(sizes) >= 4000 and max(sizes) < 3 * sum(sizes) / len(sizes)


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    v = np.vstack([base, base[:60] + rng.normal(size=(60, 16)) * 0.05, np.repeat(base[:1], 80, 0) + rng.normal(size=(80, 16)) * 0.1, base[:5]])
    labels = [int(i) for i in rng.integers(0, 2, len(v))]
    rows = [(i, [float(x) for x in a], lab) for i, (a, lab) in enumerate(zip(v, labels))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] + [1.0] * 15, []]
    rows += [(1000 + i, x, 0) for i, x in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = (u @ u.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    root = near_vectors._components(*np.nonzero(linked), len(v))
    got = {r.vec_id: r for r in near_vectors.near_duplicate_report(spark, table).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(len(v))) >= 0.99 * linked.sum()
    assert [got[i].component_id for i in range(len(v))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(1000, 1006), 2000))
    assert near_vectors.near_duplicate_report(spark, table.limit(0)).count() == 0


def test_dense_groups_are_compared_in_parts(spark):
    rng = np.random.default_rng(2)
    v = np.vstack([np.repeat(rng.normal(size=(1, 16)), 400, 0) + rng.normal(size=(400, 16)) * 0.09, rng.normal(size=(200, 16))])
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = u @ u.T >= 0.98
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(i, [float(x) for x in a], 0) for i, a in enumerate(v)], "vec_id bigint, embedding array<double>, label int")
    for cluster_rows in (1000, 150):
        got = near_vectors.near_duplicates(spark, table, cluster_rows=cluster_rows, graph_rows=100, part_rows=90).orderBy("vec_id").collect()
        assert [r.n_links for r in got] == linked.sum(1).tolist()
        assert [r.component_id for r in got] == near_vectors._components(*np.nonzero(linked), len(v)).tolist()


def test_vectors_of_every_length_are_linked_in_many_clusters(spark, monkeypatch):
    rng = np.random.default_rng(5)
    v = [(rng.normal(size=(200, width)).repeat(2, 0) + rng.normal(size=(400, width)) * 0.04) for width in (16, 16, 7)]
    rows = [list(map(float, x)) for part in v for x in part] + [[1.0, 2.0], [1.0, 2.0], [2.0, 4.1], [5.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS label")
    units = [np.array(r) / np.linalg.norm(r) for r in rows]
    linked = np.array([[i != j and len(a) == len(b) and a @ b >= 0.98 for j, b in enumerate(units)] for i, a in enumerate(units)])
    for sampled in (near_vectors.SAMPLE_ROWS, 3):  # with few vectors sampled, some lengths have no clusters of their own
        monkeypatch.setattr(near_vectors, "SAMPLE_ROWS", sampled)
        got = near_vectors.near_duplicates(spark, table, cluster_rows=60 if sampled > 3 else 2000).orderBy("vec_id").collect()
        assert sum(r.n_links for r in got) >= 0.99 * linked.sum() and [r.n_links for r in got[-4:]] == [2, 2, 2, 0]
        assert all(r.n_links <= n for r, n in zip(got, linked.sum(1)))


def test_a_failed_audit_leads_to_an_exact_search():
    rng = np.random.default_rng(6)
    u = near_vectors._unit(list(rng.normal(size=(40, 8)).repeat(20, 0) + rng.normal(size=(800, 8)) * 0.01))
    nothing = np.array([], np.int64)  # a graph without edges
    found = near_vectors._search(u, nothing, nothing, 0.98)
    assert all((np.sort(f) == np.flatnonzero(u @ x >= 0.98 - near_vectors.ROUNDING)).all() for f, x in zip(found, u, strict=True))
