"""Shared spans against a search for every window of benchmark words."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from snapline.llm import decontaminate
from tests.llm.rows import documents, odd_texts, prose


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(decontaminate.WORD, lower)


def plain(text, items):
    w, hit, ids = words(text), set(), set()
    for item_id, t in items:
        v = words(t)
        n = min(len(v), decontaminate.SPAN)
        grams = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i:i + n]) in grams:
                hit.update(range(i, i + n))
                ids.add(item_id)
    return len(w), len(hit), sorted(i for i in ids if i is not None)


@pytest.mark.parametrize("most_filtered", [10_000, 0], ids=["filtered", "all joined"])
def test_spans_equal_a_search_for_every_window(spark, most_filtered):
    rng = random.Random(2)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 13, 25, 14, 60, 3, 1, 12, 4, 30])]
    items += [(10, items[0][1]), (11, None), (12, "..."), (None, prose(rng, 20)), (4, "the " * 20), (13, items[4][1][:150])]
    texts = odd_texts() + [prose(rng, 60) for _ in range(30)]
    for _ in range(220):
        v = rng.choice(items)[1] or ""
        v = v.split()
        a = rng.randrange(len(v) or 1)
        part = v[a:a + rng.choice([5, 12, 13, 14, 30])]
        if part and rng.random() < 0.3:
            part[rng.randrange(len(part))] = "other"
        shouted = "".join(c.upper() if c.isascii() else c for c in rng.choice([" ", "  ", "-"]).join(part))
        texts.append(" ".join([prose(rng, rng.randrange(9)), shouted, prose(rng, rng.randrange(60))]))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.find_shared_spans(spark, documents(spark, texts), bench, most_filtered).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, sorted(r.item_ids)) == plain(texts[r.doc_id], items), texts[r.doc_id][:300]
    assert sum(r.n_hit > 0 for r in got) > 40


def test_share_rule_and_empty_tables(spark):
    bench = spark.createDataFrame([(7, " ".join(f"w{i}" for i in range(13)))], "item_id bigint, text string")
    span = " ".join(f"W{i}" for i in range(13))
    texts = [span + " x" * 247, span + " x" * 248, "x"]
    got = decontaminate.contamination_report(spark, documents(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got] == [(260, 13, 1, True), (261, 13, 1, False), (1, 0, 0, False)]
    assert decontaminate.contamination_report(spark, documents(spark, []), bench).count() == 0
    assert [r.n_hit for r in decontaminate.find_shared_spans(spark, documents(spark, texts), bench.limit(0)).collect()] == [0, 0, 0]


def test_common_phrases_below_a_span_pair_nothing(spark):
    phrase = " ".join(f"p{i}" for i in range(12))  # one word short of a span
    def own(kind, i):
        return " ".join(f"{kind}{i}x{j}" for j in range(9))
    bench = spark.createDataFrame([(i, f"{own('i', i)} {phrase} {own('k', i)}") for i in range(3000)], "item_id bigint, text string")
    texts = [f"{own('d', i)} {phrase} {own('e', i)}" for i in range(3000)] + [f"i7x8 {phrase}"]
    got = {r.doc_id: r for r in decontaminate.contamination_report(spark, documents(spark, texts), bench).where("n_hit > 0").collect()}
    assert list(got) == [3000] and got[3000].items_sha256 == hashlib.sha256(b"7").hexdigest()
