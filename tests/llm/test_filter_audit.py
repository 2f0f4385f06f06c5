"""Filter interactions against running every order of the filters over every document."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from snapline.llm import filter_audit
from tests.llm.rows import SCHEMA, odd_texts, prose


def failed(rows, i):
    doc_id, text = rows[i][0], rows[i][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = set()
    if len(words) < 200:
        out.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
        out.add("C")
    if re.search("[#$%&*|]", text):
        out.add("D")
    if doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows):
        out.add("E")
    return out


def expected(rows, labels):
    parts = defaultdict(list)
    for i, r in enumerate(rows):
        parts[r[3] or ""].append((failed(rows, i), *labels.get(r[0], (0, 0))))
    out, shapley = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                redundant = sum(f in d[0] for d in docs) - len(gone)
                left = [d for d in left if f not in d[0]]
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(d[0] == {f} for d in docs),
                                                   sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
                shapley[part, f] += len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("most_cells", [filter_audit.MOST_CELLS, 8])  # 8: a full sketch clears nothing
def test_equals_running_every_order(spark, monkeypatch, most_cells):
    monkeypatch.setattr(filter_audit, "MOST_CELLS", most_cells)
    rng = random.Random(3)
    pool = odd_texts() + [prose(rng, n) + rng.choice(["", " #", " $ A B C"]) for n in (150, 199, 200, 201, 260, 900) * 3]
    pool += [" ".join(f"w{i}" for i in range(n)) for n in (199, 200, 201)] + ["A" + "b" * 49, "A" + "b" * 48]
    rows = [(i * 3 % 101, rng.choice(pool), "en", rng.choice([None, "", "x", "é"]), 1) for i in range(90)]
    rows += [(None, "word", "en", "x", 1), (0, rows[0][1], "en", "x", 1), (5000, None, None, None, None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 101, 2)}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", mask string")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(spark, docs, known).collect()
    want = expected(rows, labels)
    assert len(got) == len(want) == 600 * len({r[3] or "" for r in rows})
    for r in got:
        assert tuple(r[3:]) == want[r.part, r.filter_order, r.step]


def test_empty_table(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(spark, docs, labels).count() == 0
