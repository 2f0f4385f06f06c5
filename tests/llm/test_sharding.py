"""Rendezvous sharding: few moves, proportional weights, gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from snapline.llm import sharding
from tests.llm.rows import documents, odd_texts


def test_growing_moves_rows_only_into_the_new_shard(spark):
    ids = spark.range(6000).withColumnRenamed("id", "doc_id")
    now = {r.doc_id: r for r in sharding.assign_shards(ids, "doc_id", 7).collect()}
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(ids, "doc_id", 8).collect()}
    for i, r in now.items():
        assert r.grown_shard == grown[i]
        assert grown[i] in (r.shard, 7)
    moved = sum(grown[i] == 7 for i in now)
    assert 0.09 < moved / 6000 < 0.16


def test_weights_are_followed(spark):
    ids = spark.range(8000).withColumnRenamed("id", "doc_id")
    n = Counter(r.shard for r in sharding.assign_shards(ids, "doc_id", 3, [1.0, 3.0, 0.0]).collect())
    assert n[2] == 0 and 2.6 < n[1] / n[0] < 3.4
    with pytest.raises(ValueError):
        sharding.assign_shards(ids, "doc_id", 3, [1.0])


def test_slots_are_gapless_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 50)
    texts = odd_texts() * 40
    rows = sharding.shard_documents(documents(spark, texts), 5).collect()
    slots = defaultdict(list)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(body) + 8, zlib.crc32(body), "key")
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_null_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, "x")] * 5 + [(None, "y")] * 3, "doc_id bigint, shard string")
    got = sharding.number_rows(sharding.assign_shards(rows, "doc_id", 4), "doc_id").collect()
    assert len({r.shard for r in got if r.doc_id == 1}) == 1 and len(got) == 8
    assert sharding.shard_documents(documents(spark, [])).count() == 0


def test_written_shards_hold_their_rows(spark, tmp_path):
    docs = documents(spark, odd_texts())
    sharding.write_shards(docs, "doc_id", 4, str(tmp_path / "out"), files_per_shard=2)
    back = spark.read.parquet(str(tmp_path / "out"))
    want = {r.doc_id: r.shard for r in sharding.assign_shards(docs, "doc_id", 4).collect()}
    assert {r.doc_id: r.shard for r in back.collect()} == want
