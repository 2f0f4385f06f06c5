"""Each stage of the corpus pipeline on small rows, odd ones included.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from snapline.sources.outputs import stage
from tests.llm.rows import SCHEMA, documents, odd_texts, prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rng = random.Random(1)
    bench = [(1, prose(rng, 30)), (2, None)]
    spark.createDataFrame(bench, "item_id bigint, text string").write.parquet(str(folder / "benchmark.parquet"))
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), bench[0][1]


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_bad_text_goes(spark, tables):
    rng = random.Random(2)
    texts = [prose(rng, 80) if i % 4 else (prose(rng, 3) + " ") * 25 for i in range(200)]
    docs = documents(spark, texts)
    kept = pipeline.keep_good_text(spark, docs, tables[0])
    assert kept.columns == docs.columns and set(ids(kept)) == {i for i in range(200) if i % 4}


def test_one_of_each_group_stays(spark, tables):
    rng = random.Random(3)
    first, second = prose(rng, 300), prose(rng, 300)
    docs = documents(spark, [first, second, first, None, "", first + " end"])
    assert ids(pipeline.drop_near_duplicates(spark, docs, tables[0]))[:3] == [0, 1, 3]


def test_benchmark_passages_go(spark, tables):
    rng = random.Random(4)
    docs = documents(spark, [prose(rng, 50), f"see {tables[1]}", None, "", prose(rng, 900) + " " + tables[1]])
    assert ids(pipeline.drop_contaminated(spark, docs, tables[0])) == [0, 2, 3, 4]


def test_masks_and_tokens_keep_every_row(spark, tables):
    docs = documents(spark, ["write to a@b.de", *odd_texts()])
    masked = pipeline.mask_personal_data(spark, docs, tables[0])
    rows = {r.doc_id: r for r in masked.collect()}
    assert masked.schema.simpleString() == docs.schema.simpleString() and len(rows) == docs.count()
    assert (rows[0].text, rows[0].n_chars, rows[1].text, rows[1].n_chars) == ("write to <EMAIL>", 16, None, None)
    stored = stage(masked, spark, "masked")  # as between any two stages
    tokens = {r.doc_id: r.ids for r in pipeline.encode_tokens(spark, stored, tables[0]).collect()}
    assert set(tokens) == set(rows) and len(tokens[0]) > 3 and not tokens[1] and not tokens[2]


@pytest.mark.parametrize("name,apply", pipeline.STAGES)
def test_empty_tables_stay_empty(spark, tables, name, apply):
    assert apply(spark, spark.createDataFrame([], SCHEMA), tables[0]).count() == 0
