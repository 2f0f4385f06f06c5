"""Token-id files: documents tokenised, entropy-coded in blocks and read back.

A file set is a Parquet folder with one row per block.  Blocks hold whole
documents in ascending order of id, and share one table of frequencies.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm import rans
from snapline.llm.segments import chunks
from snapline.llm.word_merges import LONGEST, WordMerges
from snapline.sources.outputs import new_path, stage

BLOCK_IDS = 1 << 19
GROUP_CHARS = 1 << 22
MEMO_WORDS = 250_000  # distinct words after which a worker forgets those it has not met since as many before
_BLOCKS = ("part int, block int, doc_ids array<bigint>, lengths array<int>, n bigint, lanes int, "
           "states binary, offsets array<bigint>, words binary, crc32 bigint")


#: A short word of Latin letters, which normalisation leaves alone; U+0130 is left out, as it becomes two characters in lower case.
_is_plain = re.compile(rf"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]{{1,{LONGEST // 2}}}").fullmatch


class WordTokenizer:
    """A tokenizers file whose texts split into independent words; each distinct word is encoded once."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(spec)["model"]
        self.merges = WordMerges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.memo: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _learn(self, missing: list[str]) -> None:
        """Encode new words, which hold no blank; those with signs are put together from their chunks."""
        memo, words, mixed = self.memo, [], []
        for w in missing:
            (words if _is_plain(w) else mixed).append(w)
        parts = chunks(" ".join(mixed))
        new = set(parts).difference(memo, words)
        words += filter(_is_plain, new)
        memo.update(zip(words, self.merges.encode([w.lower().encode() for w in words])))
        others = [c for c in new if c not in memo]
        for c, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            memo[c] = np.array(e.ids, np.int32).tobytes()
        part = iter(parts)
        for w in mixed:
            chunk = next(part)
            ids, left = memo[chunk], len(w) - len(chunk)
            while left:
                chunk = next(part)
                ids, left = ids + memo[chunk], left - len(chunk)
            memo[w] = ids

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word."""
        if len(self.memo) > MEMO_WORDS:
            self.memo, self.older = {"": b""}, self.memo
        known = list(map(self.memo.get, words))
        absent = [i for i, ids in enumerate(known) if ids is None]
        asked = [words[i] for i in absent]
        kept = list(map(self.older.get, asked))
        self.memo.update((w, ids) for w, ids in zip(asked, kept) if ids is not None)
        self._learn([w for w, ids in zip(asked, kept) if ids is None])
        for i, w in zip(absent, asked):
            known[i] = self.memo[w]
        return known

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian 32-bit integers.

        Texts are taken in groups of about four million characters, in which
        each distinct word is looked up once.
        """
        group, size = [], 0
        for text in texts:
            group.append((text or "").replace("\t", " ").replace("\n", " ").replace("\r", " "))
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from self._encode(group)
                group, size = [], 0
        if group:
            yield from self._encode(group)

    def _encode(self, group: list[str]) -> Iterator[bytes]:
        split = pc.split_pattern(pa.array(group, pa.large_string()), " ")
        found = split.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._look_up(words)
        # Copy the ids of every word of the group to its place.
        ids, sizes = np.frombuffer(b"".join(known), np.int32), np.fromiter(map(len, known), np.int64, len(known)) // 4
        word = found.indices.to_numpy()
        n = sizes[word]
        ends = np.append(0, n.cumsum())
        at = np.repeat((sizes.cumsum() - sizes)[word] - ends[:-1], n)
        at += np.arange(len(at))
        raw, bounds = ids[at].tobytes(), (4 * ends[split.offsets.to_numpy()]).tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield raw[a:b]


@lru_cache(1)
def _tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


def read_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, spec: str, end_id: int) -> Column:
    """Each text's ids and then ``end_id``, as 16-bit integers if the vocabulary allows, else 32-bit."""
    kind = id_type(spec)

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        t, end = _tokenizer(spec), np.array([end_id], np.int32).tobytes()
        return pd.Series([np.frombuffer(ids + end, np.int32).astype(kind).tobytes() for ids in t.encode(texts)], dtype="object")

    return run(text)


def vocabulary_size(spec: str) -> int:
    parsed = json.loads(spec)
    return 1 + max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])])


def id_type(spec: str) -> str:
    return "<u2" if vocabulary_size(spec) <= 1 << 16 else "<u4"


def count_ids(encoded: DataFrame, kind: str, size: int) -> np.ndarray:
    """How often each id occurs in all texts.  At most one row per id and task is shuffled."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(size, np.int64)
        for b in batches:
            n += np.bincount(np.frombuffer(b"".join(b.ids), kind), minlength=size)
        seen = np.flatnonzero(n)
        yield pd.DataFrame({"id": seen, "n": n[seen]})

    counts = np.zeros(size, np.int64)
    rows = encoded.select("ids").mapInPandas(partial, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(spark: SparkSession, documents: DataFrame, spec: str, path: str, end_id: int = 2) -> rans.Frequencies:
    """Tokenise ``documents`` and write them in ascending order of ``doc_id`` to the new folder ``path``.

    Null and empty texts hold only the end id.  Returns the frequencies that
    :func:`read_token_files` needs; they are also kept in ``path/frequencies``.
    """
    kind, size = id_type(spec), vocabulary_size(spec)
    encoded = stage(documents.select("doc_id", encode(F.col("text"), spec, end_id).alias("ids")), spark, "token_ids")
    counts = count_ids(encoded, kind, size)
    spark.createDataFrame(pd.DataFrame({"id": np.arange(size), "n": counts})).coalesce(1).write.parquet(f"{path}/frequencies")
    table = rans.Frequencies(counts)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held, n = TaskContext.get().partitionId(), 0, [], 0

        def coded() -> pd.DataFrame:
            b = rans.encode_block(np.concatenate([x for _, x in held]), table)
            return pd.DataFrame([(part, number, [d for d, _ in held], [len(x) for _, x in held], b.n, b.lanes,
                                  b.states.tobytes(), b.offsets, b.words.tobytes(), b.crc32)], columns=_names(_BLOCKS))

        for batch in batches:
            for doc_id, raw in zip(batch.doc_id, batch.ids):
                held.append((None if pd.isna(doc_id) else int(doc_id), np.frombuffer(raw, kind).astype(np.int32)))
                n += len(held[-1][1])
                if n >= BLOCK_IDS:
                    yield coded()
                    number, held, n = number + 1, [], 0
        if held:
            yield coded()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    return table


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def read_token_files(spark: SparkSession, path: str, table: rans.Frequencies | None = None) -> DataFrame:
    """Every document of a file set: ``doc_id``, ``start`` (ids before it) and ``ids`` (32-bit, binary)."""
    if table is None:
        counts = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()
        table = rans.Frequencies(counts["n"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part: as few as the writing tasks.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("start")).join(parts, "part")
    placed = blocks.join(starts.select("part", "block", (F.col("start") + F.col("part_start")).alias("start")), ["part", "block"])

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                block = rans.Block(r.n, r.lanes, np.frombuffer(r.states, np.uint64).reshape(-1, r.lanes), r.offsets,
                                   np.frombuffer(r.words, np.uint32), r.crc32)
                ids, ends = rans.decode_block(block, table).astype("<u4"), np.cumsum(r.lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array(r.doc_ids, dtype="Int64") if None in r.doc_ids else r.doc_ids, "start": r.start + ends - r.lengths,
                    "ids": [ids[b - n:b].tobytes() for b, n in zip(ends, r.lengths)],
                })

    return placed.mapInPandas(decoded, "doc_id bigint, start bigint, ids binary")


def token_file_report(spark: SparkSession, documents: DataFrame, spec: str) -> DataFrame:
    """Write all documents as token files and describe each from what is read back."""
    path = new_path(spark, "token_files")
    table = write_token_files(spark, documents, spec, path)
    return read_token_files(spark, path, table).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
