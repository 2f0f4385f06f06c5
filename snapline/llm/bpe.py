"""Byte-level BPE from a file of token ranks.

Most pieces of text are tokens themselves: a minimal perfect hash over the
vocabulary finds them with one comparison.  The others are merged from bytes,
lowest rank first, with a heap over a linked list, so a piece of n bytes takes
n log n steps however long it is.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.segments import pieces

MEMO_PIECES = 300_000  # distinct pieces a worker remembers before it starts afresh
TEXTS_AT_ONCE = 256


class PerfectHash:
    """Maps each of n keys to its own slot below n.

    Keys share buckets; each bucket stores the displacement that sends its keys
    to free slots, or the slot itself if it has one key.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.shifts = [0] * max(1, self.n // 3)
        self.owners = [-1] * self.n
        buckets: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % len(self.shifts), []).append((h, i))
        free = set(range(self.n))
        for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                slot = free.pop()
                self.shifts[b], self.owners[slot] = -slot - 1, members[0][1]
                continue
            shift = 0
            while not (len(slots := {self._slot(h, shift) for h, _ in members}) == len(members) and slots <= free):
                shift += 1
            self.shifts[b] = shift
            free -= slots
            for h, i in members:
                self.owners[self._slot(h, shift)] = i

    def _slot(self, h: int, shift: int) -> int:
        mixed = (h ^ h >> 29) * (2 * shift + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 30) % self.n

    def find(self, key: bytes) -> int:
        """Number of the only key that can equal ``key``; the caller compares them."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        return self.owners[-shift - 1 if shift < 0 else self._slot(h, shift)]


class ByteBpe:
    """Encoder and decoder for one vocabulary; ids are ranks."""

    def __init__(self, ranks: bytes):
        """``ranks``: lines of a base64 token and its rank, single bytes included."""
        lines = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ids = [int(rank) for _, rank in lines]
        self.tokens = [base64.b64decode(token) for token, _ in lines]
        self.hash = PerfectHash(self.tokens)
        self.by_id = dict(zip(self.ids, self.tokens))
        self.bytes = [self.whole(bytes([b])) for b in range(256)]
        #: Two neighbouring ids, packed, and the id they merge into.
        self.pairs = {}
        for token, merged in zip(self.tokens, self.ids):
            for cut in range(1, len(token)):
                left, right = self.whole(token[:cut]), self.whole(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = merged
        self.memo: dict[str, bytes] = {}  # ids of a piece as little-endian 32-bit integers

    def whole(self, piece: bytes) -> int | None:
        """The id of a piece that is a token."""
        i = self.hash.find(piece)
        return self.ids[i] if self.tokens[i] == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Merge bytes, lowest rank and then leftmost first."""
        ids, n, pairs = [self.bytes[b] for b in piece], len(piece), self.pairs
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [m << 32 | i for i in range(n - 1) if (m := pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            merged, i = top >> 32, top & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n or pairs.get(ids[i] << 32 | ids[j]) != merged:
                continue  # a neighbour has changed since
            k, h = after[j], before[i]
            ids[i], ids[j], after[i] = merged, -1, k
            if k < n:
                before[k] = i
                if (m := pairs.get(merged << 32 | ids[k])) is not None:
                    heappush(heap, m << 32 | i)
            if h >= 0 and (m := pairs.get(ids[h] << 32 | merged)) is not None:
                heappush(heap, m << 32 | h)
        return [t for t in ids if t >= 0]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for null and empty texts."""
        parts, memo = pieces(text or ""), self.memo
        own = dict.fromkeys(parts)
        for part in own:
            if (ids := memo.get(part)) is None:
                raw = part.encode()
                one = self.whole(raw)
                ids = memo[part] = array("i", self.merge(raw) if one is None else [one]).tobytes()
            own[part] = ids
        ids = np.frombuffer(b"".join(map(own.__getitem__, parts)), np.int32)
        if len(memo) > MEMO_PIECES:
            memo.clear()
        return ids

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.by_id.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file's content, read once where the job starts (under a megabyte).

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def load(spark: SparkSession, ranks: bytes) -> Broadcast:
    """Build the encoder once and send it to the workers: a few megabytes, fixed by the vocabulary."""
    return spark.sparkContext.broadcast(ByteBpe(ranks))


def encode(text: Column, bpe: Broadcast) -> Column:
    """Token ids of each text as an array of integers."""

    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([bpe.value.encode(t) for t in texts], dtype="object")

    return run(text)


def decode(ids: Column, bpe: Broadcast) -> Column:
    """The bytes of each id list; null stays null."""

    @F.pandas_udf("binary")
    def run(lists: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else bpe.value.decode(x) for x in lists], dtype="object")

    return run(ids)


def round_trip(documents: DataFrame, bpe: Broadcast) -> DataFrame:
    """``doc_id``, the ``ids`` of each text and the bytes ``decoded`` from them.

    Each text is encoded once, and results leave the worker a few hundred texts
    at a time, so it never holds those of a whole batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [bpe.value.encode(t) for t in part.column(1).to_pylist()]
                decoded = pa.array(map(bpe.value.decode, ids), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32())), decoded], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def round_trip_report(spark: SparkSession, documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token count of each document and digests of its ids and of the text decoded from them."""
    return round_trip(documents, load(spark, ranks)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
