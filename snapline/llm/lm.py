"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Spark first counts and numbers the words of a corpus, then counts its n-grams
and writes them as sorted arrays of hashes, cut into buckets.  An n-gram lies where its last word but one says, so
one task sees all that a shorter n-gram inside it needs.  Where that word is
frequent the whole context decides, and where the context is frequent too, the
whole n-gram: no bucket grows with one word or phrase.  Workers map the files
into memory and read only the pages their texts need, so a model may be larger
than a worker's memory.  The folder must be one that executors reach by path,
such as a mounted shared file system.

N-grams are kept as 32 bits beside a short index of the bits above, so an
n-gram never seen is taken for a stored one about once in 200 million times.
Single words keep all 64 bits.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.outputs import new_path, stage

ORDER = 3
TOKENS_AT_ONCE = 2_000_000
CHARACTERS_AT_ONCE = 10_000_000
BYTES_PER_BUCKET = 8_000_000
FREQUENT = 1 / 8  # occurrences per byte of a bucket from which the n-grams after a context are spread
SAMPLE_BYTES, SAMPLE_SHARE = 5_000_000, 0.01  # text that frequent contexts are looked for in, at least
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n end"))  # no word holds white space
START, UNKNOWN = np.uint64(0), np.uint64((1 << 64) - 1)  # numbers that no counted word has
_HALF = np.uint64(32)
_PER_HEAD = 16  # stored n-grams per entry of a file's index
# Levels of the rows below: n-grams of 2 words or more by their length, and these.
_WORD_TIMES, _WORD_KINDS = 0, 1  # a context of n words has level -n
_ROW = "level int, bucket bigint, words binary, places binary, times binary, totals array<bigint>"


def hashes(text: str | None) -> np.ndarray:
    """Hash of each word (A-Z lower-cased, split at ASCII white space), then of the text's end."""
    words = (text or "").encode().lower().split()
    out = np.empty(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out[-1] = END
    return out


def _columns(texts: list[np.ndarray], words: np.ndarray, start: int, order: int) -> list[np.ndarray]:
    """The n-gram that ends at each word of the joined texts, one array per place."""
    lengths = [len(t) for t in texts]
    place = np.arange(len(words)) - np.repeat(np.cumsum([0, *lengths[:-1]]), lengths)
    out = [words]
    for back in range(1, order):
        before = np.full_like(words, start)
        before[back:] = np.where(place[back:] >= back, words[:-back], start)
        out.insert(0, before)
    return out


def _then(key: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    """The hash of an n-gram with one word more."""
    key = key * np.uint64(0x9E3779B97F4A7C15) + (word + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    key = (key ^ key >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ key >> _HALF


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per n-gram."""
    key = np.uint64(0)
    for word in columns:
        key = _then(key, word)
    return key


def _runs(key: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))


def _ranks(columns: list[np.ndarray], size: int) -> np.ndarray:
    """One number per row that sorts as the columns do; their values are below ``size``."""
    rank, top = columns[0], size
    for column in columns[1:]:
        if top * size >= 1 << 63:
            distinct, rank = np.unique(rank, return_inverse=True)
            top = len(distinct)
        rank, top = rank * size + column, top * size
    return rank


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their values (one row per key)."""
    order = np.argsort(keys)
    at = _runs(keys[order])
    return keys[order[at]], np.add.reduceat(values[order], at, axis=0) if len(at) else values


@dataclass(frozen=True)
class Layout:
    """Where counts are stored."""

    folder: str
    bits: int  # buckets are numbered by this many leading bits
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # keys of frequent contexts, ascending

    def bucket(self, key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(64 - self.bits)).astype(np.int64)

    def place(self, columns: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Of each n-gram: its key, its context's key, how widely it is spread (0 to 2), its bucket and its context's."""
        last, context = _key(columns[-2:-1]), _key(columns[:-1])
        key = _then(context, columns[-1])
        spread = np.isin(last, self.frequent).astype(np.int8)
        spread += (spread > 0) & np.isin(context, self.frequent)
        after = self.bucket(np.where(spread == 0, last, context))
        return key, context, spread, np.where(spread == 2, self.bucket(key), after), after

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word by its hash: its bucket and its place there."""
        out = np.full(len(words), UNKNOWN)
        for b, at in _by_bucket(self.bucket(words)):
            if stored := _mapped(self.folder, f"words-{b}"):
                found, places = _find(stored, words[at])
                out[at[found]] = (places + (b << 32) + 1).astype(np.uint64)
        return out


@dataclass(frozen=True)
class Model:
    """Where the counts lie, and the totals that every probability needs."""

    layout: Layout
    order: int
    tokens: int
    words: int
    pairs: int
    discounts: dict[int, tuple[float, float, float]]  # by length of n-gram
    rest: float  # probability left to words never seen after another


def _discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and above, from how many entries occur 1 to 4 times."""
    n = [max(int(x), 1) for x in counts_of_counts]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 1) for k in range(3))


def _frequent_contexts(documents: DataFrame, layout: Layout, size: int, order: int) -> np.ndarray:
    """Contexts of very many n-grams, estimated from a sample; a miss costs balance, not correctness."""
    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_BYTES / max(size, 1)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                held = [hashes(t) for t in batch.text]
                words, ids = np.unique(np.concatenate(held), return_inverse=True)
                columns = _columns(held, layout.numbers(words)[ids], START, order)
                for n in range(1, order):
                    keys, times = np.unique(_key(columns[-1 - n:-1]), return_counts=True)
                    yield pd.DataFrame({"context": keys.astype(np.int64), "times": times})

    counts = documents.select("text").sample(share, 0).mapInPandas(count, "context bigint, times bigint")
    found = counts.groupBy("context").agg(F.sum("times").alias("times")).where(F.col("times") > share * FREQUENT * BYTES_PER_BUCKET)
    return np.sort(np.array([r.context for r in found.select("context").collect()], np.int64).astype(np.uint64))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: first the lowest byte of each, then the next."""
    parts = np.ascontiguousarray(values.reshape(-1).astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return values.size.to_bytes(8, "little") + pa.compress(parts, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    parts = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(parts.reshape(8, n).T).view(np.uint64)[:, 0]


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with its rows in their order."""
    order = np.argsort(buckets, kind="stable")
    cuts = _runs(buckets[order])
    for a, z in zip(cuts, [*cuts[1:], len(order)]):
        yield int(buckets[order[a]]), order[a:z]


def _gram_rows(columns: list[np.ndarray], times: np.ndarray, buckets: np.ndarray) -> list[tuple]:
    """N-grams to send, each word once per bucket."""
    rows = []
    for b, at in _by_bucket(buckets):
        words, places = np.unique(np.concatenate([c[at] for c in columns]), return_inverse=True)
        rows.append((len(columns), b, _packed(_steps(words)), _packed(places), _packed(times[at]), None))
    return rows


def _value_rows(level: int, keys: np.ndarray, values: np.ndarray, buckets: np.ndarray) -> list[tuple]:
    return [(level, b, _packed(_steps(keys[at])), b"", _packed(values[at]), None) for b, at in _by_bucket(buckets)]


def _read_grams(rows: pd.DataFrame, level: int) -> tuple[list[np.ndarray], np.ndarray]:
    columns, times = [np.zeros((level, 0), np.uint64)], [np.zeros(0, np.int64)]
    for r in rows[rows.level == level].itertuples():
        columns.append(np.cumsum(_unpacked(r.words))[_unpacked(r.places).astype(np.int64)].reshape(level, -1))
        times.append(_unpacked(r.times).astype(np.int64))
    return list(np.concatenate(columns, axis=1)), np.concatenate(times)


def _read_values(rows: pd.DataFrame, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the values sent for each key."""
    rows = rows[rows.level == level]
    keys = [np.zeros(0, np.uint64), *(np.cumsum(_unpacked(k)) for k in rows.words)]
    values = [np.zeros(0, np.int64), *(_unpacked(v).astype(np.int64) for v in rows.times)]
    return _sums(np.concatenate(keys), np.concatenate(values).reshape(-1, width))


def _totals(level: int, times: np.ndarray) -> tuple:
    """A row with the sum of counts, how many there are, and how many are 1 to 4."""
    return level, -1, b"", b"", b"", [int(times.sum()), len(times), *(int((times == k).sum()) for k in range(1, 5))]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["level", "bucket", "words", "places", "times", "totals"])


def _in_parts(count: Callable[[list[np.ndarray]], list[tuple]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows that ``count`` makes of the hashed texts, some million words at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for text in batch.text:
                held.append(hashes(text))
                n += len(held[-1])
                if n >= TOKENS_AT_ONCE:
                    yield _frame(count(held))
                    held, n = [], 0
        if held:
            yield _frame(count(held))

    return run


def _number_words(documents: DataFrame, layout: Layout) -> list[int]:
    """Count and store the words; returns how many there are, and how many differ."""

    def count(held: list[np.ndarray]) -> list[tuple]:
        words, times = np.unique(np.concatenate(held), return_counts=True)
        return _value_rows(_WORD_TIMES, words, times, layout.bucket(words))

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, times = _read_values(rows, _WORD_TIMES, 1)
        _save(layout.folder, f"words-{int(key[0])}", words, times, np.uint64)
        return _frame([_totals(_WORD_TIMES, times)])

    merged = documents.select("text").mapInPandas(_in_parts(count), _ROW).groupBy("bucket").applyInPandas(merge, _ROW)
    return [n or 0 for n in merged.agg(*[F.sum(F.col("totals")[i]) for i in range(2)]).first()]


def _ngrams(layout: Layout, order: int) -> Callable[[list[np.ndarray]], list[tuple]]:
    """Counts the n-grams of hashed texts."""

    def count(held: list[np.ndarray]) -> list[tuple]:
        words, ids = np.unique(np.concatenate(held), return_inverse=True)
        places = _columns(held, ids, len(words), order)
        ranks = _ranks([places[-2], *places[:-2], places[-1]], len(words) + 1)
        by_rank = np.argsort(ranks)
        at = _runs(ranks[by_rank])
        numbers = np.append(layout.numbers(words), START)
        columns = [numbers[p[by_rank[at]]] for p in places]
        return _gram_rows(columns, np.diff(at, append=len(ranks)), layout.place(columns)[3])

    return count


def _merger(layout: Layout, longest: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Adds up and stores a bucket's n-grams of ``longest`` words, and the shorter ones inside them that end here."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        b, out = int(key[0]), []
        columns, times = _read_grams(rows, longest)
        keys = _key(columns)
        order = np.argsort(keys)
        at = _runs(keys[order])
        columns, times = [c[order[at]] for c in columns], np.add.reduceat(times[order], at) if len(at) else times
        for n in range(longest, 1, -1):
            if not len(times):
                break
            keys, contexts, spread, _, after = layout.place(columns)
            out.append(_totals(n, times))
            follow = np.stack([times, times == 1, times == 2, times > 2], 1).astype(np.int64)
            for s in range(3):
                here = np.flatnonzero(spread == s)
                _save(layout.folder, f"grams{n}_{s}-{b}", keys[here], times[here, None])
                found, sums = _sums(contexts[here], follow[here])
                if s < 2:
                    _save(layout.folder, f"after{n - 1}_{s}-{b}", found, sums)
                else:
                    out += _value_rows(1 - n, found, sums, layout.bucket(found))
            # A shorter n-gram counts the different words before it.
            endings = _key(columns[1:])
            order = np.argsort(endings)
            at = _runs(endings[order])
            times, first = np.diff(at, append=len(order)), order[at]
            columns = [c[first] for c in columns[1:]]
            if n == 2:
                out += _value_rows(_WORD_KINDS, columns[0], times, layout.bucket(_key(columns)))
            else:
                sent = spread[first] > 0
                parts = [c[sent] for c in columns]
                out += _gram_rows(parts, times[sent], layout.place(parts)[3])
                columns, times = [c[~sent] for c in columns], times[~sent]
        return _frame(out)

    return run


def _finisher(layout: Layout, order: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Adds up what several buckets know of a word or a frequent context."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        b = int(key[0])
        words, kinds = _read_values(rows, _WORD_KINDS, 1)
        _save(layout.folder, f"kinds-{b}", words, kinds, np.uint64)
        for n in range(1, order):
            _save(layout.folder, f"after{n}_2-{b}", *_read_values(rows, -n, 4))
        return _frame([_totals(_WORD_KINDS, kinds)])

    return run


def train(spark: SparkSession, documents: DataFrame, order: int = ORDER) -> Model:
    """Count all whole texts of ``documents`` (column ``text``) in n-grams of up to ``order`` words, 2 at least.

    Map tasks send each distinct n-gram once per few million words.  Files are
    renamed into place when complete, and a repeated task writes the same
    content, so lost executors do no harm.
    """
    if order < 2:
        raise ValueError("a model needs n-grams of two words or more")
    path = new_path(spark, "language_model")
    scheme, colon, rest = path.partition(":")
    if colon and scheme != "file":
        raise ValueError("the language model needs a shared folder that executors reach by path")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(2, int(np.ceil(np.log2(max(size, 1) / BYTES_PER_BUCKET + 1))))
    layout = Layout("/" + (rest if colon else path).lstrip("/"), bits)
    tokens, words = _number_words(documents, layout)
    layout = replace(layout, frequent=_frequent_contexts(documents, layout, size, order))

    parts, merged = documents.select("text").mapInPandas(_in_parts(_ngrams(layout, order)), _ROW), []
    for n in range(order, 1, -1):
        parts = stage(parts.groupBy("bucket").applyInPandas(_merger(layout, n), _ROW), spark, "language_model_counts")
        merged.append(parts)
        parts = parts.where((F.col("level") == n - 1) & (F.col("bucket") >= 0))
    stored = merged[0]
    for more in merged[1:]:
        stored = stored.unionByName(more)
    shared = stored.where((F.col("level") <= _WORD_KINDS) & (F.col("bucket") >= 0))
    finished = shared.groupBy("bucket").applyInPandas(_finisher(layout, order), _ROW)
    sums = [F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(6)]
    totals = {r[0]: r[1:] for r in stored.where("bucket < 0").unionByName(finished).groupBy("level").agg(*sums).collect()}
    pairs, kinds = totals.get(2, (0, 0))[1], totals.get(_WORD_KINDS, (0,) * 6)
    discounts = {n: _discounts(totals.get(n, (0,) * 6)[2:]) for n in range(1, order + 1)}
    d = discounts[1]
    left = (d[0] * kinds[2] + d[1] * kinds[3] + d[2] * (kinds[1] - kinds[2] - kinds[3])) / pairs if pairs else 1.0
    return Model(layout, order, tokens, words, pairs, discounts, left)


def _save(folder: str, name: str, keys: np.ndarray, values: np.ndarray, kind=np.uint32) -> None:
    """Store rows of whole numbers by key; each different row of numbers is written once."""
    if not len(keys):
        return
    heads = 1 << (max(len(keys) // _PER_HEAD, 1).bit_length() - 1) if kind is np.uint32 else 1
    if kind is np.uint32:
        keys = keys & np.uint64((heads << 32) - 1)
    order = np.argsort(keys)
    keys = keys[order]
    index = np.searchsorted(keys >> _HALF, np.arange(heads + 1, dtype=np.uint64)) if heads > 1 else np.array([0, len(keys)])
    _, first, which = np.unique(_ranks(list(values.T), int(values.max()) + 1), return_index=True, return_inverse=True)
    which = which[order].astype(np.min_scalar_type(len(first)))
    header = [len(keys), np.dtype(kind).itemsize, len(index), *values[first].shape]
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}-{os.getpid()}-{os.urandom(4).hex()}"
    with open(part, "wb") as f:
        for x in (np.array(header, np.int64), values[first].astype(np.int64), keys.astype(kind), index.astype(np.uint32), which):
            f.write(np.ascontiguousarray(x))
    os.replace(part, f"{folder}/{name}")


@lru_cache(8192)
def _mapped(folder: str, name: str) -> tuple[np.ndarray, ...] | None:
    """A stored file's different rows, keys, index, and each key's row."""
    path = f"{folder}/{name}"
    if not os.path.exists(path):
        return None
    data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    n, width, heads, rows, columns = map(int, data[:40].view(np.int64))
    cuts = np.cumsum([40, 8 * rows * columns, width * n, 4 * heads])
    values, keys, index, which = (data[a:z] for a, z in zip(cuts, [*cuts[1:], len(data)]))
    return values.view(np.int64).reshape(rows, columns), keys.view(f"u{width}"), index.view(np.uint32), which.view(np.min_scalar_type(rows))


def _find(stored: tuple[np.ndarray, ...], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted keys are stored, and at which place."""
    _, keys, index, _ = stored
    asked = wanted.astype(keys.dtype)
    if len(index) == 2:
        at = np.searchsorted(keys, asked)
    else:
        head = (wanted >> _HALF & np.uint64(len(index) - 2)).astype(np.int64)
        at, end = index[head].astype(np.int64), index[head + 1].astype(np.int64)
        for _ in range(int((end - at).max(initial=0)).bit_length()):
            middle = (at + end) >> 1
            below = (at < end) & (keys[np.minimum(middle, len(keys) - 1)] < asked)
            at, end = np.where(below, middle + 1, at), np.where(below, end, middle)
        at = np.where(at < index[head + 1], at, len(keys))
    found = np.flatnonzero((at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == asked))
    return found, at[found]


def _look_up(layout: Layout, name: str, keys: np.ndarray, buckets: np.ndarray, width: int = 1) -> np.ndarray:
    """Values stored for ``keys``, 0 where there are none."""
    out = np.zeros((len(keys), width), np.int64)
    for b, at in _by_bucket(buckets):
        if stored := _mapped(layout.folder, f"{name}-{b}"):
            found, places = _find(stored, keys[at])
            out[at[found]] = stored[0][stored[3][places]]
    return out


def score_texts(model: Model, texts: list[str | None]) -> pd.DataFrame:
    """Per text: tokens, known tokens, log10 probability with single counts and with the model."""
    layout, held = model.layout, [hashes(t) for t in texts]
    words = np.concatenate(held)
    distinct, where = np.unique(words, return_inverse=True)
    numbers = layout.numbers(distinct)
    times = _look_up(layout, "words", distinct, layout.bucket(distinct))[:, 0]
    kinds = _look_up(layout, "kinds", numbers, layout.bucket(_key([numbers])))[:, 0]
    discount = np.array([0.0, *model.discounts[1]])
    p = (np.maximum(kinds - discount[np.minimum(kinds, 3)], 0) / max(model.pairs, 1) + model.rest / (model.words + 1))[where]
    columns = _columns(held, numbers[where], START, model.order)
    for n in range(2, model.order + 1):
        keys, contexts, spread, home, after = layout.place(columns[-n:])
        discount = np.array([0.0, *model.discounts[n]])
        for s in range(3):
            here = np.flatnonzero(spread == s)
            follow = _look_up(layout, f"after{n - 1}_{s}", contexts[here], after[here], 4)
            known = follow[:, 0] > 0
            here, follow = here[known], follow[known]
            seen = _look_up(layout, f"grams{n}_{s}", keys[here], home[here])[:, 0]
            p[here] = (np.maximum(seen - discount[np.minimum(seen, 3)], 0) + follow[:, 1:] @ discount[1:] * p[here]) / follow[:, 0]
    single = np.log10((times + 1) / (model.tokens + model.words + 1))[where]
    at = np.cumsum([0, *map(len, held[:-1])])
    return pd.DataFrame({
        "n_tokens": [len(h) for h in held], "n_known": np.add.reduceat((times > 0)[where].astype(np.int64), at),
        "base_score": np.add.reduceat(single, at), "score": np.add.reduceat(np.log10(p), at),
    })


def scores(text: Column, model: Model) -> Column:
    """:func:`score_texts` as a struct column; null counts as an empty text.

    Perplexity is ``10 ** (-score / n_tokens)``.
    """

    @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        parts, held, n = [], [], 0
        for t in texts:  # bounds memory where many long texts come together
            held.append(t)
            n += len(t or "")
            if n > CHARACTERS_AT_ONCE:
                parts.append(score_texts(model, held))
                held, n = [], 0
        return pd.concat([*parts, *([score_texts(model, held)] if held else [])], ignore_index=True)

    return run(text)


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by id, that the model does not learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_report(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Train on all but the held-out documents and score every one."""
    model = train(spark, documents.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scores(F.col("text"), model).alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "s.base_score", "s.score"
    )
