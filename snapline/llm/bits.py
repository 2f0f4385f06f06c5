"""Bit sets built by an aggregation and tested inside column expressions.

The set travels as one array literal, so a test needs no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4


def bit_positions(key: Column, n_bits: int, salt: int = 0) -> list[Column]:
    """``HASHES`` bit positions of ``key`` by double hashing, all below ``n_bits``."""
    h = F.xxhash64(key, F.lit(salt))
    low, high = h.bitwiseAND(0x7FFFFFFF), F.shiftrightunsigned(h, 32).bitwiseOR(1)
    return [F.pmod(low + high * i, F.lit(n_bits)) for i in range(HASHES)]


def build_bits(keys: DataFrame, column: str, n_bits: int, salt: int = 0) -> list[int]:
    """The 64-bit words of a Bloom filter over ``column``.

    Rows are combined map-side, so the shuffle and the result hold at most
    ``n_bits / 64`` words whatever the number of rows.
    """
    n_words = n_bits // 64
    words = (
        keys.select(F.explode(F.array(*bit_positions(F.col(column), n_bits, salt))).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit").bitwiseAND(63).cast("int"))).alias("bits"))
    )
    out = [0] * n_words
    for r in words.collect():
        out[r["word"]] = r["bits"]
    return out


def words_literal(words: list[int]) -> Column:
    """``words`` as a constant array; the optimizer folds the cast once per query."""
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def has_bits(words: list[int], key: Column, salt: int = 0) -> Column:
    """Whether every bit of ``key`` is set: always true for keys in the set."""
    table = words_literal(words)
    tests = [
        F.call_function("shiftrightunsigned", F.get(table, F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int"))
        .bitwiseAND(1) == 1
        for p in bit_positions(key, 64 * len(words), salt)
    ]
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out
