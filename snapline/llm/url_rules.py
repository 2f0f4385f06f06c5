"""Allow and block URLs by host and path rules, looked up without a join.

The rule keys are held in a cascade of Bloom filters.  Level 0 holds the
listed keys, level 1 those other keys of the corpus that level 0 lets through
by mistake, level 2 the listed keys that level 1 lets through, and so on until
nothing is let through.  Over the corpus the cascade was built for, membership
is therefore exact.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.bits import build_bits, has_bits
from snapline.llm.text import bind
from snapline.sources.outputs import stage

BITS_PER_KEY = 12
MOST_LISTED = 1_000_000  # rule keys held as filters in the query; beyond it they are joined


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or lacks ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_candidates(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that would fit, most specific first.

    These are the host and each parent domain, joined with the path's start of
    each length that rules use.  The longest rule wins; of equally long ones,
    the one with the longer host.
    """
    def suffixes(labels: Column) -> Column:
        return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))

    def starts(path: Column) -> Column:
        return F.filter(F.array(*[F.when(F.length(path) >= n, F.left(path, F.lit(n))) for n in lengths]), lambda p: p.isNotNull())

    def pairs(paths: Column) -> Column:
        return F.flatten(F.transform(bind(F.split(host, r"\."), suffixes), lambda h: F.transform(paths, lambda p: F.struct(
            (-F.length(h) - F.length(p)).alias("length"), (-F.length(h)).alias("host"), F.concat(h, p).alias("rule")))))

    fits = F.transform(F.array_sort(bind(bind(path, starts), pairs)), lambda x: x["rule"])
    return F.when(host != "", fits).otherwise(F.array().cast("array<string>"))


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe``.

    Both are one-column tables (``key``).  Each level's filter is sized by the
    keys it holds; of the universe only the keys let through by mistake are
    ever shuffled.
    """

    def __init__(self, spark: SparkSession, listed: DataFrame, universe: DataFrame, name: str):
        self.levels: list[list[int]] = []
        inside = listed.select("key").distinct()
        outside, filtered = universe.select("key"), False
        while (n := inside.count()) > 0:
            level = len(self.levels)
            bits = build_bits(inside, "key", 64 * max(4, -(-n * BITS_PER_KEY // 64)), level)
            self.levels.append(bits)
            passed = outside.where(has_bits(bits, F.col("key"), level))
            if not filtered:  # the first level is the only one to see the whole universe
                passed = passed.distinct().join(inside, "key", "left_anti")
                filtered = True
            inside, outside = stage(passed, spark, f"{name}_{level}"), inside

    def holds(self, key: Column) -> Column:
        """Whether ``key``, which must come from the universe, is listed."""
        out = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            hit = has_bits(self.levels[level], key, level)
            listed_here = F.lit(level % 2 == 0)
            out = F.when(hit, out).otherwise(~listed_here)
        return out


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow", most_listed: int = MOST_LISTED) -> DataFrame:
    """Each page's host, path, deciding rule and verdict.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  A rule fits its host and all subdomains if the path starts
    with the rule's.  Pages without a fitting rule get ``default``.  A rule
    listed twice with both verdicts allows.
    """
    keyed = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = sorted(r["n"] for r in keyed.select("n").distinct().where("n is not null").collect())
    host, path = url_parts(F.coalesce(F.col(url), F.lit("")))
    parts = pages.select(key, host.alias("host"), path.alias("path"))
    candidates = rule_candidates(F.col("host"), F.col("path"), lengths)
    allowed = keyed.where("verdict = 'allow'").select("key").distinct()
    listed = keyed.select("key").where("key is not null").distinct()
    if listed.count() > most_listed:
        return _judge_by_join(parts, keyed, candidates, key, default)
    universe = parts.select(F.explode(candidates).alias("key"))
    known = Cascade(spark, listed, universe, "url_rules")
    allows = Cascade(spark, allowed, listed, "url_allow_rules")
    rule = F.get(F.filter(candidates, known.holds), F.lit(0))
    return parts.withColumn("rule", rule).select(
        key, "host", "path", "rule",
        F.when(F.col("rule").isNull(), default).when(allows.holds(F.col("rule")), "allow").otherwise("block").alias("verdict"),
    )


def _judge_by_join(parts: DataFrame, keyed: DataFrame, candidates: Column, key: str, default: str) -> DataFrame:
    """The same result by an ordinary join, for rule lists too long to travel with the query."""
    rules = keyed.groupBy("key").agg(F.min("verdict").alias("verdict"))
    fits = (
        parts.select("host", "path").distinct().select("host", "path", F.posexplode(candidates).alias("nth", "key"))
        .join(rules, "key").groupBy("host", "path").agg(F.min(F.struct("nth", "key", "verdict")).alias("best"))
    )
    return parts.join(fits, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
