"""Data-quality rules for the wide history and the long export.

Findings are rows ``(feed_id, rule, severity, subject, n_rows, worst)``
instead of exceptions, so one run reports every problem of every feed.
Each suite is a single aggregation per feed (map-side combined), unpivoted
into findings; offending rows are available as separate quarantine views,
and :func:`raise_on_failure` gives the strict behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.config import ATOL, COMPONENTS, FINDING_WORST_TYPE, RTOL, VALUE_COLUMNS
from snapline.functions.numeric import tolerance_limit
from snapline.functions.parse import amount, iso_date
from snapline.functions.text import is_total

FINDINGS_SCHEMA = "feed_id bigint, rule string, severity string, subject string, n_rows bigint, worst decimal(38,2)"
WIDE_COLUMNS = ("as_of_date",) + VALUE_COLUMNS

SUM_TYPE = "decimal(30,2)"
DIFF_TYPE = "decimal(31,2)"


def _finding(rule: str, severity: str, subject: str | None, n: Column, worst: Column | None = None) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        F.lit(subject).cast("string").alias("subject"),
        n.cast("bigint").alias("n_rows"),
        (worst if worst is not None else F.lit(None)).cast(FINDING_WORST_TYPE).alias("worst"),
    )


# ---------------------------------------------------------------- wide rules


# The rules take the names of the component columns, so tables with other holdings can be checked too.


def component_sum(history: DataFrame, components=COMPONENTS) -> DataFrame:
    """Adds comp_sum (components, null as 0, exact) and diff = comp_sum - total."""
    s = sum((F.coalesce(F.col(c), F.lit(0)) for c in components), F.lit(0))
    return history.withColumn("comp_sum", s.cast(SUM_TYPE)).withColumn(
        "diff", (F.col("comp_sum") - F.col("total")).cast(DIFF_TYPE)
    )


def reconciliation_flags(history: DataFrame, atol=ATOL, rtol=RTOL, components=COMPONENTS) -> DataFrame:
    """Adds comp_sum, diff, limit = atol + rtol * |total| and off = |diff| > limit.

    A difference exactly on the limit passes; off and limit are null when
    the total is null.
    """
    df = component_sum(history, components).withColumn("limit", tolerance_limit("total", atol, rtol))
    return df.withColumn("off", F.abs(F.col("diff")) > F.col("limit"))


def wide_findings(history: DataFrame, undated: DataFrame | None = None, components=COMPONENTS) -> DataFrame:
    """The wide rule suite per feed.

    ``history`` is the typed wide history; ``undated`` the distinct landing
    rows without a date (for ``missing_date``).  Rules: missing_date (fail),
    non_numeric per value column (fail), negative_total (fail),
    negative_component per component (warn), reconciliation (warn) and
    profile (info).  Zero counts are omitted except for the profile.
    """
    flagged = reconciliation_flags(history, components=components)
    values = (*components, "total")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in values]
    aggs += [F.count_if(F.col("total") < 0).alias("neg_total"), F.min("total").alias("min_total")]
    for c in components:
        aggs += [F.count_if(F.col(c) < 0).alias(f"neg_{c}"), F.min(c).alias(f"min_{c}")]
    aggs += [
        F.count_if(F.col("off")).alias("n_off"),
        F.max(F.when(F.col("off"), F.abs(F.col("diff")))).alias("worst_off"),
    ]
    per_feed = flagged.groupBy("feed_id").agg(*aggs)
    if undated is not None:
        missing = undated.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_missing"))
        per_feed = per_feed.join(missing, "feed_id", "full_outer")
    else:
        per_feed = per_feed.withColumn("n_missing", F.lit(0))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    findings = [_finding("missing_date", "fail", None, z("n_missing"))]
    findings += [_finding("non_numeric", "fail", c, z(f"null_{c}")) for c in values]
    findings += [_finding("negative_total", "fail", None, z("neg_total"), F.col("min_total"))]
    findings += [_finding("negative_component", "warn", c, z(f"neg_{c}"), F.col(f"min_{c}")) for c in components]
    findings += [_finding("reconciliation", "warn", None, z("n_off"), F.col("worst_off"))]
    findings += [_finding("profile", "info", None, z("n"))]
    out = per_feed.select("feed_id", F.inline(F.array(*findings)))
    return out.filter((F.col("n_rows") > 0) | (F.col("rule") == "profile"))


def offending_rows_wide(history: DataFrame, atol=ATOL, rtol=RTOL, components=COMPONENTS) -> DataFrame:
    """Each wide row breaking a rule, with the rules it breaks in fixed order.

    severity is 'fail' when non_numeric or negative_total is among them.
    """
    df = reconciliation_flags(history, atol, rtol, components)
    rules = F.array(
        F.when(F.greatest(*[F.col(c).isNull() for c in (*components, "total")]), F.lit("non_numeric")),
        F.when(F.col("total") < 0, F.lit("negative_total")),
        F.when(F.coalesce(F.greatest(*[F.col(c) < 0 for c in components]), F.lit(False)), F.lit("negative_component")),
        F.when(F.col("off"), F.lit("reconciliation")),
    )
    df = df.withColumn("rules", F.filter(rules, lambda r: r.isNotNull())).filter(F.size("rules") > 0)
    fail = F.array_contains("rules", "non_numeric") | F.array_contains("rules", "negative_total")
    return df.select(
        "feed_id", "as_of_date", "rules", F.when(fail, F.lit("fail")).otherwise(F.lit("warn")).alias("severity")
    )


# ---------------------------------------------------------------- long rules


def typed_long(long: DataFrame) -> DataFrame:
    """Long-export rows with a parsed date (``date``), amount (``value``), the
    category (``cat``, null when null or blank) and the total test."""
    cat = F.when(F.trim("category") != "", F.col("category"))
    return long.select(
        "feed_id",
        "as_of_date",
        "category",
        "amount",
        iso_date("as_of_date").alias("date"),
        amount("amount").alias("value"),
        cat.alias("cat"),
        is_total("category").alias("is_total"),
    )


def long_category_stats(typed: DataFrame) -> DataFrame:
    """Per feed and category: row counts for each long rule and the least negative.

    This first level combines on the mappers, so a feed with a billion rows
    reaches the per-feed step as a handful of category rows.
    """
    return typed.groupBy("feed_id", "cat", "is_total").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("date").isNull()).alias("n_missing"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.col("value") < 0).alias("n_neg"),
        F.min(F.when(F.col("value") < 0, F.col("value"))).alias("min_neg"),
    )


def long_findings(long: DataFrame) -> DataFrame:
    """The long rule suite per feed: missing_date, non_numeric and negative_total
    (fail), negative_category per category (warn), profile_rows and
    profile_categories (info).  Negative categories come by count, descending."""
    stats = long_category_stats(typed_long(long))
    neg_cat = F.col("cat").isNotNull() & ~F.col("is_total")
    per_feed = stats.groupBy("feed_id").agg(
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_null").alias("n_null"),
        F.sum(F.when(F.col("is_total"), F.col("n_neg")).otherwise(0)).alias("n_neg_total"),
        F.min(F.when(F.col("is_total"), F.col("min_neg"))).alias("min_neg_total"),
        F.sum("n").alias("n"),
        F.count_distinct("cat").alias("n_categories"),
    )
    findings = F.array(
        _finding("missing_date", "fail", None, F.col("n_missing")),
        _finding("non_numeric", "fail", None, F.col("n_null")),
        _finding("negative_total", "fail", None, F.col("n_neg_total"), F.col("min_neg_total")),
        _finding("profile_rows", "info", None, F.col("n")),
        _finding("profile_categories", "info", None, F.col("n_categories")),
    )
    feed_rows = per_feed.select("feed_id", F.inline(findings))
    cats = stats.filter(neg_cat & (F.col("n_neg") > 0)).groupBy("feed_id", "cat").agg(
        F.sum("n_neg").alias("n_neg"), F.min("min_neg").alias("min_neg")
    )
    cat_rows = cats.select(
        "feed_id",
        F.lit("negative_category").alias("rule"),
        F.lit("warn").alias("severity"),
        F.col("cat").alias("subject"),
        F.col("n_neg").cast("bigint").alias("n_rows"),
        F.col("min_neg").cast(FINDING_WORST_TYPE).alias("worst"),
    )
    out = feed_rows.unionByName(cat_rows)
    return out.filter((F.col("n_rows") > 0) | F.col("rule").startswith("profile"))


def order_long_findings(findings: DataFrame) -> DataFrame:
    """Fixed rule order per feed; negative categories by count descending, then name."""
    rank = F.array_position(
        F.array(*[F.lit(r) for r in ("missing_date", "non_numeric", "negative_total", "negative_category",
                                     "profile_rows", "profile_categories")]),
        F.col("rule"),
    )
    return findings.orderBy("feed_id", rank, F.desc("n_rows"), "subject")


def negatives_by_category(long: DataFrame) -> DataFrame:
    """Per feed and non-total category with negative amounts: count and minimum."""
    stats = long_category_stats(typed_long(long))
    neg = stats.filter(F.col("cat").isNotNull() & ~F.col("is_total") & (F.col("n_neg") > 0))
    out = neg.groupBy("feed_id", F.col("cat").alias("category")).agg(
        F.sum("n_neg").cast("bigint").alias("n_rows"), F.min("min_neg").alias("min_amount")
    )
    return out.orderBy(F.desc("n_rows"), "category", "feed_id")


def offending_rows_long(long: DataFrame) -> DataFrame:
    """Each long-export row breaking a rule (repeats kept), raw texts plus rules."""
    t = typed_long(long)
    rules = F.array(
        F.when(F.col("date").isNull(), F.lit("missing_date")),
        F.when(F.col("value").isNull(), F.lit("non_numeric")),
        F.when(F.col("is_total") & (F.col("value") < 0), F.lit("negative_total")),
        F.when(~F.col("is_total") & F.col("cat").isNotNull() & (F.col("value") < 0), F.lit("negative_category")),
    )
    t = t.withColumn("rules", F.filter(rules, lambda r: r.isNotNull())).filter(F.size("rules") > 0)
    return t.select("feed_id", "as_of_date", "category", "amount", "rules")


# ---------------------------------------------------------------- strict mode

WIDE_FAIL_ORDER = [("missing_date", None)] + [("non_numeric", c) for c in VALUE_COLUMNS] + [("negative_total", None)]
RESPONSE_FAIL_ORDER = ("bad_header", "non_numeric", "negative_total")
LONG_FAIL_ORDER = [("missing_date", None), ("non_numeric", None), ("negative_total", None)]


def first_failure(wide: DataFrame, long: DataFrame) -> DataFrame:
    """Per feed, the first failing finding in the fixed rule order."""
    order = [("wide", r, s) for r, s in WIDE_FAIL_ORDER] + [("long", r, s) for r, s in LONG_FAIL_ORDER]
    ranks = {}
    for i, (suite, rule, subject) in enumerate(order):
        ranks[(suite, rule, subject)] = i

    def tag(df, suite):
        df = df.filter(F.col("severity") == "fail").withColumn("suite", F.lit(suite))
        expr = None
        for (s, r, sub), i in ranks.items():
            if s != suite:
                continue
            cond = (F.col("rule") == r) & (F.col("subject").isNull() if sub is None else (F.col("subject") == sub))
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return df.withColumn("_rank", expr)

    both = tag(wide, "wide").unionByName(tag(long, "long")).filter(F.col("_rank").isNotNull())
    best = both.groupBy("feed_id").agg(F.min(F.struct("_rank", "suite", "rule", "subject", "n_rows")).alias("_f"))
    return best.select("feed_id", "_f.suite", "_f.rule", "_f.subject", "_f.n_rows")


class ValidationError(Exception):
    """Raised by :func:`raise_on_failure` with the first failing finding."""


def raise_on_failure(findings: DataFrame, suite: str = "wide") -> None:
    """Raise :class:`ValidationError` for the first 'fail' finding, if any.

    Only the single first finding is brought to the driver.
    """
    if suite == "response":  # its subjects are known only from the headers
        rank = F.array_position(F.array(*[F.lit(r) for r in RESPONSE_FAIL_ORDER]), F.col("rule"))
    else:
        rank = None
        for i, (r, s) in enumerate(WIDE_FAIL_ORDER if suite == "wide" else LONG_FAIL_ORDER):
            cond = (F.col("rule") == r) & (F.col("subject").isNull() if s is None else (F.col("subject") == s))
            rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    first = findings.filter(F.col("severity") == "fail").orderBy(rank, "feed_id", "subject").head(1)
    if first:
        f = first[0]
        raise ValidationError(f"{suite} check {f['rule']} failed for feed {f['feed_id']}"
                              f"{' column ' + f['subject'] if f['subject'] else ''}: {f['n_rows']} rows")
