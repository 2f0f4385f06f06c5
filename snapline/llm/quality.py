"""Text quality from trusted good texts and unlabelled web text.

A linear model is fitted by non-negative positive-unlabelled learning: the
risk on good texts is measured on the trusted ones, and the risk on bad texts
is what remains of the unlabelled text's risk after taking off the share of
good texts in it.  That remainder cannot be negative in truth, so where the
sample makes it so the fit steps back instead of exploiting it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8_000  # most trusted texts, and most unlabelled texts, that a model is fitted on
N_FEATURES = 256 + 8


def features(text: str | None) -> np.ndarray:
    """Byte frequencies and word statistics of the whole text; all zero without any."""
    raw = (text or "").encode()
    out = np.zeros(N_FEATURES, np.float32)
    if not raw:
        return out
    out[:256] = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw))
    words = raw.lower().split()
    if words:
        n, counts = len(words), Counter(words)
        lines = raw.split(b"\n")
        out[256:] = (
            np.log1p(n) / 10, len(counts) / n, max(counts.values()) / n, sum(map(eq, words, words[1:])) / n,
            min(len(raw) / n, 50) / 10, len(set(lines)) / len(lines), min(n / len(lines), 200) / 100, np.sqrt(len(counts)) / 100,
        )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised :func:`features`."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability, 0 to 1, that the text is good."""
        z = float((features(text) - self.mean) / self.scale @ self.weights + self.bias)
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, batch: int = 512, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss by mini-batches.

    ``prior`` is the share of good texts among the unlabelled.  Without rows on
    either side the model scores every text 0.5.
    """
    n = N_FEATURES
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(n), 0.0)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    p, u = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (p, u))
    w, m, v = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    w[-1] = np.log(prior / (1 - prior))
    rng = np.random.default_rng(0)
    averaged, steps, t = np.zeros(n + 1), 0, 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(u)), max(1, len(u) // batch)):
            a, b = p[rng.integers(len(p), size=len(rows))], u[rows]
            sa, sb = (1 / (1 + np.exp(-x @ w)) for x in (a, b))
            # The loss of calling a text bad is softplus(z); its slope in z is the score.
            bad_risk = np.logaddexp(0, b @ w).mean() - prior * np.logaddexp(0, a @ w).mean()
            bad_slope = (sb @ b - prior * sa @ a) / len(rows)
            good_slope = -prior * (1 - sa) @ a / len(rows)
            slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
            slope[:-1] += decay * w[:-1]
            t += 1
            m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
            w -= 0.01 / (1 + epoch / 10) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
            if epoch >= epochs // 2:
                averaged, steps = averaged + w, steps + 1
    w = averaged / steps if steps else w
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def train(documents: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` trusted and as many unlabelled texts.

    Only documents and labels for which ``usable`` (over ``doc_id``) holds take
    part.  The share of good texts is estimated from all usable labels.  Rows
    are drawn by a hash of their id, so a repeated task draws the same ones,
    and the unlabelled texts are drawn whatever their label.
    """
    known = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", "quality")
    n, good = known.agg(F.count("*"), F.sum("quality")).first()
    prior = min(max((good or 0) / max(n, 1), 0.01), 0.99)

    def lowest(rows: DataFrame, salt: int) -> DataFrame:
        return rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(sample_rows)

    trusted = lowest(known.where("quality = 1"), 1).withColumn("good", F.lit(True))
    drawn = lowest(documents.where(usable), 2).withColumn("good", F.lit(False))

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype="object")

    # At most 2 * sample_rows ids: a fixed bound.
    sample = documents.select("doc_id", "text").join(F.broadcast(trusted.union(drawn)), "doc_id").select("good", run("text").alias("x")).toPandas()
    sides = [np.frombuffer(b"".join(sample.x[sample.good == g]), np.float32).reshape(-1, N_FEATURES) for g in (True, False)]
    return fit(*sides, prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's score of each whole text; null counts as empty."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return run(text)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, whose labels are kept for evaluation."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw the held-out labels."""
    model = train(documents, labels, ~held_out(F.col("doc_id")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
