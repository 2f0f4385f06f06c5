"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ["the", "river", "Élan", "stone", "über", "walks", "a", "12", "ñandú", "of", "light", "door", "seven", "grain", "it's"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.6) for _ in range(n))


def documents(spark, texts):
    """One document per text, ids from 0."""
    return spark.createDataFrame(
        [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA
    )


def odd_texts() -> list[str | None]:
    """Null, empty, white space, one word, repeats, emoji, control characters, a very long text."""
    rng = random.Random(5)
    return [None, "", " \t\n", "word", "word", "WORD", "😀 é\x00 \x1f x", "a" * 30_000, prose(rng, 20_000), "é" * 50, "1 " * 500]
