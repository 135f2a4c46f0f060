"""Small made-up corpora for the tests, odd rows included."""

import random

WORDS = "the of river stone green walks under seven lamps paper Ángel über 東京 and a it".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, **extra):
    """A documents frame with the given texts, numbered from 0."""
    rows = [(i, text, *extra.values()) for i, text in enumerate(texts)]
    schema = ", ".join(["doc_id bigint", "text string", *(f"{name} string" for name in extra)])
    return spark.createDataFrame(rows, schema)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


ODD_TEXTS = [None, "", " ", "\n\n", "a", "É", "x" * 50_000, "no\x00null\x1fbytes", "\U0001f600 emoji \U0001f600"]


def rng(seed=7):
    return random.Random(seed)
