"""Rows for the text operators, made up for the tests."""

import random

from pyspark.sql import types as T

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = (
    "river stone light paper winter garden music bridge harbor silver morning copper window forest letter "
    "market engine signal valley carpet lantern orchard thunder pepper ribbon saddle temple velvet walnut"
).split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words)).capitalize() + "."


def prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    return "\n".join(sentence(rng, rng.randint(6, 14)) for _ in range(sentences))


def documents(spark, texts, schema=DOCS):
    """Texts as rows of the documents table, numbered from 0."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], schema)


def odd_documents(spark):
    """Nulls in every column, an empty and a very long text, repeated rows and ids."""
    long_text = " ".join(prose(i) for i in range(400))
    rows = [
        (None, None, None, None, None),
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\n ", "en", None, 4),
        (4, prose(1), "en", "web", 900),
        (4, prose(1), "en", "web", 900),
        (4, prose(2), "de", "web", 900),
        (None, prose(3), "fr", "web", 900),
        (5, long_text, "en", "web", len(long_text)),
        (6, "x" * 200_000, "en", "web", 200_000),
        (7, "Grüße 日本 ▁ \U0001f600 é", "de", "web", 14),
    ]
    return spark.createDataFrame(rows, DOCS)


def empty(spark, schema=DOCS):
    return spark.createDataFrame([], T.StructType.fromDDL(schema))
