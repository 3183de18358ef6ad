"""Documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, chunk string, `set` string, kind string"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up texts: nulls, empty, very long, repeated and tied ones, and columns the operators use too."""
    draw = random.Random(5)
    words = ["the", "of", "And", "x=1", "ñandú", "ein", "größe", " ", "naïve", *(f"w{i}" for i in range(300))]
    long = " ".join(draw.choices(words, k=3000))
    passage = " ".join(draw.choices(words, k=70))
    texts = [None, "", " \t\n ", "one", "one two three", "ONE two  three", long, long, long.upper(), passage, f"before {passage} after", "123 !?"]
    texts += [" ".join(draw.choices(words, k=draw.randrange(5, 200))) for _ in range(20)]
    return [(i, text, draw.choice(["en", "de", None]), "s", "c", "t", "k") for i, text in enumerate(texts, start=10)]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
