"""Small documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, key string, start int"


def make_documents() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    boiler, passage = line(9), line(60)
    texts: list[str | None] = [None, "", " ", "one", "two words", "a" * 3000, "\n\n", "İ ſtraße ＡＢ ١٢   x"]
    for i in range(60):
        body = [line(rng.randint(3, 40)) for _ in range(rng.randint(1, 6))]
        if i % 2:
            body.insert(rng.randint(0, len(body)), boiler)
        if i % 7 == 0:
            body.append(passage)
        texts.append("\n".join(body))
    texts += texts[10:14]                                       # exact copies
    texts += [t.replace(".", " changed.", 1) for t in texts[20:26]]  # near copies
    texts.append(" ".join(texts[9:60]))                         # a long text
    return [(i, t, rng.choice(["en", None]), f"site{i % 12}" if i % 11 else None, None, "n", "k", i)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Has extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
