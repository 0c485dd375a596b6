"""Made-up documents with the odd rows every operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, block string, keys string, shard int, probability double"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ba", "co", "di", "fé", "gu"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def texts() -> list[str | None]:
    """Prose with shared passages, copies, repeats, and empty and null texts."""
    passage, other = " ".join(words(1, 90)), " ".join(words(2, 25))
    plain = [" ".join(words(10 + i, 60)) for i in range(12)]
    return [
        *plain,
        *(f"{x} {passage} {y}" for x, y in zip(plain[:4], plain[4:])),
        f"{other}\n{other}\n{plain[0]}",
        plain[1].replace(" ", " \t "),
        plain[1],
        plain[1] + " more",
        "one two",
        "one two",
        "a " * 700,
        "x" * 5000,
        " ".join(words(77, 30_000)),
        "Él's  we're 'tis ''s  \n\n 12³ ... 漢字𝒳 !'s 'll",
        "",
        " \n\t ",
        None,
    ]


@pytest.fixture(scope="session")
def documents(spark):
    rows = [(i, x, ("en", "fr", None)[i % 3], ("hot", "hot", "b", None)[i % 4], "b", "k", 1, 0.5) for i, x in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def by_id(documents):
    return {x.doc_id: x.text for x in documents.collect()}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
