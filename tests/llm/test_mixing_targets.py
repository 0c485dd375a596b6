"""Samples that follow given token weights."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tickwise.llm import source_mixing


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(6)
    rows = [
        (i, "word " * draw.randint(1, 60), draw.choice(["web"] * 7 + ["books", "code", None]), draw.choice(["en", "en", "fr"]))
        for i in range(3000)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4).cache()


def shares(mixed, column, weight):
    total = mixed.agg(F.sum(weight)).first()[0]
    return {x[0]: x[1] / total for x in mixed.groupBy(column).agg(F.sum(weight)).collect() if x[1]}


def test_given_weights_are_met(spark, docs):
    source = spark.createDataFrame([("web", 3.0), ("books", 1.0), (None, 1.0), ("nowhere", 9.0)], "value string, weight double")
    lang = spark.createDataFrame([("en", 40), ("fr", 60)], "value string, weight int")
    mixed = source_mixing.mix_sources(docs, F.lit("prose"), budget=None, targets={"source": source, "lang": lang}).cache()
    expected = F.col("n_tokens") * F.col("probability")
    assert shares(mixed, "source", expected) == pytest.approx({"web": 0.6, "books": 0.2, None: 0.2}, abs=1e-3)
    assert shares(mixed, "lang", expected) == pytest.approx({"en": 0.4, "fr": 0.6}, abs=1e-3)
    assert mixed.agg(F.max("probability")).first()[0] == pytest.approx(1.0)
    drawn = F.when(F.col("sampled"), F.col("n_tokens")).otherwise(0)
    assert shares(mixed, "lang", drawn) == pytest.approx({"en": 0.4, "fr": 0.6}, abs=0.05)
    assert mixed.count() == 3000


def test_targets_name_a_known_dimension(docs):
    with pytest.raises(ValueError, match="colour"):
        source_mixing.mix_sources(docs, F.lit("prose"), targets={"colour": docs})
