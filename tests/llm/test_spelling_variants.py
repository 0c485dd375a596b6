"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tickwise.llm.spelling_variants import acceptor, letter_runs, near_pairs, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(words, letters, least, ratio):
    n = {w: c for w, c in Counter(filter(None, words)).items() if len(w) >= letters and c >= least}
    beside = {w: [x for x in n if near(w, x)] for w in n}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    found = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, n[w], len(beside[w]), n.get(form[w])))
    return found


def test_the_acceptor_is_minimal():
    assert len(acceptor(["tap", "taps", "top", "tops"])) == 5
    assert len(acceptor([])) == 1


def test_composition_finds_each_near_pair_once():
    draw = random.Random(3)
    for _ in range(200):
        words = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(0, 7))) for _ in range(draw.randint(0, 50))})
        assert sorted(tuple(sorted(x)) for x in near_pairs(words)) == [(a, b) for a, b in combinations(words, 2) if near(a, b)]


@pytest.mark.parametrize("most", [5000, 3])
def test_forms_and_roots(spark, most):
    """Whether or not partitions are halved again, and with chains of forms, ties, nulls and a very long word."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abc") for _ in range(draw.randint(0, 6))) for _ in range(1500)]
    words += ["letter"] * 150 + ["lettter"] * 30 + ["lettteer"] * 6 + ["leettteer"] + [None, ""] * 3 + ["x" * 5000] * 4 + ["x" * 5001] * 20 + ["𝒳bcd", "𝒴bcd"] * 2
    table = spark.createDataFrame([(x, 1, "a") for x in words], "word string, n int, part string").repartition(4)
    found = [tuple(x) for x in spelling_variants(table, letters=2, least=1, ratio=5, most=most).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(words, 2, 1, 5)


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty).isEmpty()


def test_letter_runs(spark):
    rows = spark.createDataFrame([("L'Été 3x\tÀB-c",), (None,), ("漢 42",)], "text string")
    assert [x[0] for x in rows.select(letter_runs(F.col("text"))).collect()] == [["l", "Été", "x", "Àb", "c"], None, []]
