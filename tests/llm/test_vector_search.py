"""Top-k inner products against a plain search, with the odd vectors."""

from __future__ import annotations

import math
import random

import pytest

from tickwise.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, part int, score long, id string"


def plain(rows, asked, k, scale):
    held = {(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for query in {i for i, _ in held if asked(i)}:
        best = {}
        for mine in (v for i, v in held if i == query):
            for i, v in held:
                if i != query:
                    score = max(-(1 << 63), min((1 << 63) - 1, sum(a * b for a, b in zip(mine, v))))
                    best[i] = max(score, best.get(i, score))
        top = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        found |= {(query, rank + 1, i, score) for rank, (i, score) in enumerate(top)}
    return found


def search(spark, rows, k=4, scale=8.0):
    table = spark.createDataFrame([(*x, 1, 2, "x") for x in rows], SCHEMA).repartition(3)
    found = [tuple(x) for x in top_products(table, table.filter("vec_id % 5 = 0"), k, scale).collect()]
    assert len(found) == len(set(found))
    return set(found)


def vectors(n, size, spread, seed):
    """Clustered vectors whose lengths differ by powers of ``spread``."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    return [(i, [spread ** draw.randint(0, 6) * (x + draw.gauss(0, 0.1)) for x in centres[i % 5]]) for i in range(n)]


@pytest.mark.parametrize("spread", [1.0, 2.0, 9.0])
def test_finds_what_a_plain_search_finds(spark, spread):
    # whole numbers, so that float and double agree
    rows = [(i, [float(round(9 * x)) for x in v]) for i, v in vectors(1500, 6, spread, int(spread))]
    assert search(spark, rows) == plain(rows, lambda i: i % 5 == 0, 4, 8.0)


def test_nulls_ties_repeats_and_extremes(spark):
    same = [0.5, 0.25, -1.0]
    rows = [
        *((i, same) for i in range(40)), (5, same), (5, same), (45, [1.0, 1.0, 1.0]), (45, [-1.0, 2.0, 0.0]), (50, [0.0, 0.0, 0.0]),
        (55, []), (60, [3.0]), (61, [2.0, 1.0, 1.0, 7.0]), (65, None), (None, same), (70, [1.0, None, 1.0]), (75, [1.0, float("nan"), 1.0]),
        (80, [float("inf"), 0.0, 0.0]), (85, [2.0**60, 0.0, 1.0]), (90, [-(2.0**60), 1.0, 0.0]),
    ]
    assert search(spark, rows) == plain(rows, lambda i: i % 5 == 0, 4, 8.0)


def test_few_or_no_candidates(spark):
    assert search(spark, [(5, [1.0]), (6, [2.0])]) == {(5, 1, 6, 128)}
    assert search(spark, [(5, [1.0])]) == search(spark, [(6, [1.0])]) == search(spark, []) == set()
