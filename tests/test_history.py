"""Look-back indicators and window histories on made-up rows, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

from tests.conftest import assert_same_rows, spark_rows
from tickwise.operators import limit_history
from tickwise.operators.indicators import breadth_indicators, industry_index
from tickwise.operators.prepare import TRADING

FIRST = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def test_highs_lows_and_mean_match_a_plain_loop(spark):
    draw = random.Random(4)
    rows = [
        (code, day(n), draw.choice([-1.0, 0.0, 1.0, None]), draw.choice([None, *(float(x) for x in range(10, 22))]), draw.choice([TRADING] * 5 + ["停牌"]))
        for code in "abcdef"
        for n in range(90)
        if draw.random() < 0.9
    ]
    quotes = spark.createDataFrame(rows, "code string, trade_date date, chg double, close double, trade_status string").repartition(5)
    allowed = spark.createDataFrame([(x,) for x in "abcde"], "code string")
    found = breadth_indicators(quotes, allowed, day(40), year_rows=7, mean_rows=4)

    traded = sorted((x for x in rows if x[4] == TRADING and x[0] != "f"), key=lambda x: x[1])
    expected, line = [], 0
    for today in sorted({x[1] for x in traded if x[1] > day(40)}):
        highs = lows = 0
        above = []
        for code in "abcde":
            closes = [x[3] for x in traded if x[0] == code and x[1] <= today and x[3] is not None]
            if not any(x[0] == code and x[1] == today and x[3] is not None for x in traded):
                continue
            if len(closes) > 7:
                highs += closes[-1] > max(closes[-8:-1])
                lows += closes[-1] < min(closes[-8:-1])
            if len(closes) >= 4:
                above.append(closes[-1] * 4 > sum(closes[-4:]))
        line += sum((x[2] > 0) - (x[2] < 0) for x in traded if x[1] == today and x[2] is not None)
        expected.append((today, line, highs, lows, sum(above) / len(above) if above else None))
    assert_same_rows(spark_rows(found), expected)


def test_indicators_sort_a_codes_rows_once(spark):
    quotes = spark.createDataFrame([("a", day(0), 1.0, 2.0, TRADING)], "code string, trade_date date, chg double, close double, trade_status string")
    plan = breadth_indicators(quotes, quotes.select("code"), day(-1))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[code\S* ASC NULLS FIRST, priced", plan)) == 1


def test_index_compounds_and_skips_rows_without_a_previous_close(spark):
    rows = [("a", 1, 1.0, 11.0), ("b", 1, 0.0, 5.0), ("a", 3, -11.0, 0.0), ("b", 3, None, 5.0), ("b", 4, 5.0, 5.0), ("c", 4, 1.0, 2.0)]
    quotes = spark.createDataFrame([(c, day(n), chg, close, TRADING) for c, n, chg, close in rows], "code string, trade_date date, chg double, close double, trade_status string")
    industry = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "code string, sector string")
    found = industry_index(quotes, industry)
    assert_same_rows(spark_rows(found), [("x", day(1), 2, 0.05, 105.0), ("x", day(3), 1, -1.0, 0.0), ("y", day(4), 1, 1.0, 200.0)])


def limit_rows(spark, rows):
    return spark.createDataFrame([(c, day(n), int(up)) for c, n, up in rows], "code string, trade_date date, limit_flag int")


def test_every_window_equals_a_report_of_its_own(spark):
    draw = random.Random(9)
    rows = [(code, n, draw.random() < 0.4) for code in "abcd" for n in range(60) if draw.random() < 0.6]
    industry = {"a": "xy", "b": "x", "c": "y"}
    pairs = spark.createDataFrame([(c, s) for c, sectors in industry.items() for s in sectors], "code string, sector string")
    quotes = limit_rows(spark, rows)
    found = limit_history.limit_up_report_history(quotes, pairs, quotes.select("trade_date"), window=6)

    expected = []
    for end in sorted({n for _, n, _ in rows}):
        for sector in "xy":
            counts = [0, 0, 0]
            for code in (c for c, sectors in industry.items() if sector in sectors):
                ups = [up for c, n, up in rows if c == code and end - 6 < n <= end]
                beside = [a or b for a, b in zip([False, *ups], [*ups[1:], False])]
                counts = [counts[0] + sum(ups), counts[1] + (sum(ups) == 1), counts[2] + sum(a and b for a, b in zip(ups, beside))]
            if counts[0]:
                expected.append((day(end), sector, *counts))
    assert_same_rows(spark_rows(found), expected)


def test_pairs_are_found_once_whatever_the_parts(spark, monkeypatch):
    monkeypatch.setattr(limit_history, "CODES_PER_PART", 3)
    draw = random.Random(2)
    ups = {f"{i:02}": {n for n in range(20) if n == 7 or draw.random() < 0.25} for i in range(25)}
    quotes = limit_rows(spark, [(c, n, n in days) for c, days in ups.items() for n in range(21)])
    industry = spark.createDataFrame([(c, x) for c in ups for x in {c[1], "z" if c < "05" else c}], "code string, sector string")
    found = limit_history.shared_limit_ups(quotes, industry, least=3)
    expected = [
        (a, b, len(ups[a]), len(ups[b]), n, n * 21 / (len(ups[a]) * len(ups[b])), a[1] == b[1] or b < "05")
        for a, b in combinations(sorted(ups), 2)
        if (n := len(ups[a] & ups[b])) >= 3
    ]
    assert_same_rows(spark_rows(found), expected)


def test_pairs_read_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = limit_rows(spark, [(c, n, n < 3) for c in "ab" for n in range(5)])
    found = limit_history.shared_limit_ups(rows.mapInArrow(counted, rows.schema), spark.createDataFrame([("a", "x")], "code string, sector string"))
    assert spark_rows(found) == [("a", "b", 3, 3, 3, 3 * 5 / 9, False)]
    assert read.value == 10
