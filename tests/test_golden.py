"""A hand-made case that pins the window, special-treatment, rounding, NULL
and streak rules.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.operators import breadth as B
from tickwise.operators import consolidate as C
from tickwise.operators import limits as L
from tickwise.operators import membership as M
from tickwise.operators import prepare as P
from tickwise.schemas import CONSTITUENTS, QUOTE_ROWS, SECTOR_LABELS

D = dt.date
SUSPENDED = "停牌"
TRADING = P.TRADING
LOADED = dt.datetime(2020, 10, 28, tzinfo=dt.timezone.utc)

# code, day, amt, chg, high, close, limit_up_price, limit_flag, status
QUOTES = [
    ("A", D(2020, 10, 19), 100000000.0, 1.00, 11.00, 11.00, 11.00, 1.0, TRADING),
    ("A", D(2020, 10, 20), 100500000.0, 1.10, 12.10, 12.10, 12.10, 1.0, TRADING),
    ("A", D(2020, 10, 21), 200000000.0, 1.21, 13.31, 13.31, 13.31, 1.0, TRADING),
    ("A", D(2020, 10, 22), 300000000.0, -0.31, 14.64, 13.00, 14.64, 0.0, TRADING),
    ("A", D(2020, 10, 23), 100000000.0, 1.30, 14.30, 14.30, 14.30, 1.0, TRADING),
    ("A", D(2020, 10, 26), 100000000.0, 1.43, 15.73, 15.73, 15.73, 1.0, TRADING),
    ("A", D(2020, 10, 27), 100000000.0, 1.57, 17.30, 17.30, 17.30, 1.0, TRADING),
    ("B", D(2020, 10, 20), 400000.0, 0.50, 5.50, 5.50, 5.50, 1.0, TRADING),
    ("B", D(2020, 10, 21), None, 0.00, 5.50, 5.50, 6.05, 0.0, SUSPENDED),
    ("B", D(2020, 10, 22), 400000.0, 0.55, 6.05, 6.05, 6.05, 1.0, TRADING),
    ("C", D(2020, 10, 20), 90000000.0, 0.15, 3.15, 3.15, 3.15, 1.0, TRADING),
    ("D", D(2020, 10, 20), 50000000.0, 0.00, 8.00, 8.00, 8.80, 0.0, TRADING),
    ("D", D(2020, 10, 21), None, 0.80, 8.80, 8.80, 8.80, 1.0, TRADING),
    ("D", D(2020, 10, 22), 70000000.0, None, 8.90, 8.80, 9.68, 0.0, TRADING),
    ("E", D(2020, 10, 20), 90000000.0, 0.40, 4.40, 4.40, 4.40, 1.0, TRADING),
    ("F", D(2020, 10, 20), 90000000.0, 0.60, 6.60, 6.60, 6.60, 1.0, TRADING),
    ("G", D(2020, 10, 20), 10000000.0, 0.20, 2.20, 2.20, 2.20, 1.0, TRADING),
    ("G", D(2020, 10, 22), 10000000.0, 0.22, 2.42, 2.42, 2.42, 1.0, TRADING),
]

# code, sector id, short name
MEMBERS = [
    ("A", "energy", "Alpha"),
    ("B", "energy", "Beta"),
    ("C", "finance", "*ST Gamma"),
    ("D", "finance", "Delta"),
    ("E", "finance", None),
    ("G", "finance", "Gusto"),
    ("A", "index_sh", "Alpha"),
    ("A", "index_sz", "Alpha"),
    ("D", "index_sh", "Delta"),
]

LABELS = [
    ("energy", "energy", "industry"),
    ("finance", "finance", "industry"),
    ("index_sh", "index one", "index"),
    ("index_sz", "index two", "index"),
]

START, END = D(2020, 10, 19), D(2020, 10, 26)


@pytest.fixture(scope="module")
def frames(spark):
    rows = [
        (code, day, amt, chg, high, close - 0.5 if close else None, close, status, lim, flag,
         f"landing/run_1/{code}_20201019_20201027.csv", 1, LOADED)
        for code, day, amt, chg, high, close, lim, flag, status in QUOTES
    ]
    quote_rows = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12]) for r in rows],
        QUOTE_ROWS,
    )
    constituents = spark.createDataFrame([(c, s, n, D(2020, 10, 1)) for c, s, n in MEMBERS], CONSTITUENTS)
    labels = spark.createDataFrame(LABELS, SECTOR_LABELS)
    consolidated = C.consolidate(quote_rows)
    allowed = M.allowed_codes(constituents, labels)
    prepared = P.prepared_rows(consolidated, allowed, START, END)
    industry = M.industry_pairs(constituents, labels)
    index = M.index_codes(constituents, labels)
    return prepared, industry, index


def keyed(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_prepared_rows(frames):
    prepared, _, _ = frames
    assert prepared.count() == 13
    assert {r.code for r in prepared.select("code").distinct().collect()} == {"A", "B", "D", "G"}
    amounts = {(r.code, r.trade_date): r.amount for r in prepared.collect()}
    assert amounts[("A", D(2020, 10, 20))] == 1.01
    assert amounts[("B", D(2020, 10, 20))] == 0.0


def test_direction(frames):
    assert P.price_direction(frames[0]).count() == 11


def test_market_and_index_breadth(frames):
    prepared, _, index = frames
    assert keyed(B.market_breadth(prepared), "trade_date", "up", "down", "flat", "amount") == [
        (D(2020, 10, 20), 3, 0, 1, 1.61),
        (D(2020, 10, 21), 2, 0, 0, 2.0),
        (D(2020, 10, 22), 2, 1, 0, 3.8),
        (D(2020, 10, 23), 1, 0, 0, 1.0),
        (D(2020, 10, 26), 1, 0, 0, 1.0),
    ]
    assert keyed(B.index_breadth(prepared, index), "trade_date", "up", "down", "flat", "amount") == [
        (D(2020, 10, 20), 1, 0, 1, 1.51),
        (D(2020, 10, 21), 2, 0, 0, 2.0),
        (D(2020, 10, 22), 0, 1, 0, 3.7),
        (D(2020, 10, 23), 1, 0, 0, 1.0),
        (D(2020, 10, 26), 1, 0, 0, 1.0),
    ]


def test_industry_totals(frames):
    prepared, industry, _ = frames
    assert keyed(B.sector_totals(prepared, industry), "sector", "up", "down", "flat", "amount") == [
        ("energy", 6, 1, 0, 8.01),
        ("finance", 3, 0, 1, 1.4),
    ]


def test_limit_ups_broken_single_and_streaks(frames):
    prepared, industry, _ = frames
    rows = L.limit_up_rows(prepared, industry)
    assert rows.count() == 9
    assert keyed(rows.groupBy("sector").count(), "sector", "count") == [("energy", 6), ("finance", 3)]
    assert keyed(L.broken_limits(prepared), "code", "trade_date") == [("A", D(2020, 10, 22))]
    assert keyed(L.single_limit_ups(prepared, industry), "code", "trade_date") == [("D", D(2020, 10, 21))]
    runs = L.limit_runs(prepared)
    assert keyed(L.streak_rows(runs), "code", "trade_date", "streak_start", "streak_length") == [
        ("A", D(2020, 10, 20), D(2020, 10, 20), 2),
        ("A", D(2020, 10, 21), D(2020, 10, 20), 2),
        ("A", D(2020, 10, 23), D(2020, 10, 23), 2),
        ("A", D(2020, 10, 26), D(2020, 10, 23), 2),
        ("G", D(2020, 10, 20), D(2020, 10, 20), 2),
        ("G", D(2020, 10, 22), D(2020, 10, 20), 2),
    ]
    assert keyed(L.limit_up_streaks(runs), "code", "streak_start", "streak_end", "broken_at") == [
        ("A", D(2020, 10, 20), D(2020, 10, 21), D(2020, 10, 22)),
        ("A", D(2020, 10, 23), D(2020, 10, 26), None),
        ("G", D(2020, 10, 20), D(2020, 10, 22), None),
    ]
    counts = L.limit_counts_per_industry(runs, industry)
    assert keyed(counts, "sector", "limit_up_days", "single_days", "streak_days") == [
        ("energy", 6, 0, 4),
        ("finance", 3, 1, 2),
    ]
