"""Audits on made-up landed rows, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from tickwise.operators import audit as A
from tickwise.operators.limits import limit_up_follow_through
from tickwise.schemas import QUOTE_ROWS

UTC = dt.timezone.utc


def made_up_slices(seed: int = 7, n: int = 120):
    """Slices of a busy code and a quiet one, landed over a few days with
    ties in landing time and in end date (all values made up for the test)."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        code = "009001.SH" if i % 5 else "010001.SZ"
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(0, 200))
        end = start + dt.timedelta(days=rnd.randrange(0, 60))
        landed = dt.datetime(2024, 9, 1, tzinfo=UTC) + dt.timedelta(hours=rnd.choice([0, 1, 5, 30, 31, 70]))
        path = f"landing/run_{i}/{code}_{start:%Y%m%d}_{end:%Y%m%d}.csv"
        out.append((path, code, end, landed))
    return out


def test_late_slices_match_brute_force(spark):
    slices = made_up_slices()
    rows = [
        (code, end, 1.0, 0.0, 1.0, 1.0, 1.0, "交易", 1.1, 0.0, path, 1, landed)
        for path, code, end, landed in slices
    ]
    df = spark.createDataFrame(rows, QUOTE_ROWS)
    got = {r.source_path for r in A.late_slices(df).collect()}
    expected = {
        p
        for (p, c, e, t), (_, c2, e2, t2) in itertools.product(slices, slices)
        if c == c2 and e2 > e and t2 < t
    }
    assert got == expected
    assert expected


def test_suspension_spells_follow_rows(spark):
    d = dt.date
    trading, halted = "交易", "停牌"
    rows = [
        ("A", d(2024, 1, 2), trading),
        ("A", d(2024, 1, 3), halted),
        ("A", d(2024, 1, 5), "停牌一天"),
        ("A", d(2024, 1, 8), trading),
        ("A", d(2024, 1, 9), halted),
        ("A", d(2024, 1, 10), None),
        ("B", d(2024, 1, 2), halted),
    ]
    df = spark.createDataFrame(rows, "code string, trade_date date, trade_status string")
    got = sorted(tuple(r) for r in A.suspension_spells(df).collect())
    assert got == [
        ("A", d(2024, 1, 3), d(2024, 1, 5), 2, halted),
        ("A", d(2024, 1, 9), d(2024, 1, 9), 1, halted),
        ("B", d(2024, 1, 2), d(2024, 1, 2), 1, halted),
    ]


def test_coverage_gaps_between_stored_days(spark):
    d = dt.date
    rows = [
        ("M", d(2024, 1, 2), "交易"),
        ("M", d(2024, 1, 3), "交易"),
        ("M", d(2024, 1, 4), "交易"),
        ("M", d(2024, 1, 5), "交易"),
        ("X", d(2024, 1, 2), None),
        ("X", d(2024, 1, 5), "停牌"),
        ("Y", d(2024, 1, 3), "交易"),
    ]
    df = spark.createDataFrame(rows, "code string, trade_date date, trade_status string")
    got = sorted(tuple(r) for r in A.coverage_gaps(df).collect())
    assert got == [("X", d(2024, 1, 3)), ("X", d(2024, 1, 4))]


def test_superseded_slices_supply_nothing(spark):
    """Made-up slices: one replaced whole, one in part, one with rejected rows only."""
    def path(run, code, end):
        return f"landing/run_{run}/{code}_20240101_{end}.csv"

    def row(slice_path, code, day):
        landed = dt.datetime(2024, 2, 1, tzinfo=UTC)
        return (code, day, 1.0, 0.0, 1.0, 1.0, 1.0, "交易", 1.1, 0.0, slice_path, 1, landed)

    one, two, three = (dt.date(2024, 1, x) for x in (2, 3, 4))
    code = "010001.SZ"
    replaced, partly, latest, rejected = (path(i, code, end) for i, end in enumerate(("20240103", "20240104", "20240105", "20240106")))
    rows = [row(replaced, code, one), row(replaced, code, one), row(partly, code, one), row(partly, code, two)]
    rows += [row(latest, code, one), row(latest, code, three), row(rejected, code, None)]
    files = spark.createDataFrame([(replaced, 70), ("landing/run_9/never_loaded.csv", 5)], "path string, size_bytes long")
    got = A.superseded_slices(spark.createDataFrame(rows, QUOTE_ROWS), files).collect()
    assert {tuple(r) for r in got} == {(replaced, 2, 70), (rejected, 1, None)}


def test_follow_through_counts_next_rows_that_traded(spark):
    """Made-up rows: a run of two, then a fall; a limit-up before a halt; one at the end."""
    def rows(code, *days):
        return [(code, dt.date(2024, 1, i), status, flag, close) for i, (status, flag, close) in enumerate(days, 1)]

    data = rows("a", ("交易", 1, 10.0), ("交易", 1, 11.0), ("交易", 0, 5.5))
    data += rows("b", ("交易", 1, 10.0), ("停牌", 0, 10.0), ("交易", 1, 11.0))
    data += rows("c", ("交易", 1, None), ("交易", 0, 9.0))
    prepared = spark.createDataFrame(data, "code string, trade_date date, trade_status string, limit_flag int, close double")
    got = {r.height: (r.followed, r.continued, round(r.mean_return, 6)) for r in limit_up_follow_through(prepared).collect()}
    assert got == {1: (2, 1, 0.1), 2: (1, 0, -0.5)}
