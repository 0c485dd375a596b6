"""Report helpers on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.operators import prepare as P
from tickwise.operators import reports as R


def test_series_summary_marks_extremes(spark):
    # a tie for the maximum, a negative value, and a series of one point
    rows = [("net", 1, 4.0), ("net", 2, -2.5), ("net", 3, 4.0), ("net", 4, 0.5), ("once", 3, 7.25)]
    series = spark.createDataFrame(rows, "series string, step int, value double")
    got = {r.series: r for r in R.summarise_series(series, ["series"], "step").collect()}
    assert got["net"].mean == pytest.approx(1.5)
    assert (got["net"].max_value, got["net"].max_label) == (4.0, 1)
    assert (got["net"].min_value, got["net"].min_label) == (-2.5, 2)
    assert (got["once"].mean, got["once"].max_label, got["once"].min_label) == (7.25, 3, 3)


def test_ties_take_the_earliest_day(spark):
    d = dt.date
    series = spark.createDataFrame(
        [("market", d(2024, 1, 3), "up", 5.0), ("market", d(2024, 1, 2), "up", 5.0), ("market", d(2024, 1, 4), "up", 1.0)],
        "scope string, trade_date date, metric string, value double",
    )
    row = R.series_summary(series).collect()[0]
    assert row.max_day == d(2024, 1, 2) and row.min_day == d(2024, 1, 4)


def test_resolve_window_defaults_and_formats():
    today = dt.date(2020, 11, 17)
    assert P.resolve_window(today=today) == (dt.date(2020, 10, 18), today)
    assert P.resolve_window(end="2020-11-17") == (dt.date(2020, 10, 18), today)
    assert P.resolve_window("20201019", "20201117") == (dt.date(2020, 10, 19), today)
    with pytest.raises(ValueError):
        P.resolve_window("2020/10/19", "20201117")


def test_turnover_share_sums_to_one(spark):
    totals = spark.createDataFrame(
        [("a", 1, 0, 0, 1.5), ("b", 0, 1, 0, 0.5), ("c", 0, 0, 1, 0.0)],
        "sector string, up long, down long, flat long, amount double",
    )
    shares = {r.sector: r.share for r in R.turnover_share(totals).collect()}
    assert shares == {"a": 0.75, "b": 0.25, "c": 0.0}
    zero = spark.createDataFrame([("a", 0, 0, 1, 0.0)], totals.schema)
    assert R.turnover_share(zero).collect()[0].share is None


def test_industry_pivot_aligns_by_date(spark):
    d = dt.date
    breadth = spark.createDataFrame(
        [("a", d(2024, 1, 2), 1, 0, 0, 1.5), ("b", d(2024, 1, 2), 0, 1, 0, 2.0), ("a", d(2024, 1, 3), 1, 0, 0, 0.5)],
        "sector string, trade_date date, up long, down long, flat long, amount double",
    )
    wide = R.industry_pivot(breadth, ["a", "b", "c"])
    assert wide.columns == ["trade_date", "a", "b", "c"]
    got = sorted(tuple(r) for r in wide.collect())
    assert got == [(d(2024, 1, 2), 1.5, 2.0, 0.0), (d(2024, 1, 3), 0.5, 0.0, 0.0)]
