"""Breadth revisions on made-up landings, and the laws that tie them to breadth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, spark_rows
from tickwise.operators.breadth import market_breadth
from tickwise.operators.consolidate import consolidate
from tickwise.operators.prepare import prepared_rows
from tickwise.operators.revisions import breadth_revisions
from tickwise.plans import catalog
from tickwise.plans.inputs import Inputs
from tickwise.schemas import QUOTE_ROWS

DAY = dt.date(2024, 3, 1)


def landed(code, slice_end, landed_on, chg, amt, status="交易"):
    path = f"landing/run_1/{code}_20240301_{slice_end}.csv"
    at = dt.datetime(2024, 3, landed_on, 23, 59, tzinfo=dt.timezone.utc)
    return (code, DAY, amt, chg, 1.0, 1.0, 1.0, status, 2.0, 0.0, path, 1, at)


def test_each_better_version_replaces_the_last(spark):
    rows = [
        landed("000001.SZ", "20240301", 1, 0.5, 2e8),
        landed("000001.SZ", "20240305", 5, 0.5, 3e8),  # restated turnover
        landed("000001.SZ", "20240302", 7, -0.5, 9e8),  # late, but an older slice
        landed("000001.SZ", "20240309", 9, 0.5, 3e8),  # nothing changes
        landed("000001.SZ", "20240310", 10, -0.1, 3e8),  # now a fall
        landed("000002.SZ", "20240301", 5, 0.0, None),
        landed("000002.SZ", "20240310", 11, None, None, "停牌"),  # did not trade after all
        landed("000003.SZ", "20240301", 5, 1.0, 1e8),  # not allowed
    ]
    quotes = spark.createDataFrame(rows + rows[:2], QUOTE_ROWS)
    allowed = spark.createDataFrame([("000001.SZ",), ("000002.SZ",)], "code string")
    found = sorted((x.as_of.day, x.up, x.down, x.flat, x.amount) for x in breadth_revisions(quotes, allowed).collect())
    assert found == [(1, 1, 0, 0, 2.0), (5, 1, 0, 1, 3.0), (10, 0, 1, 1, 3.0), (11, 0, 1, 0, 3.0)]


def test_the_latest_row_of_a_day_is_its_breadth(spark):
    base = data_dir("odd")
    inp = Inputs(spark, base)
    latest = catalog.breadth_revisions(spark, base).groupBy("trade_date").agg(F.max_by(F.struct("up", "down", "flat", "amount"), "as_of").alias("x"))
    latest = latest.select("trade_date", "x.*").filter("up + down + flat + amount > 0")
    breadth = market_breadth(prepared_rows(consolidate(inp.quote_rows), inp.allowed, dt.date(1900, 1, 1), dt.date(2999, 1, 1)))
    assert_same_rows(spark_rows(latest), spark_rows(breadth.filter("up + down + flat + amount > 0")))
