"""Invariants: rounding is exact half-up, results ignore partitioning, and
breadth counts add up to the labelled rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, spark_rows
from tickwise.functions import turnover_cents
from tickwise.plans import catalog


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**13), min_size=1, max_size=200))
def test_turnover_rounds_half_up_exactly(spark, amounts):
    ties = [a - a % 500_000 + 500_000 for a in amounts]  # values sitting exactly on a half
    values = amounts + ties
    df = spark.createDataFrame([(float(a),) for a in values], "amt double")
    got = [r[0] for r in df.select(turnover_cents("amt")).collect()]
    expected = [int((Decimal(a) / Decimal(1_000_000)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for a in values]
    assert got == expected


def test_null_turnover_counts_as_zero(spark):
    df = spark.createDataFrame([(None,)], "amt double")
    assert df.select(turnover_cents("amt")).first()[0] == 0


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: spark_rows(getattr(catalog, n)(spark, base)) for n in ["market_breadth", "streak_rows", "late_slices"]}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: spark_rows(getattr(catalog, n)(spark, base)) for n in one}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in one:
        assert_same_rows(one[name], many[name])


def test_breadth_counts_add_up_to_labelled_rows(spark):
    base = data_dir("sf0.01")
    labelled = catalog.price_direction(spark, base).count()
    totals = catalog.market_breadth(spark, base).agg(F.sum(F.col("up") + F.col("down") + F.col("flat"))).first()[0]
    assert labelled == totals > 0


def test_single_and_streak_days_never_overlap(spark):
    base = data_dir("sf0.01")
    singles = catalog.single_limit_ups(spark, base).select("code", "trade_date")
    streaks = catalog.streak_rows(spark, base).select("code", "trade_date")
    assert singles.join(streaks, ["code", "trade_date"]).count() == 0
