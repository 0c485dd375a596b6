"""Limit-ups over long spans: reports for every past window, and codes that move together."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.consolidate import dealt_by_code
from tickwise.operators.limits import is_limit_up
from tickwise.session import cut_lineage

COUNTS = ["limit_up_days", "single_days", "streak_days"]

# Codes in one part; two parts are compared at a time.
CODES_PER_PART = 2000

PAIR_SCHEMA = "code_a string, code_b string, days_a long, days_b long, shared_days long, same_industry boolean"


def _span(count: str, first: Column, last: Column, amount: int = 1) -> Column:
    """``amount`` added to ``count`` for the window ends from ``first`` to ``last``; nothing if a bound is NULL or they cross."""
    whole = F.struct(F.lit(count).alias("count"), first.alias("first"), last.alias("last"), F.lit(amount).alias("amount"))
    return F.when(first <= last, whole)


def limit_up_report_history(rows: DataFrame, industry: DataFrame, days: DataFrame, window: int = 30, n_rows: int = 0) -> DataFrame:
    """Limit-up, single and streak days per industry for the window of ``window`` days up to each of ``days``.

    ``rows`` are the consolidated rows of allowed codes, ``days`` has the
    window ends as trade_date, ``n_rows`` is about how many rows there are and
    spreads them over tasks.  No window is evaluated by itself: a limit-up
    day counts for a span of window ends, which its neighbours bound.  It is
    single while the previous limit-up has left the window and the next has
    not entered it, and in a streak while a limit-up row right before or after
    it is inside too.  The spans' first and last days are summed over time.
    """
    by_code = Window.partitionBy("code").orderBy("trade_date")
    day = F.col("trade_date")
    limit_day = F.when(F.col("is_limit"), day)
    marked = dealt_by_code(rows.select("code", "trade_date", is_limit_up().alias("is_limit")), n_rows).select(
        "code",
        "trade_date",
        "is_limit",
        F.lag(limit_day).over(by_code).alias("row_before"),
        F.lead(limit_day).over(by_code).alias("row_after"),
    )
    ups = marked.filter("is_limit").withColumns({"before": F.lag(day).over(by_code), "after": F.lead(day).over(by_code)})

    def leaves(x: Column | str) -> Column:
        """The last window end whose window still holds day ``x``."""
        return F.date_add(x, window - 1)

    # least and greatest pass over a missing neighbour
    single = _span("single_days", F.greatest(day, F.date_add("before", window)), F.least(leaves(day), F.date_sub("after", 1)))
    spans = F.array(
        _span("limit_up_days", day, leaves(day)),
        single,
        _span("streak_days", day, leaves("row_before")),
        _span("streak_days", F.col("row_after"), leaves(day)),
        _span("streak_days", F.col("row_after"), leaves("row_before"), -1),  # counted by both
    )
    changes = ups.select("code", F.explode(F.array_compact(spans)).alias("x")).join(industry.select("code", "sector"), "code")
    edges = F.array(
        F.struct(F.col("x.first").alias("day"), F.col("x.amount").alias("amount")),
        F.struct(F.date_add("x.last", 1).alias("day"), (-F.col("x.amount")).alias("amount")),
    )
    steps = changes.select("sector", F.col("x.count").alias("count"), F.explode(edges).alias("edge")).groupBy("sector", "edge.day").agg(
        *(F.sum(F.when(F.col("count") == x, F.col("edge.amount")).otherwise(0)).alias(x) for x in COUNTS)
    )
    by_sector = Window.partitionBy("sector").orderBy("day")
    so_far = by_sector.rowsBetween(Window.unboundedPreceding, 0)
    levels = steps.select("sector", "day", F.lead("day").over(by_sector).alias("next_day"), *(F.sum(x).over(so_far).alias(x) for x in COUNTS))
    held = levels.filter("limit_up_days > 0").withColumn("window_end", F.explode(F.sequence("day", F.date_sub("next_day", 1))))
    ends = days.select(F.col("trade_date").alias("window_end")).distinct()
    return held.join(ends, "window_end", "left_semi").select("window_end", "sector", *COUNTS)


def _part_comparer(least: int):
    """Finds the pairs between two parts of codes, or inside one, with at least ``least`` days in common.

    Each part becomes a table of codes by days with ones on limit-up days; the
    product of two such tables counts the shared days of all their pairs.
    """

    def marks(lists: pa.ChunkedArray) -> np.ndarray:
        lists = lists.combine_chunks()
        values = lists.flatten().dictionary_encode()
        table = np.zeros((len(lists), len(values.dictionary)), "float32")
        table[np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), values.indices.to_numpy()] = 1
        return table

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("code")
        codes, own = rows["code"].combine_chunks(), rows["own"].to_numpy()
        part_a, part_b = rows["part_a"][0].as_py(), rows["part_b"][0].as_py()
        left, right = np.flatnonzero(own == part_a), np.flatnonzero(own == part_b)
        days, sectors = marks(rows["days"]), marks(rows["sectors"])
        shared = days[left] @ days[right].T
        i, j = np.nonzero(shared >= least)
        if part_a == part_b:
            i, j = i[i < j], j[i < j]
        same = (sectors[left] @ sectors[right].T)[i, j] > 0
        # rows are in the order of their codes
        first, second = np.minimum(left[i], right[j]), np.maximum(left[i], right[j])
        n_days = days.sum(axis=1).astype("int64")
        return pa.table(
            {
                "code_a": codes.take(pa.array(first)),
                "code_b": codes.take(pa.array(second)),
                "days_a": n_days[first],
                "days_b": n_days[second],
                "shared_days": shared[i, j].astype("int64"),
                "same_industry": same,
            }
        )

    return compare


def shared_limit_ups(prepared: DataFrame, industry: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of codes with at least ``least`` limit-up days in common.

    Codes are dealt into parts of bounded size, and every two parts meet in a
    group of their own, so the work spreads over tasks however many codes
    share a day.  The rows are read once: a code's limit-up days are gathered
    under the code, the days of all other rows without one.
    """
    limit_code = F.when(is_limit_up(), F.col("code")).alias("code")
    days = cut_lineage(prepared.groupBy(limit_code).agg(F.collect_set(F.unix_date("trade_date")).alias("days")))
    n_days = days.select(F.explode("days")).distinct().count()
    ups = days.filter(F.col("code").isNotNull() & (F.size("days") >= least))
    parts = max(1, math.ceil(ups.count() / CODES_PER_PART))
    sectors = industry.groupBy("code").agg(F.collect_set("sector").alias("sectors"))
    codes = ups.join(sectors, "code", "left").withColumn("sectors", F.coalesce("sectors", F.array().cast("array<string>")))
    dealt = codes.withColumns(
        {"own": F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int"), "other": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))}
    ).withColumns({"part_a": F.least("own", "other"), "part_b": F.greatest("own", "other")})
    pairs = dealt.drop("other").groupBy("part_a", "part_b").applyInArrow(_part_comparer(least), PAIR_SCHEMA)
    lift = F.col("shared_days") * n_days / (F.col("days_a") * F.col("days_b"))
    return pairs.select("code_a", "code_b", "days_a", "days_b", "shared_days", lift.alias("lift"), "same_industry")
