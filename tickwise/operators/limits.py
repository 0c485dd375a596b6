"""Limit-up statistics: limit-up days, broken limits, singles and streaks.

A limit-up row has ``limit_flag = 1`` whatever its trade status.  Runs
follow rows, not the calendar: each code's prepared rows are ordered by day
and a run is a maximal sequence of consecutive limit-up rows; any stored
non-limit row (suspended days included) ends it, a calendar gap does not.

Runs are found with one window pass per code (gaps and islands): the running
count of non-limit rows is constant inside a run and steps at each breaker
row, so ``(code, run_key)`` identifies a run.  Every later window is
partitioned by ``code`` or ``(code, run_key)``, which the first exchange on
``code`` already satisfies, so the whole family costs a single shuffle.
After consolidation a code has at most one row per calendar day, which
bounds every window partition by the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.prepare import TRADING

LIMIT_UP = 1


def is_limit_up() -> F.Column:
    return F.coalesce(F.col("limit_flag") == LIMIT_UP, F.lit(False))


def is_broken_limit() -> F.Column:
    """Touched the upper limit but closed below it; NULLs never match."""
    lim = F.col("limit_up_price")
    return F.coalesce((F.col("high") == lim) & (F.col("close") < lim), F.lit(False))


def limit_up_days(prepared: DataFrame) -> DataFrame:
    """Prepared rows closed at the upper limit."""
    return prepared.filter(is_limit_up())


def broken_limits(prepared: DataFrame) -> DataFrame:
    """Rows whose high equals the limit while the close is below it."""
    return prepared.filter(is_broken_limit()).select(
        "code", "trade_date", "high", "close", "limit_up_price"
    )


def limit_up_rows(prepared: DataFrame, industry: DataFrame) -> DataFrame:
    """Limit-up days with name and industry; one row per industry of a code."""
    return limit_up_days(prepared).join(industry, "code").select(
        "code", "trade_date", "sec_name", "sector", "close", "limit_up_price"
    )


def limit_ups_per_code(prepared: DataFrame) -> DataFrame:
    """Number of limit-up days of each code that has any."""
    return limit_up_days(prepared).groupBy("code").agg(F.count("*").alias("limit_ups"))


def single_limit_ups(prepared: DataFrame, industry: DataFrame) -> DataFrame:
    """Codes with exactly one limit-up day, with that day and each industry."""
    singles = (
        limit_up_days(prepared)
        .groupBy("code")
        .agg(F.count("*").alias("n"), F.min("trade_date").alias("trade_date"))
        .filter(F.col("n") == 1)
    )
    return singles.join(industry, "code").select("code", "trade_date", "sector")


def limit_runs(prepared: DataFrame, *carried: str) -> DataFrame:
    """Every prepared row with its run bookkeeping.

    Columns: code, trade_date, is_limit, run_key, next_date (the code's next
    row day), code_limit_ups, and for limit-up rows streak_start,
    streak_length and height (position inside its run, 1 for the first), and
    the ``carried`` columns of ``prepared``.
    """
    by_code = Window.partitionBy("code").orderBy("trade_date")
    rows = prepared.select("code", "trade_date", is_limit_up().alias("is_limit"), *carried)
    rows = rows.withColumn(
        "run_key",
        F.sum(F.when(F.col("is_limit"), 0).otherwise(1)).over(
            by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn("next_date", F.lead("trade_date").over(by_code))
    rows = rows.withColumn(
        "code_limit_ups", F.count_if("is_limit").over(Window.partitionBy("code"))
    )
    run = Window.partitionBy("code", "run_key")
    run_ordered = run.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    limit_day = F.when(F.col("is_limit"), F.col("trade_date"))
    return rows.select(
        "code",
        "trade_date",
        "is_limit",
        "run_key",
        "next_date",
        "code_limit_ups",
        F.when(F.col("is_limit"), F.min(limit_day).over(run)).alias("streak_start"),
        F.when(F.col("is_limit"), F.count_if("is_limit").over(run).cast("int")).alias("streak_length"),
        F.when(F.col("is_limit"), F.count_if("is_limit").over(run_ordered).cast("int")).alias("height"),
        *carried,
    )


def streak_rows(runs: DataFrame) -> DataFrame:
    """Every day inside a run of two or more consecutive limit-up rows."""
    return runs.filter(F.col("is_limit") & (F.col("streak_length") >= 2)).select(
        "code", "trade_date", "streak_start", "streak_length"
    )


def limit_up_streaks(runs: DataFrame) -> DataFrame:
    """One row per streak of two or more days, with the day that broke it.

    ``broken_at`` is the day of the row right after the streak's last day,
    NULL when the streak reaches the code's last row in the window.
    """
    streaks = runs.filter(F.col("is_limit") & (F.col("streak_length") >= 2))
    return streaks.groupBy("code", "run_key").agg(
        F.min("trade_date").alias("streak_start"),
        F.max("trade_date").alias("streak_end"),
        F.count("*").cast("int").alias("streak_length"),
        F.max_by("next_date", "trade_date").alias("broken_at"),
    ).drop("run_key")


def streak_ladder(runs: DataFrame) -> DataFrame:
    """Per day, how many codes stand at each consecutive limit-up height."""
    return (
        runs.filter(F.col("is_limit"))
        .groupBy("trade_date", "height")
        .agg(F.count("*").alias("codes"))
    )


def limit_up_follow_through(prepared: DataFrame) -> DataFrame:
    """Per limit-up height, what the code's next row brought.

    ``followed`` limit-up rows have a next row that traded; ``continued`` of
    them were followed by another limit-up.  ``mean_return`` is the mean change
    from close to next close, over rows where both are known.
    """
    by_code = Window.partitionBy("code").orderBy("trade_date")
    following = F.lead(F.struct("trade_status", "limit_flag", "close")).over(by_code)
    runs = limit_runs(prepared.withColumn("following", following), "close", "following")
    change = F.when(F.col("close") > 0, F.col("following.close") / F.col("close") - 1)
    return (
        runs.filter(F.col("is_limit") & (F.col("following.trade_status") == TRADING))
        .groupBy("height")
        .agg(
            F.count("*").alias("followed"),
            F.count_if(F.col("following.limit_flag") == LIMIT_UP).alias("continued"),
            F.avg(change).alias("mean_return"),
        )
    )


def daily_limit_summary(prepared: DataFrame) -> DataFrame:
    """Per day: limit-ups, broken limits and the share of touches that held."""
    daily = prepared.groupBy("trade_date").agg(
        F.count_if(is_limit_up()).alias("limit_ups"),
        F.count_if(is_broken_limit()).alias("broken"),
    )
    touches = F.col("limit_ups") + F.col("broken")
    return daily.withColumn(
        "hold_ratio", F.when(touches > 0, F.col("limit_ups") / touches)
    )


def code_day_flags(runs: DataFrame) -> DataFrame:
    """Limit-up code-days flagged as single (only limit-up of its code) or in a streak."""
    return runs.filter(F.col("is_limit")).select(
        "code",
        "trade_date",
        (F.col("code_limit_ups") == 1).alias("is_single"),
        (F.col("streak_length") >= 2).alias("in_streak"),
    )


def limit_counts_per_industry(runs: DataFrame, industry: DataFrame) -> DataFrame:
    """Per industry: limit-up days, single limit-ups and streak days.

    One join and one aggregate give all three counts; industries with no
    limit-up day at all are absent, and a count a sector lacks is 0.
    """
    rows = code_day_flags(runs).join(industry.select("code", "sector"), "code")
    return rows.groupBy("sector").agg(
        F.count("*").alias("limit_up_days"),
        F.count_if("is_single").alias("single_days"),
        F.count_if("in_streak").alias("streak_days"),
    )
