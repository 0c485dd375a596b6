"""Market indicators: how broad a move is, and how industries performed.

Highs, lows and means look back over each code's own earlier rows, so rows
before the reported window are read as history.  The highest of the last 250
closes is built from the highest of 2, 4, 8 and more: two spans side by side,
or overlapping, make a longer one.  A sliding frame would look at each row 250
times.  All steps use the same order of rows, so that a task sorts them once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.prepare import trading_rows

# Rows of a code that make up a year, and those of its short mean.
YEAR_ROWS = 250
MEAN_ROWS = 20


def _with_year_range(rows: DataFrame, span: int) -> DataFrame:
    """Adds ``highest`` and ``lowest`` of the ``span`` closes before each row, NULL where there are fewer."""
    order = Window.partitionBy("code", "priced").orderBy("trade_date")
    extremes = {"highest": F.greatest, "lowest": F.least}
    rows = rows.withColumns({name: F.col("cents") for name in extremes})
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        # greatest and least pass over rows that do not exist
        rows = rows.withColumns({name: of_two(F.col(name), F.lag(name, step).over(order)) for name, of_two in extremes.items()})
        covered += step
    complete = F.row_number().over(order) > span
    return rows.withColumns({name: F.when(complete, F.lag(name).over(order)) for name in extremes})


def breadth_indicators(
    history: DataFrame, allowed: DataFrame, start: dt.date, year_rows: int = YEAR_ROWS, mean_rows: int = MEAN_ROWS
) -> DataFrame:
    """Per trading day after ``start``: advance-decline line, yearly highs and lows, share above the mean.

    ``history`` holds consolidated rows up to the window's last day.  A row
    without a close counts for the advance-decline line alone.  Equal closes
    make neither a high nor a low.  ``above_mean`` is NULL on a day when no
    code has enough rows.
    """
    rows = trading_rows(history.join(allowed, "code", "left_semi")).select(
        "code", "trade_date", "chg", F.round(F.col("close") * 100).cast("long").alias("cents"), F.col("close").isNotNull().alias("priced")
    )
    recent = Window.partitionBy("code", "priced").orderBy("trade_date").rowsBetween(1 - mean_rows, 0)
    rows = _with_year_range(rows, year_rows).withColumns({"sum": F.sum("cents").over(recent), "closes": F.count("cents").over(recent)})
    complete = F.col("closes") == mean_rows
    daily = rows.filter(F.col("trade_date") > F.lit(start)).groupBy("trade_date").agg(
        (F.count_if(F.col("chg") > 0) - F.count_if(F.col("chg") < 0)).alias("net"),
        F.count_if(F.col("cents") > F.col("highest")).alias("new_highs"),
        F.count_if(F.col("cents") < F.col("lowest")).alias("new_lows"),
        F.avg(F.when(complete, (F.col("cents") * mean_rows > F.col("sum")).cast("int"))).alias("above_mean"),
    )
    # one row a day: bounded by the calendar
    so_far = Window.partitionBy(F.lit(0)).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("trade_date", F.sum("net").over(so_far).alias("advance_decline"), "new_highs", "new_lows", "above_mean")


def industry_index(prepared: DataFrame, industry: DataFrame) -> DataFrame:
    """Daily price index per industry: 100 before its first day, moved by the plain mean return of its codes.

    Rows without a change or a close, and those whose previous close is not
    above 0, take no part.  A code in two industries counts in both.
    """
    before = F.col("close") - F.col("chg")
    returns = trading_rows(prepared).filter(before > 0).select("code", "trade_date", (F.col("chg") / before).alias("return"))
    daily = (
        returns.join(industry.select("code", "sector"), "code")
        .groupBy("sector", "trade_date")
        .agg(F.count("*").alias("members"), F.avg("return").alias("mean_return"))
    )
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", 100 * F.product(1 + F.col("mean_return")).over(so_far))
