"""Prepared quotes: the analysis window and the special-treatment allow-list.

The window is half open, ``start < trade_date <= end``.  It is applied to
the consolidated rows before any limit-up logic, so limit-up runs are cut at
its edges.  Turnover is carried both as whole hundredths of 10^8 yuan
(``amount_cents``, summed exactly) and as the reported ``amount``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import turnover_cents
from tickwise.functions.dates import as_date

# Status of a row on which the instrument traded.
TRADING = "交易"

# Direction labels: rose, fell, unchanged.
UP = "上涨"
DOWN = "下跌"
FLAT = "平"

PREPARED_COLUMNS = [
    "code",
    "trade_date",
    "amt",
    "chg",
    "high",
    "low",
    "close",
    "trade_status",
    "limit_up_price",
    "limit_flag",
    "amount",
]


def resolve_window(start=None, end=None, today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Analysis window: ``end`` defaults to today, ``start`` to end - 30 days."""
    end_day = as_date(end) if end is not None else (today or dt.date.today())
    start_day = as_date(start) if start is not None else end_day - dt.timedelta(days=30)
    return start_day, end_day


def in_window(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with ``start < trade_date <= end``; pushed to the Parquet scan."""
    cond = (F.col("trade_date") > F.lit(start)) & (F.col("trade_date") <= F.lit(end))
    if "trade_month" in df.columns:
        cond = cond & F.col("trade_month").between(
            start.year * 100 + start.month, end.year * 100 + end.month
        )
    return df.filter(cond)


def prepared_rows(consolidated: DataFrame, allowed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Window rows of allowed codes, with ``amount_cents`` and ``amount``."""
    rows = in_window(consolidated, start, end).join(allowed, "code", "left_semi")
    cents = turnover_cents("amt")
    return rows.withColumn("amount_cents", cents).withColumn(
        "amount", F.col("amount_cents") / F.lit(100.0)
    )


def prepared_quotes(prepared: DataFrame) -> DataFrame:
    """The published projection of prepared rows."""
    return prepared.select(*PREPARED_COLUMNS)


def trading_rows(prepared: DataFrame) -> DataFrame:
    """Rows on which the instrument traded (status exactly '交易')."""
    return prepared.filter(F.col("trade_status") == TRADING)


def price_direction(prepared: DataFrame) -> DataFrame:
    """Each trading row with a known change, labelled up, down or flat."""
    rows = trading_rows(prepared).filter(F.col("chg").isNotNull())
    direction = (
        F.when(F.col("chg") > 0, F.lit(UP))
        .when(F.col("chg") < 0, F.lit(DOWN))
        .otherwise(F.lit(FLAT))
    )
    return rows.select("code", "trade_date", "chg", "amount", direction.alias("direction"))
