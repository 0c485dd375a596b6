"""Market breadth: rises, falls, unchanged and turnover per day and scope.

Breadth for every scope is one aggregate over trading rows: three
conditional counts and a sum of whole hundredths.  The aggregate is
partial-then-final, so each task combines its rows before the shuffle and
only (scope, day) partials cross the network.  Scopes other than the whole
market come from joining rows to (code, scope) pairs first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import normalise_code, utc_date
from tickwise.functions.dates import utc_midnight
from tickwise.operators.prepare import TRADING, trading_rows

# Label of the index-member scope ("the broad market").
INDEX_LABEL = "大盘"

BREADTH_COLUMNS = ["up", "down", "flat", "amount"]


def breadth_measures():
    """The four breadth aggregates over rows with ``chg`` and ``amount_cents``."""
    chg = F.col("chg")
    return [
        F.count_if(chg > 0).alias("up"),
        F.count_if(chg < 0).alias("down"),
        F.count_if(chg == 0).alias("flat"),
        (F.sum("amount_cents") / F.lit(100.0)).alias("amount"),
    ]


def breadth(rows: DataFrame, *keys: str) -> DataFrame:
    """Breadth of trading rows grouped by ``keys``.

    A row with NULL change is in no count but adds to turnover; a group
    with no trading rows yields no row.
    """
    return trading_rows(rows).groupBy(*keys).agg(*breadth_measures())


def market_breadth(prepared: DataFrame) -> DataFrame:
    """Per trading day: up, down, flat counts and turnover of the market."""
    return breadth(prepared, "trade_date")


def index_breadth(prepared: DataFrame, index_codes: DataFrame) -> DataFrame:
    """Daily breadth of index members; a code in both indexes counts once."""
    rows = prepared.join(index_codes, "code", "left_semi")
    return breadth(rows, "trade_date").withColumn("label", F.lit(INDEX_LABEL))


def sector_breadth(prepared: DataFrame, pairs: DataFrame, scope: str = "sector") -> DataFrame:
    """Daily breadth per sector of (code, sector) ``pairs``.

    A code in two sectors counts in both; pairs must be distinct so a code
    listed twice in one sector counts once there.
    """
    rows = trading_rows(prepared).join(
        pairs.select("code", F.col("sector").alias(scope)), "code"
    )
    return rows.groupBy(scope, "trade_date").agg(*breadth_measures())


def sector_totals(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """Window totals per sector, summed in exact hundredths."""
    rows = trading_rows(prepared).join(pairs.select("code", "sector"), "code")
    return rows.groupBy("sector").agg(*breadth_measures())


def single_sector_breadth(prepared: DataFrame, pairs: DataFrame, sector: str) -> DataFrame:
    """Daily breadth of one named sector; an unknown name gives no rows."""
    members = pairs.filter(F.col("sector") == sector).select("code").distinct()
    return breadth(prepared.join(members, "code", "left_semi"), "trade_date")


def trading_days(prepared: DataFrame) -> DataFrame:
    """Distinct days that have market breadth."""
    return trading_rows(prepared).select("trade_date").distinct()


def last_polls(snapshots: DataFrame) -> DataFrame:
    """Final poll of each (code, UTC day): latest snap_ts, then snap_id.

    Columns: code, day, snap_id, snap_ts, chg, volume, trade_status, polls.
    """
    poll = F.struct("snap_ts", "snap_id", "chg", "volume", "trade_status")
    best = snapshots.groupBy("code", utc_date("snap_ts").alias("day")).agg(
        F.max(poll).alias("p"), F.count("*").alias("polls")
    )
    return best.select(
        "code",
        "day",
        F.col("p.snap_id").alias("snap_id"),
        F.col("p.snap_ts").alias("snap_ts"),
        F.col("p.chg").alias("chg"),
        F.col("p.volume").alias("volume"),
        F.col("p.trade_status").alias("trade_status"),
        "polls",
    )


def snapshot_measures():
    chg = F.col("chg")
    return [
        F.count_if(chg > 0).alias("up"),
        F.count_if(chg < 0).alias("down"),
        F.count_if(chg == 0).alias("flat"),
        F.coalesce(F.sum(F.coalesce(F.col("volume"), F.lit(0.0))), F.lit(0.0)).alias("volume"),
    ]


def snapshot_breadth(snapshots: DataFrame, codes: DataFrame, day: dt.date) -> DataFrame:
    """Breadth and volume of one day from each code's final intraday poll.

    No window, special-treatment filter or scaling.  Always one row, with
    zeros when nothing matches.
    """
    start = utc_midnight(day)
    end = utc_midnight(day + dt.timedelta(days=1))
    polls = snapshots.filter((F.col("snap_ts") >= F.lit(start)) & (F.col("snap_ts") < F.lit(end)))
    polls = polls.withColumn("code", normalise_code("code")).join(codes, "code", "left_semi")
    final = last_polls(polls).filter(F.col("trade_status") == TRADING)
    return final.agg(*snapshot_measures()).select(
        F.lit(day).alias("snap_date"), "up", "down", "flat", "volume"
    )


def daily_snapshot_breadth(final_polls: DataFrame) -> DataFrame:
    """Breadth and volume per day from final polls of every code.

    Every day with a poll has a row; polls of non-trading codes count in
    nothing, so such a day shows zeros.
    """
    trading = F.col("trade_status") == TRADING
    chg = F.col("chg")
    return final_polls.groupBy(F.col("day").alias("snap_date")).agg(
        F.count_if(trading & (chg > 0)).alias("up"),
        F.count_if(trading & (chg < 0)).alias("down"),
        F.count_if(trading & (chg == 0)).alias("flat"),
        F.coalesce(
            F.sum(F.when(trading, F.coalesce(F.col("volume"), F.lit(0.0)))), F.lit(0.0)
        ).alias("volume"),
    )
