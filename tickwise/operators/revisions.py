"""How market breadth changed as quotes were fetched again.

A landed version of a code and day counts from the day it lands until a better
one does.  So each version that takes over adds its own part to the day's
breadth and takes away its predecessor's.  Summed by landing day, and then
over time, these amounts give the breadth as it stood after every landing,
without consolidating the history anew for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import turnover_cents, utc_date
from tickwise.functions.slices import slice_end_key
from tickwise.operators.consolidate import accepted_rows, dealt_by_day
from tickwise.operators.prepare import TRADING
from tickwise.schemas import QUOTE_MEASURES

MEASURES = ["up", "down", "flat", "cents"]


def version_changes(rows: DataFrame) -> DataFrame:
    """(code, trade_date, as_of, new, old): the landing days that replaced a code and day's best version.

    Versions are ordered as consolidation orders them.  Each landing day's best
    is taken first, so the window over a code and day holds one row for each
    day it landed on, however often it was fetched.
    """
    version = F.struct(slice_end_key("source_path").alias("slice_end"), "source_path", *QUOTE_MEASURES)
    dealt = dealt_by_day(accepted_rows(rows), rows.count())  # serves the window too
    daily = dealt.groupBy("code", "trade_date", utc_date("loaded_at").alias("as_of")).agg(F.max(version).alias("landed"))
    so_far = Window.partitionBy("code", "trade_date").orderBy("as_of")
    old = F.max("landed").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    known = daily.withColumn("old", old).filter(F.col("old").isNull() | (F.col("landed") > F.col("old")))
    return known.select("code", "trade_date", "as_of", F.col("landed").alias("new"), "old")


def _parts(version: str) -> dict[str, Column]:
    """What a version adds to each measure; nothing where there is none or no trading."""
    chg = F.col(f"{version}.chg")
    counted = {"up": chg > 0, "down": chg < 0, "flat": chg == 0}
    parts = {name: F.when(rule, 1).otherwise(0) for name, rule in counted.items()} | {"cents": turnover_cents(f"{version}.amt")}
    return {name: F.when(F.col(f"{version}.trade_status") == TRADING, part).otherwise(0) for name, part in parts.items()}


def breadth_revisions(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """(trade_date, as_of, up, down, flat, amount) after each UTC day that changed any of the four.

    ``rows`` are landed quotes and ``allowed`` the codes to count, the same for
    all of history.  A landing that changes none of the values gives no row.
    """
    changes = version_changes(rows).join(allowed, "code", "left_semi")
    new, old = _parts("new"), _parts("old")
    steps = changes.groupBy("trade_date", "as_of").agg(*(F.sum(new[x] - old[x]).alias(x) for x in MEASURES))
    steps = steps.filter(" or ".join(f"{x} <> 0" for x in MEASURES))
    so_far = Window.partitionBy("trade_date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    up, down, flat, cents = (F.sum(x).over(so_far) for x in MEASURES)
    return steps.select("trade_date", "as_of", up.alias("up"), down.alias("down"), flat.alias("flat"), (cents / F.lit(100.0)).alias("amount"))
