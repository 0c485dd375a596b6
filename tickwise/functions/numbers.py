"""Numeric clean-up and turnover scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Turnover is reported in units of 10^8 yuan with two decimals, so one
# hundredth of a unit is 10^6 yuan.
YUAN_PER_HUNDREDTH = 1_000_000.0


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; Spark would otherwise count NaN as greater than 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def turnover_cents(amt: Column | str) -> Column:
    """Turnover in whole hundredths of 10^8 yuan, exact halves rounded up.

    A NULL turnover counts as 0.  Summing these longs and dividing last keeps
    totals exact and independent of partition order.
    """
    a = F.col(amt) if isinstance(amt, str) else amt
    return F.floor(F.coalesce(a, F.lit(0.0)) / F.lit(YUAN_PER_HUNDREDTH) + F.lit(0.5))
