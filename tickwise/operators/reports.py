"""Report tables: breadth of every scope in one result, long series, shares.

The breadth report gives market, index and per-industry breadth in one
aggregate: trading rows are joined once to (code, scope) pairs, where every
allowed code is in the ``market`` scope, index members also in ``index``, and
each code in the scope of each of its industries.  One join and one
partial-then-final aggregate replace a pass per scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.breadth import breadth_measures
from tickwise.operators.prepare import PREPARED_COLUMNS, trading_rows

MARKET_SCOPE = "market"
INDEX_SCOPE = "index"

SERIES_METRICS = ["up", "down", "flat", "amount"]


def scope_pairs(allowed: DataFrame, index_codes: DataFrame, industry: DataFrame) -> DataFrame:
    """Distinct (code, scope) pairs for the breadth report."""
    market = allowed.select("code", F.lit(MARKET_SCOPE).alias("scope"))
    index = index_codes.select("code", F.lit(INDEX_SCOPE).alias("scope"))
    sectors = industry.select("code", F.col("sector").alias("scope"))
    return market.unionByName(index).unionByName(sectors)


def breadth_report(prepared: DataFrame, scopes: DataFrame) -> DataFrame:
    """Daily breadth per scope: columns scope, trade_date, up, down, flat, amount."""
    rows = trading_rows(prepared).join(scopes, "code")
    return rows.groupBy("scope", "trade_date").agg(*breadth_measures())


def breadth_series(report: DataFrame) -> DataFrame:
    """Long series: one row per report row and metric, value as double."""
    wide = report.select(
        "scope", "trade_date", *[F.col(m).cast("double").alias(m) for m in SERIES_METRICS]
    )
    return wide.unpivot(["scope", "trade_date"], SERIES_METRICS, "metric", "value")


def summarise_series(series: DataFrame, keys: list[str], label: str, value: str = "value") -> DataFrame:
    """Mean, maximum and minimum of each series with the label of each extreme.

    Ties take the smallest label, so the result does not depend on row order.
    Output: keys, mean, max_value, max_label, min_value, min_label.
    """
    v, lab = F.col(value), F.col(label)
    return series.groupBy(*keys).agg(
        F.avg(v).alias("mean"),
        F.max(v).alias("max_value"),
        F.min_by(lab, F.struct(-v, lab)).alias("max_label"),
        F.min(v).alias("min_value"),
        F.min_by(lab, F.struct(v, lab)).alias("min_label"),
    )


def series_summary(series: DataFrame) -> DataFrame:
    """Per (scope, metric): mean, max and min, each extreme with its earliest day."""
    return (
        summarise_series(series, ["scope", "metric"], "trade_date")
        .withColumnRenamed("max_label", "max_day")
        .withColumnRenamed("min_label", "min_day")
    )


def turnover_share(totals: DataFrame) -> DataFrame:
    """Industry totals with each industry's share of the summed turnover.

    The totals have one row per industry, a dimension of fixed size, so the
    whole-table window that sums them runs over a handful of rows.
    """
    total = F.sum("amount").over(Window.partitionBy())
    return totals.withColumn("share", F.when(total != 0, F.col("amount") / total))


def breadth_share(industry_breadth: DataFrame) -> DataFrame:
    """Per industry and day: share of trading members that rose, and rises minus falls."""
    n = F.col("up") + F.col("down") + F.col("flat")
    return industry_breadth.select(
        "sector",
        "trade_date",
        F.when(n > 0, F.col("up") / n).alias("up_share"),
        (F.col("up") - F.col("down")).alias("net"),
    )


def industry_pivot(industry_breadth: DataFrame, sectors: list[str], measure: str = "amount") -> DataFrame:
    """One row per day and one column per industry holding ``measure``.

    Days are aligned by date, not by position, and a sector without rows on
    a day shows 0.  ``sectors`` names the columns in order; passing them
    spares Spark a pass to find the distinct values.
    """
    wide = industry_breadth.groupBy("trade_date").pivot("sector", sectors).agg(F.sum(measure))
    return wide.fillna(0, subset=sectors)


def quotes_preview(prepared: DataFrame, rows: int = 5) -> DataFrame:
    """The first prepared rows in code and date order (a top-k, not a sort)."""
    return prepared.select(*PREPARED_COLUMNS).orderBy("code", "trade_date").limit(rows)
