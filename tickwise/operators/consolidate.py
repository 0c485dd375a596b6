"""Consolidation of landed slice rows into one quote per instrument and day.

Refresh runs re-fetch overlapping ranges, so one code and day arrives in many
slices, sometimes with a restated turnover, and some slices were landed twice.
The consolidated table keeps, per normalised ``(code, trade_date)``, the row
of the slice that ends latest, ties broken by the greatest ``source_path``.

The choice is a ``max`` over a struct ordered by (slice end, source path), so
it is an ordinary aggregate whose result does not depend on input order or
batching.  Rows are dealt out by code and day before it: Spark sorts the rows
of such an aggregate, and sorting them where they are read as well would take
memory for a whole input split and combine little, since the copies of a day
mostly lie far apart.  A heavily re-fetched code spreads over tasks by its days.
The number of tasks follows that of the rows, so none sorts more as they grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import nan_to_null, normalise_code
from tickwise.functions.slices import slice_end_key
from tickwise.schemas import CONSOLIDATED_COLUMNS, DOUBLE_MEASURES, QUOTE_MEASURES

NULL_DATE = "null_date"
EMPTY_CODE = "empty_code"

# Landed rows that one task sorts, on average; each takes some 300 bytes there.
ROWS_PER_TASK = 1_000_000


def clean_rows(rows: DataFrame) -> DataFrame:
    """Normalise codes and turn NaN into NULL; all other columns unchanged."""
    cols = []
    for name in rows.columns:
        if name == "code":
            cols.append(normalise_code("code").alias("code"))
        elif name in DOUBLE_MEASURES or name == "limit_flag":
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return rows.select(*cols)


def rejection_reason(trade_date: Column, code: Column) -> Column:
    """Why consolidation rejects a row; NULL for accepted rows."""
    return (
        F.when(trade_date.isNull(), F.lit(NULL_DATE))
        .when(normalise_code(code) == "", F.lit(EMPTY_CODE))
        .when(code.isNull(), F.lit(EMPTY_CODE))
    )


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """Landed rows consolidation rejects, one output row per input row."""
    reason = rejection_reason(F.col("trade_date"), F.col("code"))
    return rows.select(
        "source_path", "code", "trade_date", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Cleaned rows that consolidation reads (valid date and code)."""
    clean = clean_rows(rows)
    return clean.filter(F.col("trade_date").isNotNull() & (F.col("code") != ""))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt_by_day(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` dealt out by code and day, to at least as many tasks as ``n_rows``, about their number, asks for.

    Only few rows are left to Spark to merge: it looks at the compressed size of
    partitions, and rows that compress well would meet by the million in one task.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition("code", "trade_date")
    return rows.repartition(max(_shuffle_partitions(rows), math.ceil(n_rows / ROWS_PER_TASK)), "code", "trade_date")


def pick_latest_version(rows: DataFrame, n_rows: int, *carried: str) -> DataFrame:
    """One row per (code, trade_date): latest slice end, then source path.

    ``rows`` must already be cleaned; ``n_rows`` is about their number.  The
    output has the consolidated columns, with ``limit_flag`` as an integer, and
    the ``carried`` ones of the chosen row; of versions equal otherwise, the
    greatest of these are taken.
    """
    version = F.struct(
        slice_end_key("source_path").alias("slice_end"),
        F.col("source_path"),
        *[F.col(c) for c in (*QUOTE_MEASURES, *carried)],
    )
    best = dealt_by_day(rows, n_rows).groupBy("code", "trade_date").agg(F.max(version).alias("v"))
    return best.select(
        "code",
        "trade_date",
        *[
            F.col(f"v.{c}").cast("int").alias(c) if c == "limit_flag" else F.col(f"v.{c}").alias(c)
            for c in QUOTE_MEASURES
        ],
        F.col("v.source_path").alias("source_path"),
        *[F.col(f"v.{c}").alias(c) for c in carried],
    ).select(*CONSOLIDATED_COLUMNS, *carried)


def consolidate(rows: DataFrame) -> DataFrame:
    """Consolidated quotes from landed ``quote_rows``, which are counted first."""
    return pick_latest_version(accepted_rows(rows), rows.count())


def dealt_by_code(rows: DataFrame, n_rows: int = 0) -> DataFrame:
    """``rows`` dealt out by code for windows over a code's days, to more tasks than other shuffles have if ``n_rows`` asks for them.

    Left to itself Spark merges partitions that are small when compressed, and
    one task then sorts the days of very many codes.
    """
    return rows.repartition(max(_shuffle_partitions(rows), math.ceil(n_rows / ROWS_PER_TASK)), "code")


def supplying_paths(rows: DataFrame) -> DataFrame:
    """(source_path) of the chosen version of every code and day.

    The choice never depends on the measures, so none of them is read.
    """
    version = F.struct(slice_end_key("source_path").alias("slice_end"), F.col("source_path"))
    keys = accepted_rows(rows.select("code", "trade_date", "source_path"))
    return dealt_by_day(keys, rows.count()).groupBy("code", "trade_date").agg(F.max(version).alias("v")).select("v.source_path")


def with_trade_month(df: DataFrame) -> DataFrame:
    """Add the storage partition column ``trade_month`` (yyyyMM as int)."""
    return df.withColumn(
        "trade_month", (F.year("trade_date") * 100 + F.month("trade_date")).cast("int")
    )


def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge consolidated rows with new landed rows by the same rule.

    ``existing`` holds consolidated rows (one per key); ``incoming`` holds
    raw landed rows.  Because the rule is a maximum, merging is associative
    and idempotent: merging the same rows twice changes nothing.  ``is_stored``
    tells the rows that stay as they are from those that are new or replaced.
    """
    # as a whole number, like the stored flag it is compared with
    flag = F.col("limit_flag").cast("int").alias("limit_flag")
    columns = [flag if c == "limit_flag" else F.col(c) for c in CONSOLIDATED_COLUMNS]
    old = existing.select(*columns, F.lit(True).alias("is_stored"))
    new = accepted_rows(incoming).select(*columns, F.lit(False).alias("is_stored"))
    return pick_latest_version(old.unionByName(new), existing.count() + incoming.count(), "is_stored")
