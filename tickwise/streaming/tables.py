"""Partition-wise upserts into stored Parquet tables.

Without a transactional table format, an upsert rewrites whole partitions:
the touched partitions are read, merged with the batch, staged to a fixed
folder next to the table and written back with dynamic partition overwrite,
so untouched partitions are never rewritten.  Staging first means the table
is never read and overwritten by the same job.  The set of touched
partitions is a handful of months or days, bounded by the calendar, so it is
collected to the driver to prune the read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.quotes_store import clustered


def table_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that a stream over a landed table reads.

    The table is a folder of Parquet files or a single one; a missing table
    raises.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return base_dir, f"{name}.parquet"
    return path, "*.parquet"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when nothing was stored yet; other errors stay."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct partition values of a batch (bounded by the calendar)."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def existing_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame | None:
    """Rows of the stored table in the given partitions, or None when absent."""
    table = read_if_exists(spark, path)
    if table is None or not values:
        return None
    return table.filter(F.col(column).isin(values))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the fixed staging folder next to ``path`` and read it back."""
    staging = f"{path.rstrip('/')}_staging"
    df.write.mode("overwrite").parquet(staging)
    return df.sparkSession.read.parquet(staging)


def overwrite_partitions(rows: DataFrame, path: str, column: str, key: str) -> None:
    """Overwrite exactly the partitions of the table present in ``rows``."""
    (
        clustered(rows, column, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def replace_partitions(merged: DataFrame, path: str, column: str, key: str, reads_table: bool = True) -> None:
    """Overwrite exactly the partitions of the table that ``merged`` holds.

    When ``merged`` was computed from the table itself (``reads_table``), it
    is staged first so the job never reads the files it replaces.
    """
    rows = stage(merged, path) if reads_table else merged
    overwrite_partitions(rows, path, column, key)
