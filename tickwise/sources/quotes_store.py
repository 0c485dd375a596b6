"""The stored consolidated quote table: Parquet partitioned by trade month.

Before writing, rows are gathered by trade month with Spark's rebalance hint:
each month goes to as many tasks, and files, as its size asks for
(``spark.sql.adaptive.advisoryPartitionSizeInBytes``), instead of every task
writing a small file into every month.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.consolidate import with_trade_month
from tickwise.schemas import CONSOLIDATED_COLUMNS


def clustered(rows: DataFrame, partition_col: str, key: str) -> DataFrame:
    """Rows laid out for a partitioned write: files by size, sorted inside."""
    return rows.hint("rebalance", F.col(partition_col)).sortWithinPartitions(partition_col, key)


def write_quotes_table(consolidated: DataFrame, path: str) -> None:
    """Replace the whole stored table, months that are gone included."""
    (
        clustered(with_trade_month(consolidated), "trade_month", "code")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("trade_month")
        .parquet(path)
    )


def write_source(spark: SparkSession, path: str, base_dir: str) -> None:
    """Note beside the stored table which landed folder it was made of."""
    spark.range(1).select(F.lit(base_dir.rstrip("/")).alias("base_dir")).write.mode("overwrite").parquet(f"{path}_source")


def is_made_of(spark: SparkSession, path: str, base_dir: str) -> bool:
    """Whether the stored table at ``path`` was made of ``base_dir``."""
    try:
        return spark.read.parquet(f"{path.rstrip('/')}_source").first().base_dir == base_dir.rstrip("/")
    except AnalysisException:
        return False


def read_quotes_table(spark: SparkSession, path: str, with_month: bool = False) -> DataFrame:
    """Read the stored table; ``trade_month`` is kept for partition pruning."""
    df = spark.read.parquet(path)
    cols = CONSOLIDATED_COLUMNS + (["trade_month"] if with_month else [])
    return df.select(*cols)


def month_of(col: str = "trade_date") -> F.Column:
    return (F.year(col) * 100 + F.month(col)).cast("int")
