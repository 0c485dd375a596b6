"""The stored membership tables: one per kind, a build-once cache, and lists kept as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwise.functions import normalise_code
from tickwise.operators.membership import BOARD, INDEX, INDUSTRY
from tickwise.sources.csv import read_files_by_header

KINDS = (BOARD, INDEX, INDUSTRY)
LIST_COLUMNS = StructType([StructField(x, StringType()) for x in ("code", "sec_name", "sector")])


def write_membership_tables(membership: DataFrame, folder: str) -> None:
    """Store ``folder/all`` and one table per kind, ``folder/<kind>``.

    The full table is written once and each kind is cut from the stored copy,
    so the constituents are read a single time.
    """
    membership.write.mode("overwrite").parquet(f"{folder}/all")
    stored = membership.sparkSession.read.parquet(f"{folder}/all")
    for kind in KINDS:
        stored.filter(F.col("kind") == kind).write.mode("overwrite").parquet(f"{folder}/{kind}")


def store_once(spark: SparkSession, membership: DataFrame, path: str) -> DataFrame:
    """Read the stored table at ``path``, building and storing it only if absent.

    Save mode ``ignore`` skips the write, and the computation, when the table
    exists, so an existing table is never overwritten.
    """
    membership.write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def read_membership_csv(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """(code, sec_name, sector, kind) from CSV lists, ``files`` giving each kind's file or folder.

    The lists may be exports or kept by hand: their columns stand in any order,
    beside others.  Codes are normalised; names and sectors stay as written, and
    a missing name stays apart from an empty one.  Equal rows count once.
    """
    lists = [read_files_by_header(spark, path, LIST_COLUMNS).withColumn("kind", F.lit(kind)) for kind, path in files.items()]
    rows = reduce(DataFrame.unionByName, lists)
    return rows.select(normalise_code("code").alias("code"), "sec_name", "sector", "kind").distinct()
