"""Saved reports: the CSV outputs of a run, and the record that lists them.

A window has two slots.  A run writes into the one that is not current and
publishes its record last, so until a run is complete, and if it never is, the
earlier report stays listed and readable as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.csv import TEXT_OPTIONS, write_csv

SLOTS = ("a", "b")
RECORD = "_saved"


class MissingReport(FileNotFoundError):
    """No run of this report has completed."""


class Report:
    """The outputs of a run under way, each a headed CSV folder named for its window's end."""

    def __init__(self, folder: str, end: dt.date):
        self.folder, self.end, self.saved = folder, end, []

    def save(self, output: str, rows: DataFrame, single_file: bool = False) -> None:
        name = f"{output}_{self.end:%Y%m%d}"
        write_csv(rows, f"{self.folder}/{name}", single_file)
        self.saved.append((output, name))


def _run_number(spark: SparkSession, folder: str) -> int:
    """The number of the run whose record ``folder`` holds; 0 without a complete one."""
    try:
        return spark.read.parquet(f"{folder}/{RECORD}").agg(F.max("run")).first()[0] or 0
    except AnalysisException:
        return 0


def _slots(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(run number, folder) of both slots, the current one last."""
    return sorted((_run_number(spark, f"{folder}/{x}"), f"{folder}/{x}") for x in SLOTS)


@contextmanager
def saving(spark: SparkSession, folder: str, end: dt.date) -> Iterator[Report]:
    """A report to save outputs to, published in ``folder`` when the block ends without an error."""
    (_, free), (latest, _) = _slots(spark, folder)
    report = Report(free, end)
    yield report
    record = spark.createDataFrame([(latest + 1, *x) for x in report.saved], "run long, output string, file_name string")
    record.coalesce(1).write.mode("overwrite").parquet(f"{free}/{RECORD}")


def saved_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """(output, file_name, row_count) of the current report, counted in its files."""
    run, current = _slots(spark, folder)[-1]
    if not run:
        raise MissingReport(f"no complete report in {folder}")
    counts = []
    for x in spark.read.parquet(f"{current}/{RECORD}").collect():
        rows = spark.read.option("header", True).options(**TEXT_OPTIONS).csv(f"{current}/{x.file_name}")
        counts.append(rows.agg(F.count("*").alias("row_count")).select(F.lit(x.output).alias("output"), F.lit(x.file_name).alias("file_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
