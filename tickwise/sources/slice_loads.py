"""Load a landing folder of slice files into a stored table, each file once.

The folder is read as a stream of whole files whose progress Spark keeps
beside the table.  Every batch of files becomes one part of the table, named
by the batch: a run that stopped half-way repeats its last batch with the same
files and replaces that part.

Slice files are many and small, so the time goes into finding and opening
them.  Each is opened once, and its header and records are read together in
one task, however many layouts there are.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import nan_to_null
from tickwise.functions.codes import file_name
from tickwise.functions.slices import valid_slice_name
from tickwise.schemas import DOUBLE_MEASURES
from tickwise.sources.csv import SOURCE_FILE, HeaderMismatch

MEASURES = [*DOUBLE_MEASURES, "limit_flag"]

LANDED_COLUMNS = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(x, T.DoubleType()) for x in ("amt", "chg", "high", "low", "close")]
    + [T.StructField("trade_status", T.StringType()), T.StructField("limit_up_price", T.DoubleType()), T.StructField("limit_flag", T.DoubleType())]
)
LOADED_SCHEMA = T.StructType([*LANDED_COLUMNS.fields, T.StructField("source_path", T.StringType())])

# The day's column has no name in a slice file's header.
UNNAMED = {"": "trade_date"}

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Slice files and little else; the exact rule is checked later.
NAME_PATTERN = "[0-9][0-9][0-9][0-9][0-9][0-9].[A-Z][A-Z]_*_*.csv"

# Spark looks up the files of a batch with a task for each, up to this many.
LISTING_KEY, LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "64"


def path_within(folder: str, spark: SparkSession, file: Column) -> Column:
    """The part of a file's full path below ``folder``."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    return F.substring(F.regexp_replace(file, r"^[A-Za-z0-9]+:(//[^/]*)?", ""), len(root.rstrip("/")) + 2, 1 << 30)


def file_records(path: str, content: bytes, columns: list[str], renamed: dict[str, str]) -> Iterator[list[str | None]]:
    """The records of one CSV file as text, its columns found by its header.

    An empty field is None, a quoted empty one is empty text.  Missing fields
    at the end of a record are None.  Further columns are ignored.
    """
    csv.field_size_limit(1 << 30)
    records = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""), quoting=csv.QUOTE_NOTNULL)
    names = [x or "" for x in next(records, [])]
    header = [renamed.get(x, x) for x in names]
    if missing := [x for x in columns if header.count(x) != 1]:
        raise HeaderMismatch(f"{path}: header {names}; missing or repeated {missing}")
    places = [header.index(x) for x in columns]
    for record in records:
        if record:
            yield [record[i] if i < len(record) else None for i in places]


def read_landed_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The records of slice ``files`` (path, content) as they are, NaN as NULL, with each file's path in ``folder``.

    A field that does not parse as its type becomes NULL.
    """
    columns = LANDED_COLUMNS.names
    schema = T.StructType([T.StructField(x, T.StringType()) for x in (*columns, SOURCE_FILE)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.as_py()
                found = [[*x, name] for x in file_records(name, content.as_py(), columns, UNNAMED)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*found)], schema.names)

    rows = files.select("path", "content").mapInArrow(parse, schema)
    rows = rows.withColumn("trade_date", F.expr("try_to_date(trade_date, 'yyyy-MM-dd')"))
    rows = rows.withColumns({x: nan_to_null(F.col(x).try_cast("double")) for x in MEASURES})
    return rows.withColumn("source_path", path_within(folder, spark, F.col(SOURCE_FILE))).select(*LOADED_SCHEMA.names)


@contextmanager
def files_listed_together(spark: SparkSession) -> Iterator[None]:
    """Inside the block, Spark looks up many files in one task instead of one."""
    before = spark.conf.get(LISTING_KEY)
    spark.conf.set(LISTING_KEY, LISTING_TASKS)
    try:
        yield
    finally:
        spark.conf.set(LISTING_KEY, before)


def load_slice_files(spark: SparkSession, folder: str, table: str, files_at_once: int = 10_000) -> DataFrame:
    """Append the records of files not loaded before to ``table``; returns the appended rows.

    Files whose name is not a valid slice are passed over, empty ones have no
    rows.  A file is known by its path: one that changes later is not read again.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", NAME_PATTERN)
        .option("maxFilesPerTrigger", files_at_once)
        .option("maxFileAge", "36500d")  # a file may turn up long after it was written
        .load(folder)
        .select("path", "length", "content")
    )
    parts = []

    def load(batch: DataFrame, number: int) -> None:
        files = batch.filter((F.col("length") > 0) & valid_slice_name(file_name("path")))
        part = f"{table}/rows/load={number}"
        read_landed_files(batch.sparkSession, folder, files).write.mode("overwrite").parquet(part)
        parts.append(part)

    with files_listed_together(spark):
        query = listing.writeStream.foreachBatch(load).option("checkpointLocation", f"{table}/progress").trigger(availableNow=True).start()
        query.awaitTermination()
    return spark.read.schema(LOADED_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], LOADED_SCHEMA)


def read_loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows loaded into ``table`` so far."""
    return spark.read.schema(LOADED_SCHEMA).parquet(f"{table}/rows")
