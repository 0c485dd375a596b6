"""Session helpers: where jobs write, and a local session for development.

Jobs write their outputs and stream progress under one shared folder.  It is
taken from the session setting ``tickwise.output.dir`` when present, else
from ``spark.checkpoint.dir`` (the folder the cluster already shares for
checkpoints).  Nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickwise import __version__

OUTPUT_DIR_KEY = "tickwise.output.dir"

_lineage_folder: ContextVar[str | None] = ContextVar("lineage_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write under; raises when none is configured."""
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    raise RuntimeError(
        f"no shared output folder: set {OUTPUT_DIR_KEY} or spark.checkpoint.dir"
    )


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """Stable folder of one job for one input, so a rerun finds its outputs.

    ``keys`` (for example the input folder and the window) and the package
    version are hashed into the folder name: reruns on the same input
    overwrite or resume, while a different input or release never sees
    another's files or stream progress.
    """
    digest = hashlib.sha1("\x1f".join((__version__, *keys)).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/tickwise/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it read back from the shared folder.

    A written Parquet table computes its input once, where an RDD checkpoint
    would compute it a second time to save it.  Meant for small results that
    a plan would otherwise recompute for each of several consumers.
    """
    spark = df.sparkSession
    path = f"{_lineage_folder.get() or _new_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _new_folder(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/tickwise/_lineage"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes what ``cut_lineage`` writes inside the block when the block ends.

    Results that are still to be read must be stored before that.
    """
    folder = f"{_new_folder(spark)}/{uuid.uuid4().hex}"
    token = _lineage_folder.set(folder)
    try:
        yield
    finally:
        _lineage_folder.reset(token)
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has made, wherever Spark can write."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is designed for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tickwise")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
