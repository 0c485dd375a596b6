"""Live breadth from intraday polls as they arrive.

Each batch of polls is merged into the stored final polls of the days it
touches (latest snap_ts, then greatest snap_id, per code and day), and the
breadth of those days is recomputed from the stored final polls.  Both
steps replace whole day partitions, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import utc_date
from tickwise.operators.breadth import daily_snapshot_breadth
from tickwise.schemas import SNAPSHOTS
from tickwise.streaming.quotes import run_available
from tickwise.streaming.tables import existing_partitions, replace_partitions, touched_values

FINAL_POLL_COLUMNS = ["code", "day", "snap_id", "snap_ts", "chg", "volume", "trade_status"]


def poll_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SNAPSHOTS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def final_of(polls: DataFrame) -> DataFrame:
    """Final poll per (code, day) of rows that carry a ``day`` column."""
    best = polls.groupBy("code", "day").agg(
        F.max(F.struct("snap_ts", "snap_id", "chg", "volume", "trade_status")).alias("p")
    )
    return best.select("code", "day", "p.snap_id", "p.snap_ts", "p.chg", "p.volume", "p.trade_status")


def snapshot_breadth_stream(stream: DataFrame, folder: str) -> None:
    """Keep ``folder/final_polls`` and ``folder/breadth`` (one row per day) current."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        polls = batch.withColumn("day", utc_date("snap_ts")).persist()
        days = touched_values(polls, "day")
        if not days:
            polls.unpersist()
            return
        fresh = polls.select(*FINAL_POLL_COLUMNS)
        old = existing_partitions(spark, f"{folder}/final_polls", "day", days)
        if old is not None:
            fresh = fresh.unionByName(old.select(*FINAL_POLL_COLUMNS))
        replace_partitions(final_of(fresh), f"{folder}/final_polls", "day", "code")
        stored = spark.read.parquet(f"{folder}/final_polls").filter(F.col("day").isin(days))
        daily = daily_snapshot_breadth(stored).withColumn("day", F.col("snap_date"))
        replace_partitions(daily, f"{folder}/breadth", "day", "snap_date")
        polls.unpersist()

    run_available(stream, handle, f"{folder}/_checkpoint")


def live_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/breadth").select("snap_date", "up", "down", "flat", "volume")
