"""Streams over landed quote rows: consolidation, breadth, alerts, run progress.

The consolidated table is kept current by merging each micro-batch into the
trade months it touches, with the rule of the batch job (latest slice end,
then greatest source path).  Because that rule is a maximum, the final table
does not depend on how rows were batched, and a late slice with an earlier
end never replaces a version from a later-ending one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import breadth as B
from tickwise.operators import consolidate as C
from tickwise.operators import limits as L
from tickwise.operators.prepare import prepared_rows
from tickwise.schemas import CONSOLIDATED, CONSOLIDATED_COLUMNS, QUOTE_ROWS
from tickwise.sources.quotes_store import month_of
from tickwise.streaming.tables import (
    existing_partitions,
    overwrite_partitions,
    read_if_exists,
    replace_partitions,
    stage,
    touched_values,
)


def landed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """New files of landed quote rows under ``folder`` as a stream."""
    reader = spark.readStream.schema(QUOTE_ROWS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def merge_into_quotes(batch: DataFrame, table: str) -> list[int]:
    """Merge raw landed rows into the stored consolidated table.

    Only trade months whose rows actually change are rewritten: the merged
    months are staged with a mark on every row that stays as stored, and months
    with other rows replace theirs.  Returns those months, so merging the same
    rows a second time rewrites nothing.
    """
    spark = batch.sparkSession
    accepted = C.accepted_rows(batch).withColumn("trade_month", month_of())
    months = touched_values(accepted, "trade_month")
    if not months:
        return []
    old = existing_partitions(spark, table, "trade_month", months)
    if old is None:
        merged = C.pick_latest_version(accepted.drop("trade_month"), batch.count()).withColumn("trade_month", month_of())
        overwrite_partitions(merged, table, "trade_month", "code")
        return months
    merged = C.merge_versions(old.select(*CONSOLIDATED_COLUMNS), batch).withColumn("trade_month", month_of())
    staged = stage(merged, table)
    changed = touched_values(staged.filter(~F.col("is_stored")), "trade_month")
    if changed:
        rows = staged.filter(F.col("trade_month").isin(changed)).drop("is_stored")
        overwrite_partitions(rows, table, "trade_month", "code")
    return changed


def read_quotes(spark: SparkSession, table: str) -> DataFrame:
    df = read_if_exists(spark, table)
    if df is None:
        return spark.createDataFrame([], CONSOLIDATED)
    return df.select(*CONSOLIDATED_COLUMNS)


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress saved at ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def consolidate_stream(stream: DataFrame, folder: str) -> None:
    """Keep ``folder/quotes`` consolidated and ``folder/quarantine`` filled.

    Quarantined rows of batch N land in ``quarantine/batch_id=N``, written
    with overwrite, so a replayed batch does not duplicate them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        C.quarantined_rows(batch).write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        merge_into_quotes(batch, f"{folder}/quotes")
        batch.unpersist()

    run_available(stream, handle, f"{folder}/_checkpoint")


def breadth_stream(stream: DataFrame, allowed: DataFrame, start: dt.date, end: dt.date, folder: str) -> None:
    """Keep ``folder/breadth`` equal to market breadth over the consolidated rows.

    Each batch is merged into ``folder/quotes``; breadth of every month
    the batch touches (changed or not, as a batch replayed after a crash
    changes nothing more) is then recomputed from the stored rows and replaces
    that month, so a re-fetched row replaces its earlier contribution and a
    day whose last trading row was corrected away disappears.  Every
    replaced month also gets one marker row (NULL day), so a month left with
    no breadth at all is still replaced; ``read_breadth`` drops the markers.
    """
    allowed = allowed.persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_quotes(batch, f"{folder}/quotes")
        months = touched_values(C.accepted_rows(batch).select(month_of().alias("trade_month")), "trade_month")
        if not months:
            return
        spark = batch.sparkSession
        stored = spark.read.parquet(f"{folder}/quotes").filter(F.col("trade_month").isin(months))
        daily = B.market_breadth(prepared_rows(stored.drop("trade_month"), allowed, start, end))
        daily = daily.withColumn("trade_month", month_of())
        markers = spark.createDataFrame([(m,) for m in months], "trade_month int")
        for name, dtype in daily.dtypes:
            if name != "trade_month":
                markers = markers.withColumn(name, F.lit(None).cast(dtype))
        rows = daily.unionByName(markers.select(*daily.columns))
        replace_partitions(rows, f"{folder}/breadth", "trade_month", "trade_date")

    run_available(stream, handle, f"{folder}/_checkpoint")
    allowed.unpersist()


def read_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Market breadth maintained by ``breadth_stream``."""
    stored = spark.read.parquet(f"{folder}/breadth")
    return stored.filter(F.col("trade_date").isNotNull()).select("trade_date", "up", "down", "flat", "amount")


def alert_stream(stream: DataFrame, allowed: DataFrame, folder: str) -> None:
    """Append one alert per (code, day) the first time a limit-up close lands.

    Alerts of batch N are written to ``alerts/batch_id=N`` after removing
    keys that alerted in earlier batches, so each key alerts exactly once
    even when a batch is replayed.
    """
    allowed = allowed.persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = C.accepted_rows(batch).filter(L.is_limit_up()).join(allowed, "code", "left_semi")
        first = rows.groupBy("code", "trade_date").agg(
            F.min(F.struct("loaded_at", "source_path")).alias("first")
        ).select("code", "trade_date", "first.source_path", "first.loaded_at")
        earlier = read_if_exists(spark, f"{folder}/alerts")
        if earlier is not None:
            earlier = earlier.filter(F.col("batch_id") < batch_id).select("code", "trade_date")
            first = first.join(earlier, ["code", "trade_date"], "left_anti")
        first.write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")

    run_available(stream, handle, f"{folder}/_checkpoint")
    allowed.unpersist()


def run_monitor_stream(stream: DataFrame, folder: str) -> None:
    """Store what each batch landed per run and slice in ``folder/slices``.

    Batch N writes its own counts to ``slices/batch_id=N`` with overwrite, so
    a replayed batch changes nothing, and no state grows with the runs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("run_id", "source_path").agg(F.count("*").alias("rows"), F.max("loaded_at").alias("last_loaded"))
        counts.write.mode("overwrite").parquet(f"{folder}/slices/batch_id={batch_id}")

    run_available(stream, handle, f"{folder}/_checkpoint")


def run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: slices and rows landed so far and the latest landing time."""
    batches = spark.read.parquet(f"{folder}/slices")
    slices = batches.groupBy("run_id", "source_path").agg(F.sum("rows").alias("rows"), F.max("last_loaded").alias("last_loaded"))
    return slices.groupBy("run_id").agg(
        F.count("*").alias("slices"), F.sum("rows").alias("rows"), F.max("last_loaded").alias("last_loaded")
    )
