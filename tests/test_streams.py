"""Streams give the batch result whatever the batching, and resume on restart.

The tests cut the landed rows into several files in landing order, feed
them one file per micro-batch, and compare the final tables with the
reference SQL over the whole input.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows
from tickwise.operators.consolidate import consolidate, merge_versions
from tickwise.plans import catalog_sql as Q
from tickwise.plans.catalog import DEFAULT_MERGE_CUTOFF
from tickwise.plans.inputs import DEFAULT_END, DEFAULT_START, Inputs
from tickwise.schemas import QUOTE_ROWS
from tickwise.sources.quotes_store import read_quotes_table, write_quotes_table
from tickwise.streaming import quotes as S
from tickwise.streaming import snapshots as SN

PARTS = 4


def split_by_landing(table: str, order_by: str, folder: str, parts: int = PARTS) -> list[str]:
    """Write ``parts`` Parquet files of ``table`` in landing order; return their paths."""
    con = duckdb.connect()
    src = os.path.join(data_dir("odd"), f"{table}.parquet")
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * EXCLUDE (bucket) FROM (SELECT *, ntile({parts}) OVER (ORDER BY {order_by}) AS bucket "
            f"FROM read_parquet('{src}')) WHERE bucket = {i + 1}) TO '{path}' (FORMAT PARQUET)"
        )
        paths.append(path)
    con.close()
    return paths


@pytest.fixture
def landed(tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    split_by_landing("quote_rows", "loaded_at, source_path", str(folder))
    return str(folder)


def test_stream_consolidation_equals_batch(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    S.consolidate_stream(S.landed_stream(spark, landed, files_per_batch=1), out)
    actual = spark_rows(S.read_quotes(spark, f"{out}/quotes"))
    assert_same_rows(actual, duck_rows(data_dir("odd"), Q.CONSOLIDATE_QUOTES_SQL))
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert_same_rows(spark_rows(quarantined), duck_rows(data_dir("odd"), Q.QUARANTINED_QUOTE_ROWS_SQL))


def test_stream_restart_resumes(spark, tmp_path):
    source = tmp_path / "landed"
    source.mkdir()
    staging = tmp_path / "all"
    staging.mkdir()
    files = split_by_landing("quote_rows", "loaded_at, source_path", str(staging))
    out = str(tmp_path / "out")
    for path in files[:2]:
        os.link(path, source / os.path.basename(path))
    S.consolidate_stream(S.landed_stream(spark, str(source), files_per_batch=1), out)
    for path in files[2:]:
        os.link(path, source / os.path.basename(path))
    S.consolidate_stream(S.landed_stream(spark, str(source), files_per_batch=1), out)
    actual = spark_rows(S.read_quotes(spark, f"{out}/quotes"))
    assert_same_rows(actual, duck_rows(data_dir("odd"), Q.CONSOLIDATE_QUOTES_SQL))


def test_stream_market_breadth_applies_corrections(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    allowed = Inputs(spark, data_dir("odd")).allowed
    S.breadth_stream(S.landed_stream(spark, landed, files_per_batch=1), allowed, DEFAULT_START, DEFAULT_END, out)
    actual = S.read_breadth(spark, out)
    assert_same_rows(spark_rows(actual), duck_rows(data_dir("odd"), Q.MARKET_BREADTH_SQL))


def test_stream_alerts_once_per_key(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    allowed = Inputs(spark, data_dir("odd")).allowed
    S.alert_stream(S.landed_stream(spark, landed, files_per_batch=1), allowed, out)
    alerts = spark.read.parquet(f"{out}/alerts").select("code", "trade_date", "source_path", "loaded_at")
    assert_same_rows(spark_rows(alerts), duck_rows(data_dir("odd"), Q.STREAM_LIMIT_UP_ALERTS_SQL))


def test_stream_run_monitor(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    S.run_monitor_stream(S.landed_stream(spark, landed, files_per_batch=1), out)
    assert_same_rows(spark_rows(S.run_progress(spark, out)), duck_rows(data_dir("odd"), Q.STREAM_RUN_MONITOR_SQL))


def test_stream_snapshot_breadth(spark, tmp_path):
    polls = tmp_path / "polls"
    polls.mkdir()
    split_by_landing("snapshots", "snap_ts, snap_id", str(polls))
    out = str(tmp_path / "out")
    SN.snapshot_breadth_stream(SN.poll_stream(spark, str(polls), files_per_batch=1), out)
    assert_same_rows(spark_rows(SN.live_breadth(spark, out)), duck_rows(data_dir("odd"), Q.STREAM_SNAPSHOT_BREADTH_SQL))


def test_merge_twice_changes_nothing(spark, tmp_path):
    rows = Inputs(spark, data_dir("odd")).quote_rows
    table = str(tmp_path / "quotes")
    write_quotes_table(consolidate(rows.filter(F.col("loaded_at") < F.lit(DEFAULT_MERGE_CUTOFF))), table)
    new = rows.filter(F.col("loaded_at") >= F.lit(DEFAULT_MERGE_CUTOFF))
    S.merge_into_quotes(new, table)
    once = spark_rows(read_quotes_table(spark, table))
    S.merge_into_quotes(new, table)
    twice = spark_rows(read_quotes_table(spark, table))
    assert_same_rows(once, twice)
    assert_same_rows(once, duck_rows(data_dir("odd"), Q.CONSOLIDATE_QUOTES_SQL))


def test_second_merge_rewrites_no_month(spark, tmp_path):
    rows = Inputs(spark, data_dir("odd")).quote_rows
    table = str(tmp_path / "quotes")
    write_quotes_table(consolidate(rows.filter(F.col("loaded_at") < F.lit(DEFAULT_MERGE_CUTOFF))), table)
    new = rows.filter(F.col("loaded_at") >= F.lit(DEFAULT_MERGE_CUTOFF))
    assert S.merge_into_quotes(new, table)
    assert S.merge_into_quotes(new, table) == []


def test_merge_marks_the_rows_that_stay(spark):
    landed = dt.datetime(2024, 12, 3, tzinfo=dt.timezone.utc)

    def rows(*versions):
        # made-up landed rows of one code: day of December, close, last day of the slice
        return spark.createDataFrame(
            [("000001.SH", dt.date(2024, 12, day), None, 0.0, 1.0, 1.0, close, "交易", 2.0, 0.0, f"000001.SH_20241201_202412{end:02}.csv", 1, landed) for day, close, end in versions],
            QUOTE_ROWS,
        )

    merged = merge_versions(consolidate(rows((2, 1.0, 4), (3, 1.0, 4), (4, 1.0, 4))), rows((2, 1.0, 4), (3, 9.0, 3), (4, 5.0, 5), (5, 1.0, 5)))
    found = {(x.trade_date.day, x.close, x.is_stored) for x in merged.collect()}
    assert found == {(2, 1.0, True), (3, 1.0, True), (4, 5.0, False), (5, 1.0, False)}


def test_corrected_away_day_leaves_breadth(spark, tmp_path):
    utc = dt.timezone.utc
    day = dt.date(2024, 12, 2)
    # Made-up landed rows: a trading day, then a later slice restating it as suspended.
    first = [("000001.SH", day, 1.0e8, 0.5, 10.5, 9.9, 10.2, "交易", 11.0, 0.0,
              "landing/run_1/000001.SH_20241201_20241202.csv", 1, dt.datetime(2024, 12, 2, 18, tzinfo=utc))]
    second = [("000001.SH", day, None, 0.0, 10.0, 10.0, 10.0, "停牌", 11.0, 0.0,
               "landing/run_2/000001.SH_20241201_20241203.csv", 2, dt.datetime(2024, 12, 3, 18, tzinfo=utc))]
    source = tmp_path / "landed"
    source.mkdir()
    allowed = spark.createDataFrame([("000001.SH",)], "code string")
    out = str(tmp_path / "out")
    counts = []
    for i, rows in enumerate([first, second]):
        written = str(tmp_path / f"written{i}")
        spark.createDataFrame(rows, QUOTE_ROWS).coalesce(1).write.parquet(written)
        part = [n for n in os.listdir(written) if n.endswith(".parquet")][0]
        os.link(os.path.join(written, part), source / f"part-{i}.parquet")
        S.breadth_stream(S.landed_stream(spark, str(source)), allowed, DEFAULT_START, DEFAULT_END, out)
        counts.append(S.read_breadth(spark, out).count())
    assert counts == [1, 0]
