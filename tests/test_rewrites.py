"""Reruns leave exactly the new result, tables may be folders, crashes heal."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, spark_rows
from tickwise.operators.consolidate import consolidate
from tickwise.plans import catalog, jobs
from tickwise.plans.inputs import DEFAULT_END, DEFAULT_START, QUOTES_TABLE_KEY, Inputs
from tickwise.sources.quotes_store import read_quotes_table, write_quotes_table
from tickwise.sources.tables import read_table
from tickwise.streaming import quotes as S

STREAMS = {
    "stream_consolidate_quotes": "consolidate_quotes",
    "stream_market_breadth": "market_breadth",
    "stream_limit_up_alerts": None,
    "stream_run_monitor": None,
    "stream_snapshot_breadth": None,
}


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables with the streamed ones as folders of several files."""
    base = str(tmp_path_factory.mktemp("tables"))
    for path in Path(data_dir("sf0.001")).glob("*.parquet"):
        if path.stem not in ("quote_rows", "snapshots"):
            shutil.copyfile(path, f"{base}/{path.name}")  # not the mode, which may forbid writing
    for name in ("quote_rows", "snapshots"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_tables_stored_as_folders(spark, scratch, folders, name):
    from_folder = spark_rows(getattr(catalog, name)(spark, folders))
    assert from_folder
    assert_same_rows(from_folder, spark_rows(getattr(catalog, name)(spark, data_dir("sf0.001"))))


def test_a_missing_table_fails_the_stream(spark, scratch, tmp_path):
    with pytest.raises(AnalysisException):
        catalog.stream_consolidate_quotes(spark, str(tmp_path))


def test_breadth_stream_heals_after_a_crash(spark, tmp_path, folders, monkeypatch):
    out, allowed = str(tmp_path / "out"), Inputs(spark, folders).allowed
    stream = S.landed_stream(spark, f"{folders}/quote_rows.parquet")

    def crash(*args, **kwargs):
        raise RuntimeError("made-up crash between the merge and the breadth")

    with monkeypatch.context() as patch:
        patch.setattr(S, "replace_partitions", crash)
        with pytest.raises(Exception, match="made-up crash"):
            S.breadth_stream(stream, allowed, DEFAULT_START, DEFAULT_END, out)
    S.breadth_stream(stream, allowed, DEFAULT_START, DEFAULT_END, out)
    assert_same_rows(spark_rows(S.read_breadth(spark, out)), spark_rows(catalog.market_breadth(spark, folders)))


def test_stored_quotes_keep_no_stale_months(spark, tmp_path, overwrite_mode):
    quotes = consolidate(read_table(spark, data_dir("sf0.001"), "quote_rows"))
    write_quotes_table(quotes, str(tmp_path / "quotes"))
    late = quotes.filter(F.col("trade_date") >= "2024-06-01")
    write_quotes_table(late, str(tmp_path / "quotes"))
    assert_same_rows(spark_rows(read_quotes_table(spark, str(tmp_path / "quotes"))), spark_rows(late))


def test_larger_months_get_more_files(spark, tmp_path):
    quotes = consolidate(read_table(spark, data_dir("sf0.01"), "quote_rows"))
    small = quotes.filter((F.col("trade_date") >= "2024-06-01") | (F.col("code") < "1")).repartition(8)
    # small files, and enough partitions that months seldom share one
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.shuffle.partitions": "400"}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        write_quotes_table(small, str(tmp_path / "quotes"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def files(month: int) -> int:
        return len(list((tmp_path / "quotes" / f"trade_month={month}").glob("*.parquet")))

    assert files(202407) > files(202307) >= 1
    assert read_quotes_table(spark, str(tmp_path / "quotes")).count() == small.count()


def test_extraction_returns_this_runs_slices_only(spark, tmp_path):
    inputs, landing = Inputs(spark, data_dir("sf0.001")), str(tmp_path / "landing")
    jobs.extract_slices_job(inputs, DEFAULT_START.replace(month=10), DEFAULT_END, landing)
    again = spark_rows(jobs.extract_slices_job(inputs, DEFAULT_START, DEFAULT_END, landing))
    clean = spark_rows(jobs.extract_slices_job(inputs, DEFAULT_START, DEFAULT_END, str(tmp_path / "clean")))
    assert_same_rows(again, clean)


def test_a_stored_table_serves_only_its_own_folder(spark, tmp_path):
    jobs.consolidate_job(spark, data_dir("odd"), str(tmp_path))
    expected = catalog.market_breadth(spark, data_dir("sf0.001")).collect()
    spark.conf.set(QUOTES_TABLE_KEY, f"{tmp_path}/quotes")
    try:
        assert Inputs(spark, data_dir("odd")).quotes_table
        assert_same_rows(spark_rows(catalog.market_breadth(spark, data_dir("sf0.001"))), [tuple(x) for x in expected])
    finally:
        spark.conf.unset(QUOTES_TABLE_KEY)
