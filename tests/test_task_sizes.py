"""How rows spread over tasks and files as they grow."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tickwise.operators import consolidate as C
from tickwise.schemas import QUOTE_ROWS


@pytest.fixture
def landed(spark):
    """Four versions of each of 1,000 days, of two codes in turn."""
    start = F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 1000).cast("int"))
    path = F.concat(F.lit("landing/600000.SH_20200101_2024010"), (F.col("id") % 4 + 1).cast("string"), F.lit(".csv"))
    rows = spark.range(4000).withColumns({"code": F.format_string("60000%d.SH", F.col("id") % 2), "trade_date": start, "source_path": path})
    return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in QUOTE_ROWS.fields))


def test_consolidation_takes_more_tasks_for_more_rows(landed, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_TASK", 100, raising=False)
    quotes = C.consolidate(landed)
    assert quotes.rdd.getNumPartitions() == 40
    assert quotes.count() == 1000


def test_rows_that_compress_well_do_not_meet_in_few_tasks(landed, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_TASK", 1000)
    dealt = C.dealt_by_day(landed, 4000).groupBy("code", "trade_date").count()
    dealt.collect()  # Spark merges small partitions, if at all, once it knows their size
    assert dealt.rdd.getNumPartitions() == 8


def test_windows_over_codes_take_more_tasks_for_more_rows(landed, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_TASK", 100, raising=False)
    assert C.dealt_by_code(landed, 4000).rdd.getNumPartitions() == 40
    assert C.dealt_by_code(landed).rdd.getNumPartitions() == 8
