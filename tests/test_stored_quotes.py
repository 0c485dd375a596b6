"""Analytics over the stored consolidated table equal those over landed rows,
and the window prunes month partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import assert_same_rows, data_dir, spark_rows
from tickwise.plans import catalog
from tickwise.plans.inputs import QUOTES_TABLE_KEY
from tickwise.plans.jobs import consolidate_job


@pytest.fixture
def stored(spark, tmp_path):
    out = str(tmp_path / "job")
    consolidate_job(spark, data_dir("odd"), out)
    spark.conf.set(QUOTES_TABLE_KEY, f"{out}/quotes")
    yield f"{out}/quotes"
    spark.conf.unset(QUOTES_TABLE_KEY)


@pytest.mark.parametrize("name", ["market_breadth", "streak_rows", "coverage_gaps", "prepared_quotes", "extracted_rows"])
def test_stored_table_gives_same_results(spark, name, stored):
    from_table = spark_rows(getattr(catalog, name)(spark, data_dir("odd")))
    spark.conf.unset(QUOTES_TABLE_KEY)
    from_rows = spark_rows(getattr(catalog, name)(spark, data_dir("odd")))
    spark.conf.set(QUOTES_TABLE_KEY, stored)
    assert_same_rows(from_table, from_rows)


def test_window_prunes_month_partitions(spark, stored):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        catalog.market_breadth(spark, data_dir("odd")).explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(trade_month" in out.getvalue()
    assert "202412" in out.getvalue()


def test_stored_table_scan_reads_only_needed_columns(spark, stored):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        catalog.market_breadth(spark, data_dir("odd")).explain(mode="formatted")
    schemas = [line for line in out.getvalue().splitlines() if "ReadSchema" in line and "trade_date" in line]
    assert schemas
    assert all("source_path" not in line and "low" not in line for line in schemas)
