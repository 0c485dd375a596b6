"""Jobs that write: their returned rows match the reference SQL, their files
exist, and reruns behave (overwrite, build-once, no refetch)."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows
from tickwise.plans import catalog
from tickwise.plans import catalog_sql as Q
from tickwise.sources import report_store as RS

JOB_CASES = {
    "consolidate_quotes": Q.CONSOLIDATE_QUOTES_SQL,
    "build_membership": Q.BUILD_MEMBERSHIP_SQL,
    "cached_membership": Q.BUILD_MEMBERSHIP_SQL,
    "export_quotes_csv": Q.CONSOLIDATE_QUOTES_SQL,
    "read_quotes_csv": Q.CONSOLIDATE_QUOTES_SQL,
    "export_instrument_slices": Q.EXPORT_INSTRUMENT_SLICES_SQL,
    "append_quotes_sql": Q.APPEND_QUOTES_SQL_SQL,
    "extract_slices": Q.EXTRACTED_ROWS_SQL,
    "limit_up_report": Q.LIMIT_UP_REPORT_SQL,
    "breadth_report": Q.BREADTH_REPORT_SQL,
    "daily_report": Q.BREADTH_REPORT_SQL,
}

READ_ONLY_CASES = {
    "breadth_series": Q.BREADTH_SERIES_SQL,
    "series_summary": Q.SERIES_SUMMARY_SQL,
    "turnover_share": Q.TURNOVER_SHARE_SQL,
    "industry_breadth_share": Q.INDUSTRY_BREADTH_SHARE_SQL,
    "quotes_preview": Q.QUOTES_PREVIEW_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_result_matches_reference_sql(spark, scratch, name):
    base = data_dir("odd")
    actual = spark_rows(getattr(catalog, name)(spark, base))
    assert_same_rows(actual, duck_rows(base, JOB_CASES[name]))


@pytest.mark.parametrize("name", sorted(READ_ONLY_CASES))
@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_report_table_matches_reference_sql(spark, name, table_set):
    base = data_dir(table_set)
    actual = spark_rows(getattr(catalog, name)(spark, base))
    assert_same_rows(actual, duck_rows(base, READ_ONLY_CASES[name]))


BREADTH_OUTPUTS = ["market_breadth", "index_breadth", "industry_breadth", "industry_totals",
                   "limit_ups_per_industry", "single_limit_ups_per_industry", "streak_days_per_industry"]
LIMIT_OUTPUTS = ["limit_up_rows", "single_limit_ups", "streak_rows", "limit_up_report"]


def saved_files(scratch, name):
    return glob.glob(os.path.join(scratch, "**", "20241201_20241231", "*", f"{name}_20241231", "*.csv"), recursive=True)


def test_breadth_report_writes_every_output(spark, scratch):
    catalog.breadth_report(spark, data_dir("sf0.001"))
    for name in BREADTH_OUTPUTS:
        files = saved_files(scratch, name)
        assert files, name
        with open(files[0], encoding="utf-8") as f:
            assert f.readline().strip(), name


def test_daily_report_writes_both_reports(spark, scratch):
    catalog.daily_report(spark, data_dir("sf0.001"))
    for name in BREADTH_OUTPUTS + LIMIT_OUTPUTS:
        assert saved_files(scratch, name), name


@pytest.mark.parametrize("report, outputs", [("breadth_report", BREADTH_OUTPUTS), ("limit_up_report", LIMIT_OUTPUTS)])
def test_listed_files_hold_the_rows_of_their_queries(spark, scratch, report, outputs):
    base = data_dir("odd")
    listed = {x.output: x for x in getattr(catalog, f"{report}_files")(spark, base).collect()}
    assert set(listed) == set(outputs)
    for name, x in listed.items():
        assert x.file_name == f"{name}_20241231" and x.row_count == getattr(catalog, name)(spark, base).count(), name
    again = getattr(catalog, f"{report}_files")(spark, base).collect()
    assert {x.output: x for x in again} == listed
    # a window before the first quote: every output is saved, without rows
    none = getattr(catalog, f"{report}_files")(spark, base, "20000101", "20000131").collect()
    assert {x.output: x.row_count for x in none} == dict.fromkeys(outputs, 0)
    assert {x.file_name[-8:] for x in none} == {"20000131"}


def test_a_crashed_run_leaves_the_old_report(spark, tmp_path):
    day, folder = dt.date(2024, 1, 2), str(tmp_path)
    with pytest.raises(RS.MissingReport):
        RS.saved_outputs(spark, folder)
    for n in (3, 4):
        with RS.saving(spark, folder, day) as report:
            report.save("x", spark.range(n).withColumn("text", F.lit("two\nlines")))
        with pytest.raises(RuntimeError), RS.saving(spark, folder, day) as report:
            report.save("x", spark.range(100))
            raise RuntimeError("lost")
        assert [tuple(x) for x in RS.saved_outputs(spark, folder).collect()] == [("x", "x_20240102", n)]


def test_consolidation_rerun_overwrites(spark, scratch):
    first = catalog.consolidate_quotes(spark, data_dir("sf0.001")).count()
    second = catalog.consolidate_quotes(spark, data_dir("sf0.001")).count()
    assert first == second > 0


def test_cached_membership_is_built_once(spark, scratch):
    first = spark_rows(catalog.cached_membership(spark, data_dir("sf0.001")))
    files = sorted(glob.glob(os.path.join(scratch, "**", "membership", "*.parquet"), recursive=True))
    stamps = [os.path.getmtime(f) for f in files]
    second = spark_rows(catalog.cached_membership(spark, data_dir("sf0.001")))
    assert_same_rows(first, second)
    assert [os.path.getmtime(f) for f in files] == stamps


def test_sql_append_doubles_on_second_run(spark, scratch):
    base = data_dir("sf0.001")
    url = f"jdbc:derby:{scratch}/db;create=true"
    n = catalog.append_quotes_sql(spark, base, url=url, table="quotes").count()
    catalog.append_quotes_sql(spark, base, url=url, table="quotes")
    stored = spark.read.format("jdbc").option("url", url).option("dbtable", "quotes").load().count()
    assert stored == 2 * n > 0


def test_refresh_rerun_fetches_nothing_new(spark, scratch):
    base = data_dir("sf0.001")
    first = spark_rows(catalog.refresh_quotes(spark, base))
    landed = glob.glob(os.path.join(scratch, "**", "landing", "run_*", "*.csv"), recursive=True)
    assert landed
    second = spark_rows(catalog.refresh_quotes(spark, base))
    assert sorted(glob.glob(os.path.join(scratch, "**", "landing", "run_*", "*.csv"), recursive=True)) == sorted(landed)
    assert_same_rows(first, second)
    # The listing among the inputs knows nothing of what this refresh landed.
    assert catalog.pending_slices(spark, base).count() > 0
