"""Physical plans: filters reach the scan, dimensions are broadcast, no
Python UDF runs in the analytics, and limit-up windows share one exchange."""

from __future__ import annotations

import contextlib
import io
import re

from tests.conftest import data_dir
from tickwise.operators.revisions import version_changes
from tickwise.plans import catalog
from tickwise.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_breadth_plan_pushes_window_and_broadcasts_labels(spark):
    plan = plan_of(catalog.market_breadth(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(trade_date", plan)
    assert "BroadcastExchange" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(catalog.market_breadth(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    quote_scan = [s for s in schemas if "trade_date" in s][0]
    assert "loaded_at" not in quote_scan and "run_id" not in quote_scan


def test_limit_windows_share_one_exchange_on_code(spark):
    plan = plan_of(catalog.streak_rows(spark, data_dir("sf0.001")))
    assert "Window" in plan
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any("hashpartitioning(code" in line for line in exchanges)
    assert not any("run_key" in line for line in exchanges)
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_python_in_any_analytic_query(spark):
    for name in ["industry_breadth", "limit_up_streaks", "coverage_gaps", "late_slices", "restated_quotes"]:
        plan = plan_of(getattr(catalog, name)(spark, data_dir("sf0.001")))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_missing_start_is_thirty_days_before_the_end(spark):
    base = data_dir("sf0.001")
    given = sorted(catalog.trading_days(spark, base, start="20241115", end="20241215").collect())
    assert given and sorted(catalog.trading_days(spark, base, start=None, end="20241215").collect()) == given


def below_last_exchange(df) -> str:
    """What a task does with the rows it reads, in a plan with one scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" in plan
    return plan.rpartition("Exchange")[2]


def test_consolidation_sorts_no_rows_where_it_reads_them(spark):
    quotes = catalog.consolidated_quotes(spark, data_dir("sf0.001"))
    assert not re.search("Aggregate|Sort", below_last_exchange(quotes))
    # one shuffle: the aggregate uses the rows as they were dealt out
    assert quotes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_versions_are_compared_after_one_shuffle(spark):
    assert not re.search("Aggregate|Expand", below_last_exchange(catalog.restated_quotes(spark, data_dir("sf0.001"))))


def test_copies_are_counted_after_one_shuffle(spark):
    assert "Aggregate" not in below_last_exchange(catalog.duplicate_landings(spark, data_dir("sf0.001")))


def test_revisions_sort_no_rows_where_they_are_read(spark):
    rows = read_table(spark, data_dir("sf0.001"), "quote_rows")
    assert not re.search("Aggregate|Sort", below_last_exchange(version_changes(rows)))


def test_landed_rows_are_reduced_to_paths_before_they_meet_the_listing(spark):
    plan = catalog.unloaded_slices(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan.partition("Union")[2]


def test_windows_over_a_codes_days_keep_all_shuffle_partitions(spark):
    plan = catalog.suspension_spells(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
