"""Each catalog query equals its reference SQL on three table sets."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows
from tickwise.plans import catalog
from tickwise.plans import catalog_sql as Q
from tickwise.plans import history_sql as H

CASES = {
    "quarantined_quote_rows": Q.QUARANTINED_QUOTE_ROWS_SQL,
    "consolidated_quotes": Q.CONSOLIDATE_QUOTES_SQL,
    "prepared_quotes": Q.PREPARED_QUOTES_SQL,
    "price_direction": Q.PRICE_DIRECTION_SQL,
    "market_breadth": Q.MARKET_BREADTH_SQL,
    "breadth_revisions": Q.BREADTH_REVISIONS_SQL,
    "breadth_indicators": H.BREADTH_INDICATORS_SQL,
    "industry_index": H.INDUSTRY_INDEX_SQL,
    "limit_up_report_history": H.LIMIT_UP_REPORT_HISTORY_SQL,
    "shared_limit_ups": H.SHARED_LIMIT_UPS_SQL,
    "index_breadth": Q.INDEX_BREADTH_SQL,
    "industry_breadth": Q.INDUSTRY_BREADTH_SQL,
    "industry_totals": Q.INDUSTRY_TOTALS_SQL,
    "single_industry_breadth": Q.SINGLE_INDUSTRY_BREADTH_SQL,
    "board_breadth": Q.BOARD_BREADTH_SQL,
    "trading_days": Q.TRADING_DAYS_SQL,
    "industry_list": Q.INDUSTRY_LIST_SQL,
    "latest_snapshots": Q.LATEST_SNAPSHOTS_SQL,
    "snapshot_breadth": Q.SNAPSHOT_BREADTH_SQL,
    "special_treatment_codes": Q.SPECIAL_TREATMENT_CODES_SQL,
    "unlisted_quote_codes": Q.UNLISTED_QUOTE_CODES_SQL,
    "limit_up_rows": Q.LIMIT_UP_ROWS_SQL,
    "broken_limits": Q.BROKEN_LIMITS_SQL,
    "limit_ups_per_code": Q.LIMIT_UPS_PER_CODE_SQL,
    "single_limit_ups": Q.SINGLE_LIMIT_UPS_SQL,
    "streak_rows": Q.STREAK_ROWS_SQL,
    "limit_up_streaks": Q.LIMIT_UP_STREAKS_SQL,
    "streak_ladder": Q.STREAK_LADDER_SQL,
    "limit_up_follow_through": Q.LIMIT_UP_FOLLOW_THROUGH_SQL,
    "daily_limit_summary": Q.DAILY_LIMIT_SUMMARY_SQL,
    "limit_ups_per_industry": Q.LIMIT_UPS_PER_INDUSTRY_SQL,
    "single_limit_ups_per_industry": Q.SINGLE_LIMIT_UPS_PER_INDUSTRY_SQL,
    "streak_days_per_industry": Q.STREAK_DAYS_PER_INDUSTRY_SQL,
    "slice_manifest": Q.SLICE_MANIFEST_SQL,
    "stray_files": Q.STRAY_FILES_SQL,
    "run_windows": Q.RUN_WINDOWS_SQL,
    "refresh_plan": Q.REFRESH_PLAN_SQL,
    "pending_slices": Q.PENDING_SLICES_SQL,
    "missing_codes": Q.MISSING_CODES_SQL,
    "extracted_rows": Q.EXTRACTED_ROWS_SQL,
    "restated_quotes": Q.RESTATED_QUOTES_SQL,
    "duplicate_landings": Q.DUPLICATE_LANDINGS_SQL,
    "slice_code_mismatches": Q.SLICE_CODE_MISMATCHES_SQL,
    "instrument_activity": Q.INSTRUMENT_ACTIVITY_SQL,
    "coverage_gaps": Q.COVERAGE_GAPS_SQL,
    "suspension_spells": Q.SUSPENSION_SPELLS_SQL,
    "late_slices": Q.LATE_SLICES_SQL,
    "unloaded_slices": Q.UNLOADED_SLICES_SQL,
    "superseded_slices": Q.SUPERSEDED_SLICES_SQL,
    "run_summary": Q.RUN_SUMMARY_SQL,
    "quote_snapshot_mismatch": Q.QUOTE_SNAPSHOT_MISMATCH_SQL,
    "restart_summary": Q.RESTART_SUMMARY_SQL,
    "run_plan_audit": Q.RUN_PLAN_AUDIT_SQL,
}

SETS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("table_set", SETS)
def test_query_matches_reference_sql(spark, name, table_set):
    base = data_dir(table_set)
    actual = spark_rows(getattr(catalog, name)(spark, base))
    expected = duck_rows(base, CASES[name])
    assert_same_rows(actual, expected)
