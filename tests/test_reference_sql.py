"""Each job with reference SQL returns exactly the rows its SQL states, on two sets of tables."""

from __future__ import annotations

import pytest

from quotestar.plans import analytics_jobs, archive_jobs, audit_jobs, star_jobs
from quotestar.plans.reference_sql import reference_sql
from tests.compare import assert_same_bag, duckdb_rows

JOBS = {
    **{n: getattr(star_jobs, n) for n in (
        "extract_week_bars", "stage_run_date", "populate_star_append", "upsert_star_incremental",
        "distinct_trade_dates", "date_dimension", "stock_dimension", "market_index_dimension",
        "market_index_fact", "assign_date_keys", "latest_company_per_symbol", "latest_bar_per_key",
        "unloaded_bars", "stock_star_view", "index_star_view", "seed_lookup_files",
        "refresh_star_view", "load_audit_log")},
    **{n: getattr(audit_jobs, n) for n in (
        "cast_bar_lines", "current_landed_lines", "fact_key_violations", "dimension_key_violations",
        "orphan_fact_symbols", "landed_file_inventory", "repeated_bar_lines", "conflicting_bar_versions",
        "missed_run_weeks", "quarantined_landings", "load_reconciliation", "retried_landing_diffs",
        "watchlist_coverage_gaps", "watchlist_weekly_performance")},
    **{n: getattr(archive_jobs, n) for n in (
        "ohlc_sanity_violations", "missing_trading_days", "stale_close_runs", "current_watchlists",
        "check_lookup_widths", "trailing_window_bars", "watchlist_bar_scan", "archive_latest_bars",
        "symbol_coverage", "watchlist_symbol_popularity", "lookup_change_history",
        "adjustment_factor_changes", "plan_refetch")},
    **{n: getattr(analytics_jobs, n) for n in (
        "daily_returns", "weekly_bars", "monthly_index_bars", "moving_average_close", "rolling_volatility",
        "sector_daily_volume", "sector_equal_weight_return", "top_movers_per_day", "weekly_vwap_proxy",
        "opening_gaps", "rolling_52_week_range", "advance_decline",
        "watchlist_value_at_risk", "stock_benchmark_index", "adjusted_price_history", "dashboard_cube",
        "watchlist_backtest")},
}
SQL = reference_sql()


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    got = [tuple(r) for r in JOBS[name](spark, data_dir).collect()]
    assert_same_bag(got, duckdb_rows(data_dir, SQL[name]), name)
