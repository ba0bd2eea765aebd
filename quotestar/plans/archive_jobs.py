"""Jobs over the bar archive, the watchlists and the lookup files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestar.functions.calendar import to_date
from quotestar.operators import extract, quality
from quotestar.operators.audits import heavy_volume_symbols
from quotestar.operators.refetch import refetch_ranges
from quotestar.session import apply_conf
from quotestar.sources import tables as src

DEFAULT_RUN_DATE = "2020-01-05"


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return src.quote_archive(spark, data_dir)


def trailing_window_bars(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                         days_back: int = 7) -> DataFrame:
    """Archive rows dated in the seven days before the run date (end exclusive), all versions."""
    return extract.trailing_window(_archive(spark, data_dir), to_date(run_date), days_back)


def watchlist_bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.watchlist_scan(_archive(spark, data_dir), src.watchlist_members(spark, data_dir))


def archive_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.latest_archive_bars(_archive(spark, data_dir))


def ohlc_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ohlc_violations(_archive(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_trading_days(_archive(spark, data_dir))


def stale_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stale_close_runs(_archive(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_coverage(_archive(spark, data_dir))


def adjustment_factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.adjustment_changes(_archive(spark, data_dir))


def approx_heavy_volume_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_volume_symbols(_archive(spark, data_dir))


def current_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return quality.current_watchlists(src.watchlist_members(spark, data_dir))


def watchlist_symbol_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return quality.symbol_popularity(src.watchlist_members(spark, data_dir))


def check_lookup_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return quality.lookup_widths(src.company_info(spark, data_dir), src.indices_info(spark, data_dir))


def lookup_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return quality.lookup_history(src.company_info(spark, data_dir))


def plan_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges to request again, since the archive lacks closes of listed stocks there."""
    return refetch_ranges(_archive(spark, data_dir), src.listings(spark, data_dir), src.trading_calendar(spark, data_dir))
