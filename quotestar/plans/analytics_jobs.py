"""Dashboard analytics over the incrementally loaded star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestar.operators import analytics as an
from quotestar.operators import models
from quotestar.operators.adjustments import adjusted_history
from quotestar.operators.cube import dashboard_cube as cube
from quotestar.operators.extract import latest_archive_bars
from quotestar.operators.portfolio import backtest
from quotestar.operators.quality import current_watchlists, lookup_history
from quotestar.plans.star_jobs import incremental_views, new_warehouse, price_series
from quotestar.plans.warehouse import save_by_date_key
from quotestar.schemas import symbol_column
from quotestar.session import apply_conf, written
from quotestar.sources import tables as src

DEFAULT_INDEX = "^AAD"


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_returns(price_series(spark, data_dir))


def _index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_returns(price_series(spark, data_dir, "index"), "index_symbol")


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_views(spark, data_dir)["stock_dimension"]


def stock_benchmark_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market index that each stock follows most closely, from returns stored by date key."""
    views, wh = incremental_views(spark, data_dir), new_warehouse(spark, "benchmarks")
    returns = {f"{kind}_returns": written(an.dated_returns(views[f"{kind}_fact"], symbol_column(kind)), f"{kind}-returns")
               for kind in ("stock", "index")}
    stored = save_by_date_key(spark, returns, wh.database, wh.path("by_date_key"))
    return an.benchmark_index(stored["stock_returns"], stored["index_returns"])


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir)


def sector_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's daily return relative to its sector's."""
    return an.sector_relative_strength(_returns(spark, data_dir), _companies(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived symbol's total return over a week, month, quarter, year and year to date."""
    return an.period_returns(latest_archive_bars(src.quote_archive(spark, data_dir)))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.weekly_bars(price_series(spark, data_dir))


def monthly_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.monthly_bars(price_series(spark, data_dir, "index"))


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.moving_average(price_series(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.rolling_volatility(price_series(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.max_drawdown(price_series(spark, data_dir))


def sector_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.sector_daily_volume(price_series(spark, data_dir), _companies(spark, data_dir))


def sector_equal_weight_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.sector_equal_weight_return(_returns(spark, data_dir), _companies(spark, data_dir))


def top_movers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_movers(_returns(spark, data_dir))


def stock_beta_to_index(spark: SparkSession, data_dir: str, index_symbol: str = DEFAULT_INDEX) -> DataFrame:
    return an.beta_to_index(_returns(spark, data_dir), _index_returns(spark, data_dir), index_symbol)


def index_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = _index_returns(spark, data_dir)
    # The index list is small and does not grow with the data (one lookup row per index).
    symbols = sorted(r.index_symbol for r in returns.select("index_symbol").distinct().collect()
                     if r.index_symbol is not None)
    return an.return_correlations(returns, symbols)


def weekly_vwap_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.weekly_vwap(price_series(spark, data_dir))


def opening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.opening_gaps(price_series(spark, data_dir))


def rolling_52_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.rolling_range(price_series(spark, data_dir))


def advance_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.advance_decline(_returns(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.ewma_volatility(_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.return_quantiles(_returns(spark, data_dir))


def return_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    return models.return_profile_clusters(_returns(spark, data_dir), k=k, seed=seed)


def bad_tick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return models.bad_tick_scores(src.bar_lines(spark, data_dir, "stock"), src.quote_archive(spark, data_dir))


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each watchlist's present stocks, held in equal weights over their whole history."""
    stocks = current_watchlists(src.watchlist_members(spark, data_dir)).where("kind = 'stock'")
    return an.watchlist_risk(_returns(spark, data_dir), stocks)


def adjusted_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock series with prices and volumes adjusted for later splits and dividends."""
    return adjusted_history(price_series(spark, data_dir), src.corporate_actions(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and returns by period and sector, each stock in the sector it had then."""
    return cube(price_series(spark, data_dir), lookup_history(src.company_info(spark, data_dir)))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's expected volatility over the next five trading days."""
    return models.volatility_forecast(_returns(spark, data_dir))


def watchlist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each watchlist would have earned, rebalanced monthly to equal weights."""
    apply_conf(spark)
    return backtest(src.quote_archive(spark, data_dir), src.watchlist_members(spark, data_dir))
