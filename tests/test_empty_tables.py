"""Jobs that read a few values on the driver also take tables without rows."""

from __future__ import annotations

from quotestar.operators.models import volatility_forecast
from quotestar.operators.portfolio import backtest
from quotestar.operators.refetch import refetch_ranges
from quotestar.sources import tables as src


def test_backtest_refetch_and_forecast_of_nothing_are_empty(spark, small_dir):
    archive, members = src.quote_archive(spark, small_dir), src.watchlist_members(spark, small_dir)
    listings, calendar = src.listings(spark, small_dir), src.trading_calendar(spark, small_dir)
    assert backtest(archive.where("false"), members).count() == 0
    assert backtest(archive, members.where("false")).count() == 0
    assert refetch_ranges(archive, listings, calendar.where("false")).count() == 0
    assert refetch_ranges(archive, listings.where("false"), calendar).count() == 0
    returns = spark.createDataFrame([], "stock_symbol string, calendar_date date, simple_return double")
    assert volatility_forecast(returns).count() == 0
