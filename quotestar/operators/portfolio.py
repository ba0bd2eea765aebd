"""Watchlists as portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.symbols import active_members_at
from quotestar.operators.extract import latest_archive_bars
from quotestar.session import written


def monthly_prices(archive: DataFrame) -> DataFrame:
    """Per symbol and month with usable bars: the first bar's day and price, and the last price."""
    price = F.col("adj_close")
    bars = latest_archive_bars(archive).where((price > 0) & (price < float("inf")) & F.col("trade_date").isNotNull())
    return bars.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(
        F.min("trade_date").alias("first_day"), F.min_by("adj_close", "trade_date").alias("first_price"),
        F.max_by("adj_close", "trade_date").alias("last_price"))


def backtest(archive: DataFrame, members: DataFrame) -> DataFrame:
    """Value of each watchlist on the first trading day of every month, 100 on the first day it holds a stock.

    On each such day the whole value goes in equal parts into the watchlist's active stocks with a
    price that day, or stays cash without any. A part moves with the adjusted close up to the next
    such day, at its last known price if there is none. Those days are few (one a month) and known to
    the driver; a part's growth comes from one row per symbol and month.
    """
    spark = archive.sparkSession
    prices = written(monthly_prices(archive), "monthly-prices")
    starts = sorted(row.day for row in prices.groupBy("month").agg(F.min("first_day").alias("day")).collect())
    days = spark.createDataFrame(list(enumerate(starts)), "period int, rebalanced_on date")
    dated = prices.join(F.broadcast(days.withColumn("month", F.trunc("rebalanced_on", "month"))), "month")

    following = Window.partitionBy("symbol").orderBy("period")
    on_start = F.when(F.col("first_day") == F.col("rebalanced_on"), F.col("first_price"))
    dated = dated.withColumn("price", on_start)
    next_price = F.when(F.lead("period").over(following) == F.col("period") + 1, F.lead("price").over(following))
    growth = F.coalesce(next_price, F.col("last_price")) / F.col("price")
    parts = dated.withColumn("growth", growth).where(F.col("price").isNotNull()).select(
        "symbol", F.col("rebalanced_on").alias("run_date"), "period", "growth")

    active = active_members_at(members.where("kind = 'stock'"), starts or ["1970-01-01"])  # no prices, no parts
    held = active.join(parts, ["symbol", "run_date"]).groupBy("watchlist_id", "period").agg(
        F.count(F.lit(1)).alias("holdings"), F.avg("growth").alias("growth"))
    by_period = Window.partitionBy("watchlist_id").orderBy("period")  # one row a month
    until = F.coalesce(F.lead("period").over(by_period), F.lit(len(starts))) - 1
    held = held.withColumn("until", until).select(  # months in cash follow the last one with stocks
        "watchlist_id", "holdings", "growth", F.posexplode(F.sequence("period", "until")).alias("cash", "period"))
    held = held.withColumns({name: F.when(F.col("cash") == 0, F.col(name)).otherwise(F.lit(kept))
                             for name, kept in (("holdings", 0), ("growth", 1.0))})
    grown = F.product("growth").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    return held.select(
        "watchlist_id", "period", "holdings", (100 * F.coalesce(grown, F.lit(1.0))).alias("value"),
        (F.lag("growth").over(by_period) - 1).alias("month_return"),
    ).join(F.broadcast(days), "period").select("watchlist_id", "rebalanced_on", "holdings", "value", "month_return")
