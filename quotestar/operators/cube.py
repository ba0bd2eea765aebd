"""Activity and returns at every level of calendar and sector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.operators.analytics import with_previous

TIME_LEVELS = ["year", "quarter", "month"]
GROUP_LEVELS = ["sector", "industry"]


def _finest(levels: list[str]) -> Column:
    """The finest of ``levels`` that a row of the cube is grouped by, or ``all``."""
    named = F.lit("all")
    for level in levels:
        named = F.when(F.grouping(level) == 0, level).otherwise(named)
    return named


def dashboard_cube(fact: DataFrame, history: DataFrame) -> DataFrame:
    """One row per period (all, year, quarter, month) and group (all, sector, industry) with bars.

    Each bar counts in the sector and industry that ``history`` gives its symbol on that day; bars
    without one form a null group. Bars are first summed per symbol and month, so the levels are
    built from about a twentieth of the rows.
    """
    close, before = F.col("close_price").cast("double"), F.col("prev_close").cast("double")
    bars = with_previous(fact).select(
        "stock_symbol", "calendar_date", "volume", (close * F.col("volume")).alias("traded"),
        (F.try_divide(close, before) - 1).alias("change"))
    periods = history.select("symbol", *GROUP_LEVELS, "valid_from", "valid_to")
    day = F.col("calendar_date")
    held = (F.col("stock_symbol") == F.col("symbol")) & (F.col("valid_from") <= day) & (
        F.col("valid_to").isNull() | (day < F.col("valid_to")))
    monthly = bars.join(periods, held, "left").groupBy(
        "stock_symbol", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"), *GROUP_LEVELS,
    ).agg(F.count(F.lit(1)).alias("bars"), F.sum("volume").alias("volume"), F.sum("traded").alias("traded"),
          F.sum("change").alias("change"), F.count("change").alias("changes"))

    levels = [[F.col(name) for name in TIME_LEVELS[:t] + GROUP_LEVELS[:g]] for t in range(4) for g in range(3)]
    return monthly.groupingSets(levels, *TIME_LEVELS, *GROUP_LEVELS).agg(
        _finest(TIME_LEVELS).alias("time_level"), _finest(GROUP_LEVELS).alias("group_level"),
        F.count_distinct("stock_symbol").alias("stocks"), F.sum("bars").alias("bars"), F.sum("volume").alias("volume"),
        F.sum("traded").alias("traded_value"), F.try_divide(F.sum("change"), F.sum("changes")).alias("mean_return"),
    ).select("time_level", *TIME_LEVELS, "group_level", *GROUP_LEVELS, "stocks", "bars", "volume", "traded_value", "mean_return")
