"""What to request from the quote service again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.symbols import normalise_symbol
from quotestar.operators.extract import latest_archive_bars


def expected_days(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """``symbol`` and ``day`` for every open day on which the symbol was listed, each once.

    Listings without a first day are ignored. The calendar has one row a day and doesn't grow with
    the data; only its first and last open day are read here, to bound listings that still hold.
    """
    open_days = calendar.where("is_open").select("day").distinct()
    first, last = open_days.agg(F.min("day"), F.max("day")).first()
    begin = F.greatest("listed_on", F.lit(first)).alias("begin")
    end = F.least(F.date_sub("delisted_on", 1), F.lit(last)).alias("end")  # the last day, if still listed
    periods = listings.where(F.col("listed_on").isNotNull()).select(normalise_symbol(F.col("symbol")).alias("symbol"), begin, end)
    days = periods.where("begin <= end").select("symbol", F.explode(F.sequence("begin", "end")).alias("day"))
    return days.join(F.broadcast(open_days), "day").select("symbol", "day").distinct()


def refetch_ranges(archive: DataFrame, listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """The fewest date ranges per symbol that cover each expected day without a close, and none with one.

    ``end_date`` is exclusive, as the service takes it. ``empty_days`` of the ``missing_days`` have a bar,
    but no close. Days on which the exchange was closed or the symbol not listed don't split a range.
    """
    bars = latest_archive_bars(archive).select(
        "symbol", F.col("trade_date").alias("day"), (F.col("close").isNull() | F.isnan("close")).alias("empty"))
    days = expected_days(listings, calendar).join(bars, ["symbol", "day"], "left")
    by_day = Window.partitionBy("symbol").orderBy("day")  # at most one row per trading day
    missing = days.withColumn("at", F.row_number().over(by_day)).where("empty is null or empty")
    runs = missing.withColumn("run", F.col("at") - F.row_number().over(by_day)).groupBy("symbol", "run").agg(
        F.min("day").alias("start_date"), F.date_add(F.max("day"), 1).alias("end_date"),
        F.count(F.lit(1)).alias("missing_days"), F.count("empty").alias("empty_days"))
    return runs.drop("run")
