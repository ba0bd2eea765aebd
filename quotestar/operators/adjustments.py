"""Prices made comparable across the dividends and splits that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.symbols import normalise_symbol


def actions_in_force(actions: DataFrame) -> DataFrame:
    """The last announcement of each dividend and split with a date; those called off are left out.

    Of announcements equal in symbol, kind and ex_date the latest counts, then the highest action_id.
    """
    dated = actions.where(F.col("kind").isin("dividend", "split") & F.col("ex_date").isNotNull())
    last = F.max(F.struct("announced_at", "action_id", "value"))["value"].alias("value")
    known = dated.groupBy(normalise_symbol(F.col("symbol")).alias("symbol"), "kind", "ex_date").agg(last)
    return known.where((F.col("value") > 0) & (F.col("value") < float("inf")))


def adjusted_history(fact: DataFrame, actions: DataFrame) -> DataFrame:
    """Every bar with its prices and volume in terms of the symbol's last bar.

    A split into ``value`` shares divides earlier prices by ``value``. A dividend takes from them the
    share of the close before ``ex_date`` that it paid out; without such a close, or if it paid out all of
    it, it changes nothing. ``factor`` is the product over the actions after the bar. Bars and actions of
    a symbol lie in one time line, so both steps share a single shuffle; a symbol has one bar a day.
    """
    bars = fact.where(F.col("stock_symbol").isNotNull()).select(
        "stock_symbol", "calendar_date", F.lit(1).alias("is_bar"),
        "open_price", "high_price", "low_price", "close_price", "volume")
    events = actions_in_force(actions).select(
        F.col("symbol").alias("stock_symbol"), F.col("ex_date").alias("calendar_date"), F.lit(0).alias("is_bar"), "kind", "value")
    line = bars.unionByName(events, allowMissingColumns=True)

    symbol = Window.partitionBy("stock_symbol")
    so_far = symbol.orderBy("calendar_date", "is_bar").rowsBetween(Window.unboundedPreceding, 0)
    close = F.last(F.when(F.col("close_price") > 0, F.col("close_price")), ignorenulls=True).over(so_far)
    last_bar = F.max(F.when(F.col("is_bar") == 1, F.col("calendar_date"))).over(symbol)
    line = line.withColumns({"close_before": close.cast("double"), "last_bar": last_bar})

    effect = F.when(F.col("kind") == "split", 1 / F.col("value")).otherwise(1 - F.col("value") / F.col("close_before"))
    counts = (F.col("is_bar") == 0) & (F.col("calendar_date") <= F.col("last_bar")) & (effect > 0)
    line = line.withColumn("effect", F.when(counts, effect))
    # Newest first, and on one day the bar before the actions, since prices of an ex_date already show them.
    after = symbol.orderBy(F.desc("calendar_date"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, 0)
    splits = F.when(F.col("kind") == "split", F.col("effect"))
    line = line.withColumns({"factor": F.coalesce(F.product("effect").over(after), F.lit(1.0)),
                             "split_factor": F.coalesce(F.product(splits).over(after), F.lit(1.0))})
    return line.where("is_bar = 1").select(
        "stock_symbol", "calendar_date", "close_price", "factor",
        *((F.col(f"{name}_price").cast("double") * F.col("factor")).alias(f"adj_{name}") for name in ("open", "high", "low", "close")),
        (F.col("volume").cast("double") / F.col("split_factor")).alias("adj_volume"))
