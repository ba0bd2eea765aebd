"""How the stock fact changed while landings arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.ordering import sort_key
from quotestar.operators.incremental import BAR_ORDER
from quotestar.operators.landing import landing_validity, typed_lines

BAR = ["symbol", "trade_date"]
VERSION = ["run_date", "open", "high", "low", "close", "adj_close", "volume"]


def periods_in_force(stock_lines: DataFrame) -> DataFrame:
    """Each distinct version of a bar with the unbroken periods in which some landing held it.

    A landing holds from its arrival to that of the file's next landing, good or bad. Equal bars of
    several watchlists are one version; their periods merge where they touch.
    """
    typed = typed_lines(stock_lines)
    following = F.lead("landed_at").over(Window.partitionBy("file_name").orderBy("landed_at"))
    landings = landing_validity(typed).withColumn("until", following).where("all_valid")
    held = typed.where(F.col("trade_date").isNotNull()).join(
        landings.select("file_name", "landed_at", "until"), ["file_name", "landed_at"])
    held = held.select(*BAR, *VERSION, F.col("landed_at").alias("since"), "until").distinct()
    earlier = Window.partitionBy(*BAR, *VERSION).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.max(F.col("until").isNull()).over(earlier), F.lit(False))
    apart = ~open_before & F.coalesce(F.col("since") > F.max("until").over(earlier), F.lit(True))
    held = held.withColumn("apart", apart.cast("int"))
    period = F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    return held.withColumn("period", period).groupBy(*BAR, *VERSION, "period").agg(
        F.min("since").alias("since"),
        F.when(~F.max(F.col("until").isNull()), F.max("until")).alias("until")).drop("period")


def stock_fact_history(stock_lines: DataFrame) -> DataFrame:
    """One row per longest period in which the loaded stock fact had the same values for a bar.

    At each moment a bar's versions in force began or ended, the load's rule picks one of them; a
    row ends where the values picked change or no version is left. A bar has as many versions as it
    was corrected, so the moments of one bar meet few periods.
    """
    periods = periods_in_force(stock_lines)
    moments = periods.select(*BAR, F.explode(F.array("since", "until")).alias("moment")).distinct().where(
        F.col("moment").isNotNull())
    moment, held = moments.alias("m"), periods.alias("p")
    same_bar = F.col("m.symbol").eqNullSafe(F.col("p.symbol")) & (F.col("m.trade_date") == F.col("p.trade_date"))
    in_force = (F.col("p.since") <= F.col("m.moment")) & (F.col("p.until").isNull() | (F.col("m.moment") < F.col("p.until")))
    found = moment.join(held, same_bar & in_force, "left").select(
        "m.*", *[f"p.{name}" for name in VERSION], F.col("p.since").isNotNull().alias("present"))
    values = F.struct(F.col("open").alias("open_price"), F.col("close").alias("close_price"),
                      F.col("high").alias("high_price"), F.col("low").alias("low_price"), "volume")
    picked = found.groupBy(*BAR, "moment").agg(F.min_by(
        F.when(F.col("present"), values), sort_key(found, BAR_ORDER)).alias("bar"))
    by_time = Window.partitionBy(*BAR).orderBy("moment")
    changed = ~F.col("bar").eqNullSafe(F.lag("bar").over(by_time))
    states = picked.withColumn("changed", changed).where("changed").withColumn("valid_to", F.lead("moment").over(by_time))
    return states.where(F.col("bar").isNotNull()).select(
        F.col("symbol").alias("stock_symbol"), F.col("trade_date").alias("calendar_date"),
        F.row_number().over(by_time).alias("version"), F.col("moment").alias("valid_from"), "valid_to", "bar.*")
