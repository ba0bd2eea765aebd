"""Star schema: the shared date dimension, the two symbol dimensions and the two price facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.calendar import calendar_parts
from quotestar.schemas import DATE_DIMENSION_COLUMNS, symbol_column


def distinct_dates(bars: DataFrame, column: str = "trade_date") -> DataFrame:
    """Distinct trade dates of a bar table, a NULL date counted once."""
    return bars.select(F.col(column).alias("calendar_date")).distinct()


def union_dates(*bars: DataFrame) -> DataFrame:
    """Distinct dates over several bar tables (one aggregate over the union, not one per side)."""
    out = None
    for b in bars:
        d = b.select(F.col("trade_date").alias("calendar_date"))
        out = d if out is None else out.unionByName(d)
    return out.distinct()


def number_dates(dates: DataFrame, offset: DataFrame | int = 0, order: list[str] | None = None) -> DataFrame:
    """Give each date row a key: offset + 1, 2, ... by ``order`` (default date ascending, NULL last).

    The window has no partition and runs in one task, which is safe because it only ever sees
    distinct dates: at most one row per calendar day, a few thousand per decade.
    """
    order_cols = [F.col(c).asc_nulls_last() for c in (order or [])] + [F.col("calendar_date").asc_nulls_last()]
    keyed = dates.withColumn("_rn", F.row_number().over(Window.orderBy(*order_cols)))
    if not isinstance(offset, int):
        offset = max_key(offset)
    return keyed.withColumn("date_key", (F.col("_rn") + F.lit(offset)).cast("int")).drop("_rn")


def max_key(dates: DataFrame) -> int:
    """Highest date_key of a date dimension (0 when empty): one scalar to the driver."""
    return int(dates.agg(F.coalesce(F.max("date_key"), F.lit(0))).first()[0])


def date_dimension(*bars: DataFrame) -> DataFrame:
    """Date dimension of one transform: distinct dates of all feeds, keyed and with parts."""
    keyed = number_dates(union_dates(*bars))
    return calendar_parts(keyed).select(*DATE_DIMENSION_COLUMNS)


def stock_dimension(company_info: DataFrame) -> DataFrame:
    """Whole-row distinct company lookup, renamed; industry comes before sector."""
    return company_info.select(
        F.col("symbol").alias("stock_symbol"),
        F.col("name").alias("company_name"),
        "industry",
        "sector",
    ).distinct()


def market_index_dimension(indices_info: DataFrame) -> DataFrame:
    """Whole-row distinct index lookup, renamed."""
    return indices_info.select(
        F.col("symbol").alias("index_symbol"), F.col("name").alias("index_name"), "description"
    ).distinct()


def fact_columns(bars: DataFrame, kind: str) -> DataFrame:
    """Rename and reorder to open, close, high, low; adjusted close is dropped."""
    return bars.select(
        "date_key",
        F.col("symbol").alias(symbol_column(kind)),
        F.col("open").alias("open_price"),
        F.col("close").alias("close_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        "volume",
        *[c for c in ("calendar_date",) if c in bars.columns],
    )


def price_fact(bars: DataFrame, dates: DataFrame, kind: str, keep_date: bool = False) -> DataFrame:
    """Each bar joined to every date row of its date: NULL dates drop out, repeats stay.

    The date dimension is broadcast: its size is bounded by the calendar (one row per day and
    transform), never by the number of bars.
    """
    d = F.broadcast(dates.select("date_key", F.col("calendar_date").alias("_cd")))
    joined = bars.join(d, bars["trade_date"] == d["_cd"], "inner").withColumn("calendar_date", F.col("_cd"))
    out = fact_columns(joined, kind)
    return out if keep_date else out.drop("calendar_date")
