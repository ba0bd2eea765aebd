"""Key resolution for loads that are safe to repeat.

Rules, shared by the table loader and the declarative views of the loaded star:

* a bar (symbol, trade_date): the version from the latest run date wins; within one run date
  the smallest (open, high, low, close, adj_close, volume), ascending, NULLs last;
* a lookup row per symbol: the latest run date wins, then the smallest descriptive text;
* a date gets a key once, after the highest key present when it first arrives; dates arriving
  together are numbered ascending, NULL last. Loading run dates one by one in ascending order
  equals numbering all dates by (first run date, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions.calendar import calendar_parts
from quotestar.functions.ordering import pick_first
from quotestar.operators.landing import staged_bars
from quotestar.operators.star import number_dates
from quotestar.schemas import DATE_DIMENSION_COLUMNS, symbol_column

BAR_ORDER = [("run_date", "desc"), ("open", "asc"), ("high", "asc"), ("low", "asc"),
             ("close", "asc"), ("adj_close", "asc"), ("volume", "asc")]
COMPANY_ORDER = [("run_date", "desc"), ("name", "asc"), ("sector", "asc"), ("industry", "asc")]
INDEX_ORDER = [("run_date", "desc"), ("name", "asc"), ("description", "asc")]
BAR_COLUMNS = ["symbol", "trade_date", "run_date", "open", "high", "low", "close", "adj_close", "volume"]


def latest_bars(staged: DataFrame) -> DataFrame:
    """One version per (symbol, trade_date) with a non-NULL date; NULL symbols group together."""
    bars = staged.where(F.col("trade_date").isNotNull()).select(*BAR_COLUMNS)
    return pick_first(bars, ["symbol", "trade_date"], BAR_ORDER)


def price_series(lines: DataFrame, kind: str) -> DataFrame:
    """The fact of one kind, but for its date keys, once every run date of ``lines`` is loaded.

    ``lines`` are the landed lines of that kind only: bars of the other kind matter to date keys alone.
    """
    return fact_series(staged_bars(lines), kind)


def fact_series(staged: DataFrame, kind: str) -> DataFrame:
    """:func:`price_series` from staged bars of one kind."""
    return latest_bars(staged).select(
        F.col("trade_date").alias("calendar_date"), F.col("symbol").alias(symbol_column(kind)),
        F.col("open").alias("open_price"), F.col("close").alias("close_price"),
        F.col("high").alias("high_price"), F.col("low").alias("low_price"), "volume")


def latest_company(company_info: DataFrame) -> DataFrame:
    rows = company_info.select("symbol", "name", "sector", "industry", "run_date")
    return pick_first(rows, ["symbol"], COMPANY_ORDER)


def latest_index(indices_info: DataFrame) -> DataFrame:
    rows = indices_info.select("symbol", "name", "description", "run_date")
    return pick_first(rows, ["symbol"], INDEX_ORDER)


def first_arrivals(staged: DataFrame) -> DataFrame:
    """Each distinct trade date (NULL once) with the first run date that staged it."""
    return staged.groupBy(F.col("trade_date").alias("calendar_date")).agg(
        F.min("run_date").alias("first_run_date")
    )


def new_date_keys(arrivals: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Keys for dates not in ``existing`` (NULL-safe), after its highest key.

    ``arrivals`` holds calendar_date and first_run_date. Existing keys never change, so a date
    older than every loaded one still gets the next key.
    """
    if existing is not None:
        arrivals = arrivals.join(
            existing.select(F.col("calendar_date").alias("_cd")),
            F.col("calendar_date").eqNullSafe(F.col("_cd")),
            "left_anti",
        )
    return number_dates(arrivals, offset=existing if existing is not None else 0, order=["first_run_date"])


def unloaded(incoming: DataFrame, loaded: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose keys (NULLs equal) match no row of ``loaded``."""
    renamed = loaded.select(*[F.col(k).alias(f"_l_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_l_{k}"))
        cond = c if cond is None else cond & c
    return incoming.join(renamed, cond, "left_anti")


def incremental_star(lines: DataFrame, company_info: DataFrame, indices_info: DataFrame) -> dict[str, DataFrame]:
    """The star an incremental load of every run date produces, as declarative DataFrames.

    Loading run dates one by one in ascending order and this single pass give the same tables:
    keys by (first run date, date), bars and lookups by the rules of this module. Lookups load
    only with a run date of the line tables.
    """
    staged = staged_bars(lines)
    run_dates = lines.select("run_date").distinct()
    dates = calendar_parts(new_date_keys(first_arrivals(staged))).select(*DATE_DIMENSION_COLUMNS)
    keys = F.broadcast(dates.select("date_key", "calendar_date"))
    out = {"date_dimension": dates}
    for kind in ("stock", "index"):
        out[f"{kind}_fact"] = fact_series(staged.where(F.col("kind") == kind), kind).join(keys, "calendar_date")
    comp = latest_company(company_info.join(F.broadcast(run_dates), "run_date", "left_semi"))
    out["stock_dimension"] = comp.select(F.col("symbol").alias("stock_symbol"), F.col("name").alias("company_name"),
                                         "industry", "sector")
    idx = latest_index(indices_info.join(F.broadcast(run_dates), "run_date", "left_semi"))
    out["market_index_dimension"] = idx.select(F.col("symbol").alias("index_symbol"),
                                               F.col("name").alias("index_name"), "description")
    return out
