"""Extraction from the bar archive: point-in-time views, trailing windows and watchlist scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions.calendar import batch_bounds, in_window, to_date
from quotestar.functions.ordering import pick_first
from quotestar.functions.symbols import active_members, active_members_at, clean_members
from quotestar.schemas import PRICE_FIELDS

ARCHIVE_ORDER = [("fetched_at", "desc")] + [(c, "asc") for c in PRICE_FIELDS] + [("volume", "asc")]


def latest_archive_bars(archive: DataFrame) -> DataFrame:
    """One current version per (symbol, trade_date): latest fetched_at, then smallest prices.

    NaN sorts after every number and NULL after NaN, so both lose ties; exact repeats are one.
    """
    return pick_first(archive, ["symbol", "trade_date"], ARCHIVE_ORDER)


def trailing_window(bars: DataFrame, run_date: str | dt.date, days_back: int = 7,
                    column: str = "trade_date") -> DataFrame:
    """Bars with run_date - days_back <= date < run_date; the filter reaches the Parquet scan."""
    return bars.where(in_window(F.col(column), run_date, days_back))


def as_known_before(archive: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The archive as the quote service knew it at the start of ``run_date``."""
    start = dt.datetime.combine(to_date(run_date), dt.time())
    return archive.where(F.col("fetched_at") < F.lit(start).cast("timestamp_ntz"))


def watchlist_scan(archive: DataFrame, members: DataFrame) -> DataFrame:
    """Archive rows of every symbol any watchlist follows, tagged with the member kind.

    One parallel scan of the archive joined to the distinct (symbol, kind) pairs, which are few
    (bounded by the number of listed symbols), instead of one request per symbol.
    """
    followed = clean_members(members).select("symbol", "kind").distinct()
    return archive.join(followed, "symbol", "inner").select("kind", *archive.columns)


def extract_week(archive: DataFrame, members: DataFrame, run_date: str | dt.date,
                 days_back: int = 7) -> DataFrame:
    """Each active watchlist member's bars for the window before ``run_date``.

    Uses the latest fetch before the run date (later fetches are invisible). Members without
    bars give no rows.
    """
    visible = trailing_window(as_known_before(archive, run_date), run_date, days_back)
    bars = latest_archive_bars(visible)
    active = active_members(members, to_date(run_date))
    return active.join(bars, "symbol", "inner").select(
        "watchlist_id", "kind", "symbol", "trade_date", *PRICE_FIELDS, "volume"
    )


def extract_again(archive: DataFrame, members: DataFrame, files: DataFrame) -> DataFrame:
    """The week before each file's run date for the file's active members, as the archive has it now.

    ``files`` holds watchlist_id and run_date, ``members`` one kind. Unlike :func:`extract_week`,
    later fetches count, since they may hold what the file lacked.
    """
    active = active_members_at(members.join(files.select("watchlist_id", "run_date"), "watchlist_id"))
    days = F.explode(F.sequence(F.date_sub("run_date", 7), F.date_sub("run_date", 1)))
    wanted = active.withColumn("trade_date", days)
    return wanted.join(latest_archive_bars(archive), ["symbol", "trade_date"]).select(
        "run_date", "watchlist_id", "kind", "symbol", "trade_date", *PRICE_FIELDS, "volume")


def extract_weeks(archive: DataFrame, members: DataFrame, run_dates: list[dt.date],
                  days_back: int = 7) -> DataFrame:
    """:func:`extract_week` for many run dates in one pass, with a ``run_date`` column.

    Windows may overlap: a bar then comes once for each run date that it lies before, each time as the
    archive knew it at that run date. Bars meet their windows by trade date.
    """
    runs = archive.sparkSession.createDataFrame([(day,) for day in run_dates], "run_date date")
    days = F.explode(F.sequence(F.date_sub("run_date", days_back), F.date_sub("run_date", 1)))
    windows = F.broadcast(runs.select("run_date", days.alias("trade_date")))  # a row per run date and day
    first, last = batch_bounds(min(run_dates), days_back)[0], max(run_dates)
    bars = archive.where((F.col("trade_date") >= F.lit(first)) & (F.col("trade_date") < F.lit(last)))
    bars = bars.join(windows, "trade_date").where(F.col("fetched_at") < F.col("run_date").cast("timestamp_ntz"))
    latest = pick_first(bars, ["symbol", "trade_date", "run_date"], ARCHIVE_ORDER)
    active = active_members_at(members, run_dates)
    return active.join(latest, ["symbol", "run_date"], "inner").select(
        "run_date", "watchlist_id", "kind", "symbol", "trade_date", *PRICE_FIELDS, "volume"
    )
