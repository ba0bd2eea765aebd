"""Data-quality checks of the bar archive, the lookups and the watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.casting import width_problems
from quotestar.functions.ordering import pick_first
from quotestar.functions.symbols import clean_members
from quotestar.operators.extract import latest_archive_bars
from quotestar.schemas import DIMENSION_WIDTHS, PRICE_FIELDS


def _lt(a, b):
    """a < b, false whenever either side is NULL or NaN."""
    return F.coalesce((a < b) & ~F.isnan(a) & ~F.isnan(b), F.lit(False))


def ohlc_violations(archive: DataFrame) -> DataFrame:
    """One row per archive row and bar-shape rule it breaks (repeats kept)."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    prices = [F.col(x) for x in PRICE_FIELDS]
    missing = [p.isNull() | F.isnan(p) for p in prices]
    rules = [
        ("empty_bar", _all(missing)),
        ("high_below_low", _lt(h, l)),
        ("open_outside_range", _lt(o, l) | _lt(h, o)),
        ("close_outside_range", _lt(c, l) | _lt(h, c)),
        ("nonpositive_price", _any([F.coalesce((p <= 0) & ~F.isnan(p), F.lit(False)) for p in prices])),
        ("zero_volume", F.coalesce(F.col("volume") == 0, F.lit(False))),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        archive.select("symbol", "trade_date", "fetched_at", F.explode(broken).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def trading_day_index(archive: DataFrame) -> DataFrame:
    """Every date any symbol traded, numbered 1, 2, ... (bounded by the calendar)."""
    days = archive.select("trade_date").where(F.col("trade_date").isNotNull()).distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("trade_date")))


def missing_trading_days(archive: DataFrame) -> DataFrame:
    """Trading days strictly inside each symbol's span on which it has no row at all.

    Each pair of consecutive bar days of a symbol expands only the trading days between them,
    so the work is proportional to the gaps found, never symbols x calendar.
    """
    idx = trading_day_index(archive)
    present = archive.select("symbol", "trade_date").where(F.col("trade_date").isNotNull()).distinct()
    numbered = present.join(F.broadcast(idx), "trade_date")
    w = Window.partitionBy("symbol").orderBy("day_no")
    gaps = numbered.withColumn("prev_no", F.lag("day_no").over(w)).where(
        F.col("day_no") - F.col("prev_no") > 1
    )
    missing = gaps.select("symbol", F.explode(F.sequence(F.col("prev_no") + 1, F.col("day_no") - 1)).alias("day_no"))
    return missing.join(F.broadcast(idx), "day_no").select("symbol", "trade_date")


def stale_close_runs(archive: DataFrame, min_bars: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_bars`` consecutive current bars with an equal close."""
    bars = latest_archive_bars(archive).select("symbol", "trade_date", "close")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close").over(w)
    same = F.coalesce((F.col("close") == prev) & ~F.isnan(F.col("close")) & ~F.isnan(prev), F.lit(False))
    runs = bars.withColumn("_new", (~same).cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.groupBy("symbol", "_run")
        .agg(F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"),
             F.count(F.lit(1)).alias("bars"), F.first("close").alias("close"))
        .where((F.col("bars") >= min_bars) & F.col("close").isNotNull() & ~F.isnan("close"))
        .select("symbol", "start_date", "end_date", "bars", "close")
    )


def symbol_coverage(archive: DataFrame) -> DataFrame:
    """Listing span and bar counts per archived symbol."""
    spans = archive.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.countDistinct("trade_date").alias("bars"), F.count(F.lit(1)).alias("rows"),
    )
    latest = latest_archive_bars(archive)
    empty = latest.groupBy("symbol").agg(
        F.sum((F.col("close").isNull() | F.isnan("close")).cast("long")).alias("empty_bars")
    )
    return spans.join(empty, "symbol", "left").select(
        "symbol", "first_date", "last_date", "bars", "rows", F.coalesce("empty_bars", F.lit(0)).alias("empty_bars")
    )


def adjustment_changes(archive: DataFrame, tolerance: float = 0.001, split_ratio: float = 1.5) -> DataFrame:
    """Dividends and splits seen as jumps in adj_close / close between consecutive dates."""
    bars = latest_archive_bars(archive)
    ratio = F.when(~F.isnan("adj_close") & ~F.isnan("close") & (F.col("close") != 0),
                   F.col("adj_close") / F.col("close"))
    defined = bars.select("symbol", "trade_date", ratio.alias("ratio")).where(
        F.col("ratio").isNotNull() & ~F.isnan("ratio"))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    with_prev = defined.withColumn("prev_ratio", F.lag("ratio").over(w))
    change = F.try_divide("ratio", "prev_ratio")  # null after a ratio of zero
    return with_prev.where(F.col("prev_ratio").isNotNull() & (F.abs(change - 1) > tolerance)).select(
        "symbol", "trade_date", "prev_ratio", "ratio",
        F.when((change >= split_ratio) | (change <= F.lit(1 / split_ratio)), F.lit("split"))
        .otherwise(F.lit("dividend")).alias("event"),
    )


def current_watchlists(members: DataFrame) -> DataFrame:
    """Current memberships: normalised symbols, repeats collapsed, removed members dropped."""
    return (
        clean_members(members)
        .groupBy("watchlist_id", "symbol", "kind")
        .agg(F.min("added_on").alias("added_on"), F.count("removed_on").alias("_removals"))
        .where(F.col("_removals") == 0)
        .select("watchlist_id", "symbol", "kind", "added_on")
    )


def symbol_popularity(members: DataFrame) -> DataFrame:
    """How many distinct watchlists hold each (symbol, kind), and the share of all watchlists."""
    total = members.select("watchlist_id").distinct().count()
    return (
        clean_members(members)
        .groupBy("symbol", "kind")
        .agg(F.countDistinct("watchlist_id").alias("watchlists"))
        .withColumn("share", F.col("watchlists") / F.lit(float(total)))
    )


def lookup_widths(company: DataFrame, indices: DataFrame) -> DataFrame:
    """Lookup rows whose text exceeds the dimension column widths (bytes), repeats kept."""
    comp_limits = {k: DIMENSION_WIDTHS[k] for k in ("symbol", "name", "sector", "industry")}
    idx_limits = {k: DIMENSION_WIDTHS[k] for k in ("symbol", "name", "description")}
    c = company.select(F.lit("company").alias("lookup"), "run_date", "symbol", "name",
                       width_problems(comp_limits).alias("reject_reason"))
    i = indices.select(F.lit("index").alias("lookup"), "run_date", "symbol", "name",
                       width_problems(idx_limits).alias("reject_reason"))
    return c.unionByName(i).select(
        "lookup", "run_date", "symbol", "name", F.col("reject_reason").isNotNull().alias("too_wide"), "reject_reason"
    )


def lookup_history(company: DataFrame) -> DataFrame:
    """Company descriptions per symbol as validity periods over the weekly loads."""
    per_run = pick_first(company.select("symbol", "run_date", "name", "sector", "industry"),
                         ["symbol", "run_date"], [("name", "asc"), ("sector", "asc"), ("industry", "asc")])
    w = Window.partitionBy("symbol").orderBy("run_date")
    desc = F.struct("name", "sector", "industry")
    changed = F.lag(desc).over(w).isNull() | ~F.lag(desc).over(w).eqNullSafe(desc)
    starts = per_run.withColumn("_start", changed).where(F.col("_start"))
    return starts.withColumn("valid_to", F.lead("run_date").over(w)).select(
        "symbol", "name", "sector", "industry", F.col("run_date").alias("valid_from"), "valid_to"
    )
