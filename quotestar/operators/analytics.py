"""Price analytics over the resolved daily series (one bar per symbol and date).

The windows below partition by symbol. That is safe at any scale because each partition is one
symbol's daily series: at most one row per trading day (about 252 a year), however many copies
of each bar were landed. Everything else is a partial aggregate or an equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.calendar import week_start

SQRT_252 = math.sqrt(252.0)


def _series_window(sym: str) -> Window:
    return Window.partitionBy(sym).orderBy("calendar_date")


def _ratio(num, den):
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_previous(fact: DataFrame, sym: str = "stock_symbol") -> DataFrame:
    """Add prev_date and prev_close: the symbol's bar with the greatest earlier date."""
    w = _series_window(sym)
    return fact.withColumn("prev_date", F.lag("calendar_date").over(w)).withColumn(
        "prev_close", F.lag("close_price").over(w)
    )


def daily_returns(fact: DataFrame, sym: str = "stock_symbol") -> DataFrame:
    """Close-to-close simple and log return of every bar that has a previous bar."""
    return with_returns(fact, sym).where(F.col("prev_date").isNotNull())


def with_returns(fact: DataFrame, sym: str) -> DataFrame:
    """Every bar with its simple and log return, null for a symbol's first bar."""
    ratio = _ratio(F.col("close_price"), F.col("prev_close"))
    return with_previous(fact, sym).select(
        sym, "calendar_date", "prev_date", "close_price", "prev_close",
        (ratio - 1).alias("simple_return"),
        F.when(ratio > 0, F.ln(ratio)).alias("log_return"),
    )


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are set; NULL when either doesn't vary."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def roll_up(fact: DataFrame, sym: str, period: list) -> DataFrame:
    """OHLCV bars per symbol and period: first open, last close (even if NULL), extremes, sums."""
    first = F.min(F.struct("calendar_date", "open_price"))
    last = F.max(F.struct("calendar_date", "close_price"))
    return fact.groupBy(sym, *period).agg(
        first["open_price"].alias("open_price"), last["close_price"].alias("close_price"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"),
    )


def weekly_bars(fact: DataFrame) -> DataFrame:
    return roll_up(fact.withColumn("week_start", week_start(F.col("calendar_date"))), "stock_symbol",
                   ["week_start"])


def monthly_bars(fact: DataFrame, sym: str = "index_symbol") -> DataFrame:
    f = fact.withColumn("year", F.year("calendar_date")).withColumn("month", F.month("calendar_date"))
    return roll_up(f, sym, ["year", "month"])


def moving_average(fact: DataFrame, bars: int = 20) -> DataFrame:
    w = _series_window("stock_symbol").rowsBetween(-(bars - 1), 0)
    full = F.count(F.lit(1)).over(w) >= bars
    return fact.select(
        "stock_symbol", "calendar_date", "close_price",
        F.when(full, F.avg(F.col("close_price").cast("double")).over(w)).alias(f"sma_{bars}"),
    )


def rolling_volatility(fact: DataFrame, bars: int = 20) -> DataFrame:
    series = with_returns(fact, "stock_symbol")
    w = _series_window("stock_symbol").rowsBetween(-(bars - 1), 0)
    ok = (F.count(F.lit(1)).over(w) >= bars) & (F.count("log_return").over(w) >= 2)
    return series.select(
        "stock_symbol", "calendar_date",
        F.when(ok, F.stddev_samp("log_return").over(w) * F.lit(SQRT_252)).alias(f"vol_{bars}"),
    )


def max_drawdown(fact: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each symbol's close; NULL closes are skipped."""
    bars = fact.where(F.col("close_price").isNotNull()).select(
        "stock_symbol", "calendar_date", F.col("close_price").cast("double").alias("close"))
    w = _series_window("stock_symbol").rowsBetween(Window.unboundedPreceding, 0)
    # Highest close so far; on ties the earliest date (largest negated day number).
    peak = F.max(F.struct(F.col("close"), (-F.unix_date("calendar_date")).alias("neg_day"))).over(w)
    dd = bars.withColumn("_peak", peak).withColumn("drawdown", F.try_divide(F.col("close"), F.col("_peak.close")) - 1)
    worst = F.min(F.struct(F.coalesce("drawdown", F.lit(0.0)).alias("dd"), F.col("calendar_date").alias("trough"),
                           F.col("_peak.neg_day").alias("peak_neg_day")))
    out = dd.groupBy("stock_symbol").agg(worst.alias("w"))
    below = F.col("w.dd") < 0
    return out.select(
        "stock_symbol",
        F.when(below, F.col("w.dd")).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.when(below, F.date_from_unix_date(-F.col("w.peak_neg_day"))).alias("peak_date"),
        F.when(below, F.col("w.trough")).alias("trough_date"),
    )


def sector_of(fact: DataFrame, stock_dim: DataFrame) -> DataFrame:
    """Attach each bar's sector (NULL for symbols without a dimension row)."""
    return fact.join(stock_dim.select("stock_symbol", "sector"), "stock_symbol", "left")


def sector_daily_volume(fact: DataFrame, stock_dim: DataFrame) -> DataFrame:
    return sector_of(fact, stock_dim).groupBy("sector", "calendar_date").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("stocks"))


def sector_equal_weight_return(returns: DataFrame, stock_dim: DataFrame) -> DataFrame:
    r = sector_of(returns.where(F.col("simple_return").isNotNull()), stock_dim)
    return r.groupBy("sector", "calendar_date").agg(
        F.avg("simple_return").alias("mean_return"), F.count(F.lit(1)).alias("stocks"))


def sector_relative_strength(returns: DataFrame, stock_dim: DataFrame) -> DataFrame:
    """Each stock's return next to the equal-weight return of its sector on the day.

    A group holds one sector's stocks on one day, so it is bounded by the number of listed stocks.
    """
    r = sector_of(returns.where(F.col("simple_return").isNotNull()), stock_dim)
    mean = F.avg("simple_return").over(Window.partitionBy("sector", "calendar_date"))
    return r.select("stock_symbol", "calendar_date", "sector", "simple_return", mean.alias("sector_return"),
                    (F.col("simple_return") - mean).alias("relative_return"))


def period_returns(bars: DataFrame) -> DataFrame:
    """Total return of each symbol up to its latest bar, over the usual periods of a dashboard.

    ``bars`` hold one row per symbol and trade date. Those without a positive, finite adjusted close
    are left out. A period starts at the last bar on or before its first day.
    """
    price = F.col("adj_close")
    bars = bars.where((price > 0) & (price < float("inf"))).select("symbol", "trade_date", "adj_close")
    last = F.max("trade_date").over(Window.partitionBy("symbol"))
    starts = {
        "return_1w": F.date_sub("as_of_date", 7),
        "return_1m": F.add_months("as_of_date", -1),
        "return_3m": F.add_months("as_of_date", -3),
        "return_1y": F.add_months("as_of_date", -12),
        "return_ytd": F.date_sub(F.trunc("as_of_date", "year"), 1),
    }
    bar = F.struct("trade_date", "adj_close")
    found = bars.withColumn("as_of_date", last).groupBy("symbol", "as_of_date").agg(
        F.max(bar)["adj_close"].alias("adj_close"),
        *(F.max(F.when(F.col("trade_date") <= start, bar))["adj_close"].alias(name) for name, start in starts.items()))
    return found.select("symbol", "as_of_date", "adj_close", *((price / F.col(name) - 1).alias(name) for name in starts))


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The k largest absolute returns per date; the rank filter runs as a per-task top-k first."""
    w = Window.partitionBy("calendar_date").orderBy(
        F.abs("simple_return").desc(), F.col("stock_symbol").asc_nulls_last())
    ranked = returns.where(F.col("simple_return").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("calendar_date", "rank", "stock_symbol", "simple_return")


def beta_to_index(stock_returns: DataFrame, index_returns: DataFrame, index_symbol: str,
                  min_pairs: int = 30) -> DataFrame:
    """Beta and correlation of each stock's returns to one index's returns on equal dates.

    One index has at most one return per trading day, so its side is bounded by the calendar.
    """
    idx = index_returns.where((F.col("index_symbol") == index_symbol) & F.col("simple_return").isNotNull())
    idx = idx.select("calendar_date", F.col("simple_return").alias("ri"))
    s = stock_returns.where(F.col("simple_return").isNotNull()).select(
        "stock_symbol", "calendar_date", F.col("simple_return").alias("rs"))
    pairs = s.join(F.broadcast(idx), "calendar_date")
    return (
        pairs.groupBy("stock_symbol")
        .agg(F.count(F.lit(1)).alias("pairs"), F.covar_samp("rs", "ri").alias("_cov"),
             F.var_samp("ri").alias("_var"), correlation(F.col("rs"), F.col("ri")).alias("correlation"))
        .where(F.col("pairs") >= min_pairs)
        .select("stock_symbol", F.lit(index_symbol).alias("index_symbol"), "pairs",
                F.try_divide("_cov", "_var").alias("beta"), "correlation")
    )


def dated_returns(fact: DataFrame, sym: str) -> DataFrame:
    """A fact's simple returns with their date keys; bars without a return or symbol are left out."""
    ratio = _ratio(F.col("close_price"), F.col("prev_close"))
    returns = with_previous(fact, sym).select("date_key", sym, (ratio - 1).alias("simple_return"))
    return returns.where(F.col(sym).isNotNull() & F.col("simple_return").isNotNull())


def benchmark_index(stock_returns: DataFrame, index_returns: DataFrame, min_pairs: int = 30) -> DataFrame:
    """For each stock the index with the highest correlation of daily returns, among all with ``min_pairs`` common days.

    Both tables come from :func:`dated_returns`. If they are stored by ``date_key``, each day's returns meet
    where they lie, and only sums per stock and index are shuffled. Indices are few, so a day has a row per stock
    and index. Equal correlations go to the symbol that sorts last.
    """
    stocks = stock_returns.withColumnRenamed("simple_return", "rs")
    pairs = stocks.hint("merge").join(index_returns.withColumnRenamed("simple_return", "ri"), "date_key")
    fits = pairs.groupBy("stock_symbol", "index_symbol").agg(
        F.count(F.lit(1)).alias("pairs"), correlation(F.col("rs"), F.col("ri")).alias("correlation"),
        F.try_divide(F.covar_samp("rs", "ri"), F.var_samp("ri")).alias("beta"))
    fits = fits.where((F.col("pairs") >= min_pairs) & F.col("correlation").isNotNull())
    best = F.max(F.struct("correlation", "index_symbol", "pairs", "beta")).alias("best")
    return fits.groupBy("stock_symbol").agg(best, F.count(F.lit(1)).alias("candidates")).select(
        "stock_symbol", "best.index_symbol", "best.pairs", "best.correlation", "best.beta", "candidates")


def return_correlations(index_returns: DataFrame, symbols: list[str], min_pairs: int = 30) -> DataFrame:
    """Pearson correlation of every ordered pair of indices over dates both have a return.

    Returns are pivoted to one row per date (bounded by the calendar) and one column per index;
    every pair is then one aggregate expression of a single pass, so no pairs are emitted.
    """
    wide = (index_returns.where(F.col("simple_return").isNotNull())
            .groupBy("calendar_date").pivot("index_symbol", symbols).agg(F.first("simple_return")))
    aggs = []
    for i, a in enumerate(symbols):
        for b in symbols[i + 1:]:
            both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
            aggs += [F.sum(both.cast("long")).alias(f"n_{i}_{symbols.index(b)}"),
                     correlation(F.col(f"`{a}`"), F.col(f"`{b}`")).alias(f"c_{i}_{symbols.index(b)}")]
    if not aggs:
        return index_returns.sparkSession.createDataFrame(
            [], "index_a string, index_b string, pairs bigint, correlation double")
    stats = wide.agg(*aggs)
    rows = []
    for i, a in enumerate(symbols):
        for j in range(i + 1, len(symbols)):
            b = symbols[j]
            for x, y in ((a, b), (b, a)):
                rows.append(F.struct(F.lit(x).alias("index_a"), F.lit(y).alias("index_b"),
                                     F.col(f"n_{i}_{j}").alias("pairs"), F.col(f"c_{i}_{j}").alias("correlation")))
    out = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.where(F.col("pairs") >= min_pairs)


def weekly_vwap(fact: DataFrame) -> DataFrame:
    bars = fact.where(F.col("close_price").isNotNull() & F.col("volume").isNotNull())
    bars = bars.withColumn("week_start", week_start(F.col("calendar_date")))
    return bars.groupBy("stock_symbol", "week_start").agg(
        F.try_divide(F.sum(F.col("close_price").cast("double") * F.col("volume")), F.sum("volume").cast("double"))
        .alias("vwap"),
        F.sum("volume").alias("volume"),
    )


def opening_gaps(fact: DataFrame, threshold: float = 0.05) -> DataFrame:
    prev = with_previous(fact)
    gap = _ratio(F.col("open_price"), F.col("prev_close")) - 1
    return prev.withColumn("gap", gap).where(F.abs("gap") > threshold).select(
        "stock_symbol", "calendar_date", "prev_close", "open_price", "gap",
        F.when(F.col("gap") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def rolling_range(fact: DataFrame, days: int = 364) -> DataFrame:
    """High and low over the bars dated t - days .. t, and whether the bar sets a new high.

    With ``days`` a whole number of weeks the frame is split on fixed 7-day blocks, which keeps
    the work linear in the bars (a sliding 364-day frame re-aggregates about a year of bars for
    every bar): the frame of a bar in block b is the tail of block b - K (from the bar's
    weekday on), the whole blocks b - K + 1 .. b - 1, and the head of block b up to the bar,
    where K = days / 7. Block extremes are one row per symbol and week; the tails of each
    block are seven aggregates of that row, and the whole blocks a sliding frame over weeks.
    """
    if days % 7:
        return _rolling_range_by_frame(fact, days)
    k = days // 7
    sym = "stock_symbol"
    f = (fact.select(sym, "calendar_date", "high_price", "low_price")
         .withColumn("_day", F.unix_date("calendar_date"))
         .withColumn("_blk", F.floor(F.col("_day") / 7))
         .withColumn("_off", (F.col("_day") - F.col("_blk") * 7).cast("int")))
    head = Window.partitionBy(sym, "_blk").orderBy("_day")
    f = f.select(
        "*",
        F.max("high_price").over(head.rangeBetween(Window.unboundedPreceding, 0)).alias("_head_h"),
        F.min("low_price").over(head.rangeBetween(Window.unboundedPreceding, 0)).alias("_head_l"),
        F.max("high_price").over(head.rangeBetween(Window.unboundedPreceding, -1)).alias("_before_h"),
    )
    tails = [F.max(F.when(F.col("_off") >= o, F.col("high_price"))).alias(f"_th{o}") for o in range(7)]
    tails += [F.min(F.when(F.col("_off") >= o, F.col("low_price"))).alias(f"_tl{o}") for o in range(7)]
    weekly = f.groupBy(sym, "_blk").agg(*tails)
    whole = Window.partitionBy(sym).orderBy("_blk").rangeBetween(-(k - 1), -1)
    middle = weekly.select(sym, "_blk", F.max("_th0").over(whole).alias("_mid_h"),
                           F.min("_tl0").over(whole).alias("_mid_l"))
    oldest = weekly.select(F.col(sym).alias("_osym"), (F.col("_blk") + k).alias("_oblk"),
                           F.array(*[f"_th{o}" for o in range(7)]).alias("_oh"),
                           F.array(*[f"_tl{o}" for o in range(7)]).alias("_ol"))
    j = f.join(
        middle.withColumnRenamed(sym, "_msym").withColumnRenamed("_blk", "_mblk"),
        F.col(sym).eqNullSafe(F.col("_msym")) & (F.col("_blk") == F.col("_mblk")))
    j = j.join(oldest, F.col(sym).eqNullSafe(F.col("_osym")) & (F.col("_blk") == F.col("_oblk")), "left")
    old_h = F.element_at("_oh", F.col("_off") + 1)
    old_l = F.element_at("_ol", F.col("_off") + 1)
    prior_high = F.greatest("_before_h", "_mid_h", old_h)
    new_high = F.col("high_price").isNotNull() & (prior_high.isNull() | (F.col("high_price") > prior_high))
    return j.select(
        sym, "calendar_date",
        F.greatest("_head_h", "_mid_h", old_h).alias("high_52w"),
        F.least("_head_l", "_mid_l", old_l).alias("low_52w"),
        F.coalesce(new_high, F.lit(False)).alias("new_high"),
    )


def _rolling_range_by_frame(fact: DataFrame, days: int) -> DataFrame:
    day = F.unix_date("calendar_date")
    f = fact.withColumn("_day", day)
    w = Window.partitionBy("stock_symbol").orderBy("_day")
    rng = w.rangeBetween(-days, 0)
    others = w.rangeBetween(-days, -1)
    prior_high = F.max("high_price").over(others)
    new_high = F.col("high_price").isNotNull() & (prior_high.isNull() | (F.col("high_price") > prior_high))
    return f.select(
        "stock_symbol", "calendar_date",
        F.max("high_price").over(rng).alias("high_52w"), F.min("low_price").over(rng).alias("low_52w"),
        F.coalesce(new_high, F.lit(False)).alias("new_high"),
    )


def advance_decline(returns: DataFrame) -> DataFrame:
    """Daily counts of rising, falling and flat stocks, and the cumulative A/D line.

    The running total runs over one row per date (bounded by the calendar) in a single task.
    """
    r = returns.where(F.col("simple_return").isNotNull())
    daily = r.groupBy("calendar_date").agg(
        F.sum((F.col("simple_return") > 0).cast("long")).alias("advancers"),
        F.sum((F.col("simple_return") < 0).cast("long")).alias("decliners"),
        F.sum((F.col("simple_return") == 0).cast("long")).alias("unchanged"),
    )
    w = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("ad_line", F.sum(F.col("advancers") - F.col("decliners")).over(w))


def ewma_volatility(returns: DataFrame, decay: float = 0.94, block: int = 1000) -> DataFrame:
    """sqrt of v_k = decay * v_(k-1) + (1 - decay) * r_k^2, v_1 = r_1^2, per symbol in date order.

    Unrolled, v_k is a sum of squares weighted by powers of the decay. The sum runs within blocks
    of a symbol's bars, where those powers stay in a double's range, and carries over what the
    block before has left. What still earlier blocks would add is far below a double's precision.
    """
    if decay**block > 1e-20:
        raise ValueError("the block is too short for this decay")
    r = returns.where(F.col("simple_return").isNotNull()).select("stock_symbol", "calendar_date", "simple_return")
    at = F.row_number().over(_series_window("stock_symbol")) - 1
    r = r.withColumn("at", at).withColumns({"block": F.floor(F.col("at") / block), "step": F.col("at") % block})
    square = F.col("simple_return") ** 2 * F.when(F.col("at") == 0, 1.0).otherwise(1.0 - decay)
    within = Window.partitionBy("stock_symbol", "block").orderBy("step")
    own = F.sum(square * F.pow(F.lit(decay), -F.col("step"))).over(within) * F.pow(F.lit(decay), F.col("step"))
    before = Window.partitionBy("stock_symbol").orderBy("block").rangeBetween(-1, -1)
    carried = F.coalesce(F.max_by("own", "step").over(before), F.lit(0.0)) * F.pow(F.lit(decay), F.col("step") + 1)
    return r.withColumn("own", own).select(
        "stock_symbol", "calendar_date", F.sqrt(F.col("own") + carried).alias("ewma_vol"))


def return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each stock's returns (mergeable sketches)."""
    qs = [0.01, 0.05, 0.5, 0.95, 0.99]
    r = returns.where(F.col("simple_return").isNotNull())
    out = r.groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("simple_return", qs, accuracy).alias("_q"))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return out.select("stock_symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def watchlist_risk(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Volatility, one-day value at risk and expected shortfall (5%) of equal-weight watchlists.

    ``members`` holds watchlist_id and symbol. A watchlist's return on a day is the mean over its
    members; the window then sees one row per watchlist and day.
    """
    held = returns.where(F.col("simple_return").isNotNull()).join(
        members.select("watchlist_id", F.col("symbol").alias("stock_symbol")).distinct(), "stock_symbol")
    symbols = held.groupBy("watchlist_id").agg(F.count_distinct("stock_symbol").alias("symbols"))
    daily = held.groupBy("watchlist_id", "calendar_date").agg(F.avg("simple_return").alias("r"))
    watchlist = Window.partitionBy("watchlist_id")
    ranked = daily.withColumns({"rank": F.row_number().over(watchlist.orderBy("r")),
                                "worst": F.ceil(F.count(F.lit(1)).over(watchlist) / 20)})
    tail = F.when(F.col("rank") <= F.col("worst"), F.col("r"))
    risk = ranked.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("days"), F.stddev_samp("r").alias("volatility"),
        F.max(tail).alias("value_at_risk"), F.avg(tail).alias("expected_shortfall"))
    return symbols.join(risk, "watchlist_id").select("watchlist_id", "symbols", *risk.columns[1:])
