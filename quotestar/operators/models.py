"""Models learned from the bars' own history: return-profile clusters, volatility forecasts and bad-tick scores."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.operators.extract import latest_archive_bars
from quotestar.operators.incremental import latest_bars
from quotestar.operators.landing import current_landings, typed_lines
from quotestar.session import checkpoint_root, written


def return_profiles(returns: DataFrame) -> DataFrame:
    """Per stock: mean, volatility, skewness, kurtosis and share of up days of its returns."""
    r = returns.where(F.col("simple_return").isNotNull())
    prof = r.groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg("simple_return").alias("mean_return"),
        F.stddev_samp("simple_return").alias("volatility"), F.skewness("simple_return").alias("skewness"),
        F.kurtosis("simple_return").alias("kurtosis"),
        F.avg((F.col("simple_return") > 0).cast("double")).alias("up_share"))
    feats = ["mean_return", "volatility", "skewness", "kurtosis", "up_share"]
    return prof.fillna(0.0, subset=feats)


def return_profile_clusters(returns: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50,
                            min_returns: int = 20) -> DataFrame:
    """k-means (Lloyd iterations on the cluster) of standardised return profiles.

    Output: stock_symbol, cluster, n and the profile features. A stock with fewer than
    ``min_returns`` returns has too short a profile to compare; its cluster is null. k shrinks to
    the number of the others when there are fewer.
    """
    feats = ["mean_return", "volatility", "skewness", "kurtosis", "up_share"]
    checkpoint_root(returns.sparkSession)
    profiles = return_profiles(returns).checkpoint()
    known = profiles.where(F.col("n") >= min_returns)
    stocks = known.count()
    none = F.lit(None).cast("int").alias("cluster")
    short = profiles.where(F.col("n") < min_returns).select("stock_symbol", none, "n", *feats)
    if stocks == 0:
        return short
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=min(k, stocks), seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster"),
    ])
    clustered = pipeline.fit(known).transform(known)
    return clustered.select("stock_symbol", F.col("cluster").cast("int"), "n", *feats).union(short)


def volatility_forecast(returns: DataFrame, horizon: int = 5) -> DataFrame:
    """Each stock's expected volatility over its next ``horizon`` returns, from one model for all stocks.

    The mean of the next squared returns is regressed on the last squared return and on the means of
    the last 5 and 22 (a heterogeneous autoregression). Spark reduces all rows to their means and
    covariances; only those few numbers reach the driver, which solves for the weights. Stocks with
    fewer than 22 returns are left out. Without a row to learn from, the forecast is null.
    """
    spans = {"x1": 1, "x5": 5, "x22": 22}
    by_date = Window.partitionBy("stock_symbol").orderBy("calendar_date")
    ahead = by_date.rowsBetween(1, horizon)
    squares = returns.where(F.col("stock_symbol").isNotNull() & F.col("simple_return").isNotNull()).select(
        "stock_symbol", "calendar_date", (F.col("simple_return") ** 2).alias("s"))
    rows = squares.select(
        "stock_symbol", "calendar_date", F.row_number().over(by_date).alias("at"),
        *(F.avg("s").over(by_date.rowsBetween(1 - span, 0)).alias(name) for name, span in spans.items()),
        F.when(F.count("s").over(ahead) == horizon, F.avg("s").over(ahead)).alias("y"))
    rows = written(rows.where(F.col("at") >= max(spans.values())).drop("at"), "volatility-rows")

    names = [*spans, "y"]
    known = rows.where(F.col("y").isNotNull())
    fit = known.agg(F.count("y"), *map(F.avg, names), *(F.covar_pop(a, b) for a in spans for b in names)).first()
    train_rows, means = fit[0], fit[1 : 1 + len(names)]
    forecast = F.lit(None).cast("double")
    if train_rows:
        covariances = np.array(fit[1 + len(names) :]).reshape(len(spans), len(names))
        weights = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=None)[0].tolist()
        forecast = F.lit(means[-1]) + sum(
            weight * (F.col(f"last.{name}") - mean) for name, weight, mean in zip(spans, weights, means))
    last = F.max(F.struct("calendar_date", *spans)).alias("last")
    return rows.groupBy("stock_symbol").agg(last).select(
        "stock_symbol", F.col("last.calendar_date").alias("as_of_date"),
        F.when(forecast.isNotNull(), F.sqrt(252 * F.greatest(forecast, F.lit(0.0)))).alias("forecast_vol"),
        F.sqrt(252 * F.col("last.x22")).alias("recent_vol"), F.lit(train_rows).cast("long").alias("train_rows"))


def bad_tick_scores(stock_lines: DataFrame, archive: DataFrame, suspect_z: float = 8.0,
                    least_scale: float = 0.001) -> DataFrame:
    """Score every dated close of the landings in force by how far it stands out of its symbol's series.

    The series has one close per day: the landed one, or the archive's on days without a landed
    bar. A bad tick jumps and comes back, so a close counts by the smaller of its log distances to
    the closes before and after it, and by none if it lies between them. ``z_score`` is that
    distance over the symbol's usual daily move (the median of the absolute log returns, as a
    standard deviation, at least ``least_scale``); ``score`` maps it to [0, 1). A price of zero or
    less scores 1. The first close of a symbol has nothing to be compared with and gets nulls.
    """
    valid = typed_lines(current_landings(stock_lines)).where(
        F.col("valid") & F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("close").isNotNull())
    lines = valid.withColumn("close", F.col("close").cast("double"))
    landed = latest_bars(lines).select("symbol", "trade_date", "close", F.lit(0).alias("source"))
    archived = latest_archive_bars(archive).select("symbol", "trade_date", "close", F.lit(1).alias("source"))
    series = (landed.union(archived).where(~F.isnan("close") & (F.col("close") > 0))
              .groupBy("symbol", "trade_date").agg(F.min_by("close", "source").alias("close")))
    days = series.join(lines.select("symbol", "trade_date").distinct(), ["symbol", "trade_date"], "full_outer")
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    before = F.last("close", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("close", ignorenulls=True).over(by_date.rowsBetween(1, Window.unboundedFollowing))
    days = days.withColumns({"before": before, "after": after}).withColumn("move", F.abs(F.ln(F.expr("close / before"))))
    usual = days.groupBy("symbol").agg((1.4826 * F.percentile_approx("move", 0.5)).alias("scale"))
    days = days.join(usual, "symbol").select("symbol", "trade_date", "before", "after", "scale")

    scored = lines.join(days, ["symbol", "trade_date"])
    priced = F.col("close") > 0
    rise, fall = (F.when(priced, F.ln(F.col("close") / F.col(name))) for name in ("before", "after"))
    nearer = F.when(F.signum(rise) == F.signum(fall), F.least(F.abs(rise), F.abs(fall))).otherwise(0.0)
    jump = F.when(F.col("after").isNull(), F.abs(rise)).when(rise.isNotNull(), nearer)
    scored = scored.withColumn("z_score", jump / F.greatest("scale", F.lit(least_scale)))
    score = F.when(~priced, 1.0).otherwise(F.col("z_score") / (1 + F.col("z_score")))
    return scored.select(
        "file_name", "landed_at", "line_no", "symbol", "trade_date", "close", "z_score", score.alias("score"),
        F.coalesce(~priced | (F.col("z_score") > suspect_z), F.lit(False)).alias("suspect"))
