"""Jobs auditing landings, staging and the star's declared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.operators import audits, history, star
from quotestar.operators.landing import current_landings, staged_bars, typed_lines
from quotestar.session import apply_conf, written
from quotestar.sources import tables as src

CAST_COLUMNS = ["kind", "file_name", "landed_at", "line_no", "symbol", "trade_date", "open", "high", "low",
                "close", "adj_close", "volume", "valid", "reject_reason"]


def _lines(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    apply_conf(spark)
    return src.bar_lines(spark, data_dir, kind)


def cast_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line of both kinds, typed strictly, with validity and a reason."""
    return typed_lines(_lines(spark, data_dir)).select(*CAST_COLUMNS)


def current_landed_lines(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    lines = _lines(spark, data_dir)
    if run_date is not None:
        lines = lines.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return current_landings(lines).select("kind", *[c for c in lines.columns if c != "kind"])


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.landed_file_inventory(_lines(spark, data_dir))


def quarantined_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad lines of every rejected landing, so that it can be mended and landed again."""
    return audits.quarantined_landings(_lines(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and run date, how many landed lines reached the fact and where the others went."""
    return audits.load_reconciliation(_lines(spark, data_dir))


def stock_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version a stock bar had as landings arrived, with the time it held."""
    return history.stock_fact_history(_lines(spark, data_dir, "stock"))


def retried_landing_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.retried_landing_diffs(_lines(spark, data_dir))


def repeated_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeated_bar_lines(_lines(spark, data_dir))


def conflicting_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.conflicting_versions(staged_bars(_lines(spark, data_dir, "stock")))


def watchlist_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.coverage_gaps(_lines(spark, data_dir, "stock"), src.watchlist_members(spark, data_dir))


def archive_landing_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.archive_mismatch(_lines(spark, data_dir, "stock"), src.quote_archive(spark, data_dir))


def missed_run_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missed_weeks(_lines(spark, data_dir, "stock"))


def watchlist_weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.weekly_performance(_lines(spark, data_dir, "stock"))


def approx_distinct_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.distinct_symbols_per_day(_lines(spark, data_dir))


def _bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.staged_bar_counts(staged_bars(_lines(spark, data_dir)))


def fact_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (date key, symbol) that both facts hold more than once, or with a NULL symbol, after one transform."""
    return audits.fact_violations(written(_bar_counts(spark, data_dir), "bar-counts"))


def dimension_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    stock = audits.key_violations(
        star.stock_dimension(src.company_info(spark, data_dir)).select(F.col("stock_symbol").alias("symbol")), ["symbol"])
    index = audits.key_violations(
        star.market_index_dimension(src.indices_info(spark, data_dir)).select(F.col("index_symbol").alias("symbol")),
        ["symbol"])
    return (stock.select(F.lit("stock").alias("dimension"), "symbol", "row_count")
            .unionByName(index.select(F.lit("index").alias("dimension"), "symbol", "row_count")))


def orphan_fact_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact symbols that their dimension lacks, with their fact rows."""
    dated = _bar_counts(spark, data_dir).where("trade_date is not null")
    counts = dated.groupBy(F.col("kind").alias("fact"), "symbol").agg(F.sum("row_count").alias("row_count"))
    stock = audits.missing_keys(counts.where("fact = 'stock'"), src.company_info(spark, data_dir), "symbol")
    index = audits.missing_keys(counts.where("fact = 'index'"), src.indices_info(spark, data_dir), "symbol")
    return stock.unionByName(index).select("fact", "symbol", "row_count")
