"""Readers for the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLES = {"stock": "stock_data_lines", "index": "index_data_lines"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_archive")


def watchlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist_members")


def company_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_info")


def indices_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indices_info")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corporate_actions")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trading_calendar")


def bar_lines(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """Landed bar lines with a leading ``kind`` column; both kinds unless one is named."""
    kinds = [kind] if kind else ["stock", "index"]
    frames = [read_table(spark, data_dir, LINE_TABLES[k]).select(F.lit(k).alias("kind"), "*") for k in kinds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
