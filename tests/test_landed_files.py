"""Landed CSV files read by several tasks, and staged by a stream over restarts. Bars are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from quotestar.operators.audits import weekly_performance
from quotestar.plans.warehouse import write_clustered

BARS = "run_date date, watchlist_id long, symbol string, trade_date date, open double, high double, low double, " \
       "close double, adj_close double, volume long"
WEEKS = [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_large_facts_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(600_000).select(
        F.lit(201901).alias("trade_month"), (F.col("id") % 31).cast("int").alias("date_key"), F.col("id").alias("stock_symbol"))
    write_clustered(rows, str(tmp_path / "fact"), "stock_symbol")
    written = spark.read.parquet(str(tmp_path / "fact"))
    assert len(written.inputFiles()) > 1 and written.count() == 600_000
