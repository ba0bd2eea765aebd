"""Tables kept by trade month, of which a load replaces the months that it changes.

Layout under the table's path::

    rows/trade_month=<yyyyMM>/version=<token>/   the rows of a month, as one load wrote them
    _months/                                     which version of a month is in force, and its rows

The entries in ``_months`` are written last, so readers see a month as it was before a load or after
it, never in between, and a load that was cut off can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.functions.ordering import pick_first
from quotestar.session import path_exists

MONTHS_DDL = "trade_month INT, version STRING, row_count BIGINT, written_at TIMESTAMP"


class MonthlyTable:
    """A table with the columns of ``ddl`` and ``trade_month`` (yyyyMM)."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.path = path
        self.ddl = f"{ddl}, trade_month INT, version STRING"

    def _in_force(self) -> list:
        if not path_exists(self.spark, f"{self.path}/_months"):
            return []
        entries = self.spark.read.schema(MONTHS_DDL).parquet(f"{self.path}/_months")
        latest = pick_first(entries, ["trade_month"], [("written_at", "desc"), ("version", "asc")])
        return latest.where("row_count > 0").collect()  # a row per month

    def row_counts(self) -> dict[int, int]:
        """The months that hold rows, with their number of rows; reads no rows."""
        return {entry.trade_month: entry.row_count for entry in self._in_force()}

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """The rows of all months or of some; the folders of others aren't looked at."""
        wanted = None if months is None else set(months)
        folders = [f"{self.path}/rows/trade_month={entry.trade_month}/version={entry.version}"
                   for entry in self._in_force() if wanted is None or entry.trade_month in wanted]
        if not folders:
            return self.spark.createDataFrame([], T._parse_datatype_string(self.ddl)).drop("version")
        rows = self.spark.read.schema(self.ddl).option("basePath", f"{self.path}/rows").parquet(*folders)
        return rows.drop("version")

    def replace(self, rows: DataFrame, months: Iterable[int]) -> None:
        """Put ``rows`` in place of all that some months hold; a month without any becomes empty."""
        version, months = uuid.uuid4().hex, sorted(set(months))
        if not months:
            return
        kept = rows.where(F.col("trade_month").isin(months)).withColumn("version", F.lit(version))
        kept.hint("rebalance", "trade_month").write.mode("append").partitionBy("trade_month", "version").parquet(
            f"{self.path}/rows")
        counts = self._count(version, months)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(month, version, counts.get(month, 0), now) for month in months]
        self.spark.createDataFrame(entries, MONTHS_DDL).coalesce(1).write.mode("append").parquet(f"{self.path}/_months")

    def _count(self, version: str, months: list[int]) -> dict[int, int]:
        folders = [f"{self.path}/rows/trade_month={month}/version={version}" for month in months]
        folders = [folder for folder in folders if path_exists(self.spark, folder)]
        if not folders:
            return {}
        rows = self.spark.read.schema(self.ddl).option("basePath", f"{self.path}/rows").parquet(*folders)
        return {row.trade_month: row["count"] for row in rows.groupBy("trade_month").count().collect()}
