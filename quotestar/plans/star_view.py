"""The flat view that dashboards read, stored by month and kept current after loads.

A refresh builds only the months whose bars a load may have changed, and those that hold a company whose
description changed. Of these it writes the ones that differ, so its cost follows the load, not the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions.calendar import calendar_parts
from quotestar.plans.monthly import MonthlyTable
from quotestar.plans.warehouse import UNDATED, Warehouse
from quotestar.schemas import FACT_MEASURES, STAR_DDL

VIEW_KEY = ["trade_month", "stock_symbol", "calendar_date"]
VIEW_DDL = ("calendar_date DATE, year INT, quarter INT, month INT, day INT, stock_symbol STRING, company_name STRING, "
            "industry STRING, sector STRING, open_price DECIMAL(20,10), close_price DECIMAL(20,10), "
            "high_price DECIMAL(20,10), low_price DECIMAL(20,10), volume BIGINT")
VIEW_COLUMNS = [column.split()[0] for column in VIEW_DDL.replace("(20,10)", "").split(", ")]
REFRESH_DDL = "year INT, month INT, view_rows BIGINT, added_rows BIGINT, changed_rows BIGINT, rewritten BOOLEAN"


class StoredStarView:
    """The stock facts of a warehouse with their calendar parts and company descriptions."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        folder = warehouse.path(warehouse.database, "_star_view")
        self.rows = MonthlyTable(warehouse.spark, f"{folder}/stock", VIEW_DDL)
        # The descriptions that the stored rows carry.
        self.companies = MonthlyTable(warehouse.spark, f"{folder}/companies", STAR_DDL["stock_dimension"])

    def read(self) -> DataFrame:
        return self.rows.read().select(VIEW_COLUMNS)

    def refresh(self, run_dates: Iterable[dt.date]) -> DataFrame:
        """Bring the view up to date after ``run_dates`` were loaded.

        Returns a row per month of the view: its rows now, how many of them are new or changed, and whether
        the month was written again. A refresh with nothing new writes nothing.
        """
        spark, companies = self.warehouse.spark, self.warehouse.table("stock_dimension")
        described = self.companies.read().select(companies.columns)
        redescribed = companies.exceptAll(described).union(described.exceptAll(companies)).select("stock_symbol").distinct()
        redescribed = redescribed.checkpoint()
        months = {*self.warehouse.touched_months(run_dates), *self._months_of(redescribed)}
        fresh = self._build(months, companies)
        changes = {row.trade_month: row for row in self._changes(fresh, self.rows.read(months)).collect()}
        self.rows.replace(fresh, changes)
        if not redescribed.isEmpty():  # last, so that a refresh that was cut off finds them again
            self.companies.replace(companies.withColumn("trade_month", F.lit(UNDATED)), [UNDATED])
        report = []
        for month, count in self.rows.row_counts().items():
            change = changes.get(month)
            report.append((month // 100, month % 100, count, change.added if change else 0,
                           change.changed if change else 0, change is not None))
        return spark.createDataFrame(report, REFRESH_DDL)

    def _months_of(self, symbols: DataFrame) -> list[int]:
        """The stored months with rows of some symbols; reads one column, and only if there are any symbols."""
        if symbols.isEmpty():
            return []
        held = self.rows.read().select("stock_symbol", "trade_month").join(symbols, "stock_symbol", "left_semi")
        return [row.trade_month for row in held.select("trade_month").distinct().collect()]

    def _build(self, months: Iterable[int], companies: DataFrame) -> DataFrame:
        fact = self.warehouse.fact_months("stock", months)
        columns = ["trade_month", "calendar_date", "stock_symbol", *FACT_MEASURES]
        view = calendar_parts(fact.select(columns)).join(companies, "stock_symbol", "left")
        return view.select(*VIEW_COLUMNS, "trade_month")

    def _changes(self, fresh: DataFrame, stored: DataFrame) -> DataFrame:
        """Per month that differs, how many rows are new, changed and gone."""
        both = fresh.withColumn("now", F.lit(1)).unionByName(stored.withColumn("now", F.lit(0)))
        values = F.struct(*(name for name in VIEW_COLUMNS if name not in VIEW_KEY))
        keys = both.groupBy(VIEW_KEY).agg(F.min("now").alias("first"), F.max("now").alias("last"),
                                          F.min(values).alias("low"), F.max(values).alias("high"))
        changed = (F.col("first") < F.col("last")) & ~F.col("low").eqNullSafe(F.col("high"))
        months = keys.groupBy("trade_month").agg(
            F.count_if(F.col("first") == 1).alias("added"), F.count_if(changed).alias("changed"),
            F.count_if(F.col("last") == 0).alias("gone"))
        return months.where("added + changed + gone > 0")
