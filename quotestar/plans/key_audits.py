"""Audits of the star's declared keys, kept current with every staged batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.operators.audits import broken_key_starts, key_audit_log
from quotestar.plans.monthly import MonthlyTable
from quotestar.plans.warehouse import Warehouse, month_number

STARTS_DDL = "kind STRING, symbol STRING, run_date DATE, violations BIGINT"


class KeyAudits:
    """What a warehouse's staged bars tell about the fact keys, stored by trade month.

    Lookups are few, so their audits are made from staging each time.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.starts = MonthlyTable(warehouse.spark, warehouse.path("audits", "fact_keys"), STARTS_DDL)

    def update(self, run_dates: Iterable[dt.date]) -> None:
        """Take in run dates that were staged, or staged again; reads only the months of their bars."""
        months = self.warehouse.touched_months(run_dates)
        bars = self.warehouse.staged_bars(months=months).withColumn("trade_month", month_number(F.col("trade_date")))
        self.starts.replace(broken_key_starts(bars), months)

    def log(self) -> DataFrame:
        """How each audit stood at every staged run date (see :func:`key_audit_log`)."""
        company, indices = (self.warehouse.staged(table) for table in ("company_info_staging", "indices_info_staging"))
        return key_audit_log(self.starts.read(), company, indices, self.warehouse.markers().select("run_date"))
