"""Calendar parts and run-date window bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_parts(df: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Add day of month, month, quarter and year of ``date_col`` (NULL for a NULL date)."""
    d = F.col(date_col)
    return df.withColumns(
        {"day": F.dayofmonth(d), "month": F.month(d), "quarter": F.quarter(d), "year": F.year(d)}
    )


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def batch_bounds(run_date: str | dt.date, days_back: int = 7) -> tuple[dt.date, dt.date]:
    """The window [run_date - days_back, run_date) a weekly run extracts; the end is exclusive."""
    end = to_date(run_date)
    return end - dt.timedelta(days=days_back), end


def in_window(c: Column, run_date: str | dt.date, days_back: int = 7) -> Column:
    start, end = batch_bounds(run_date, days_back)
    return (c >= F.lit(start)) & (c < F.lit(end))


def week_start(c: Column) -> Column:
    """Monday of the ISO week holding date ``c``."""
    return F.date_trunc("week", c).cast("date")


def sundays(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every Sunday from ``first`` to ``last`` inclusive (``first`` must be a Sunday)."""
    start, end = to_date(first), to_date(last)
    if start.weekday() != 6:
        raise ValueError(f"{start} is not a Sunday")
    return [start + dt.timedelta(days=7 * i) for i in range((end - start).days // 7 + 1)]
