"""The weekly chain run for many weeks at once equals running the weeks one by one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotestar.functions.calendar import sundays
from quotestar.plans import star_jobs
from quotestar.sources import tables as src
from tests.compare import assert_same_bag

FIRST, LAST = "2019-10-27", "2019-11-17"


def _rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


def test_batched_backfill_equals_weeks_in_turn(spark, small_dir):
    together = star_jobs.backfill_weeks(spark, small_dir, FIRST, LAST)
    in_turn = star_jobs.backfill_weeks(spark, small_dir, FIRST, LAST, in_turn=True)
    assert together.count() > 0
    assert_same_bag(_rows(together), _rows(in_turn), "backfill")


def test_backfill_is_the_union_of_single_weeks(spark, small_dir):
    weeks = [str(d) for d in sundays(FIRST, LAST)]
    union = []
    for w in weeks:
        union += _rows(star_jobs.run_elt_week(spark, small_dir, w), drop=["date_key"])
    got = star_jobs.backfill_weeks(spark, small_dir, FIRST, LAST)
    assert_same_bag(_rows(got, drop=["date_key"]), union, "backfill union")
    keys = sorted({(r.calendar_date, r.date_key) for r in got.collect()})
    assert keys and [k for _, k in keys] == list(range(1, len(keys) + 1))


def test_repeated_backfill_changes_nothing(spark, small_dir):
    wh = star_jobs.new_warehouse(spark, "repeat")
    weeks = sundays(FIRST, LAST)
    star_jobs.run_elt(spark, small_dir, wh, weeks)
    once = _rows(wh.fact("stock"))
    star_jobs.run_elt(spark, small_dir, wh, weeks)
    assert_same_bag(_rows(wh.fact("stock")), once, "repeated backfill")


def test_lookups_for_many_run_dates_match_one_at_a_time(spark, odd_dir):
    company = src.company_info(spark, odd_dir)
    loads = sorted(r.run_date for r in company.select("run_date").distinct().collect())
    # Run dates before, on and between the loads.
    asked = sorted({loads[0] - dt.timedelta(days=3), *loads, *(d + dt.timedelta(days=2) for d in loads)})
    want = []
    for r in asked:
        want += _rows(star_jobs.lookups_as_of(company, r))
    got = star_jobs.lookups_as_of_dates(company, asked)
    assert_same_bag(_rows(got.select(*company.columns)), want, "lookups as of")
    assert got.where(F.col("run_date") < F.lit(loads[0])).count() == 0
