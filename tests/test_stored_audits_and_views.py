"""What is stored and kept current after loads equals what is made anew; overlapping and missing landings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotestar.operators.audits import broken_key_starts, key_audit_log
from quotestar.plans import star_jobs
from quotestar.plans.key_audits import KeyAudits
from quotestar.plans.monthly import MonthlyTable
from quotestar.plans.star_view import VIEW_COLUMNS, StoredStarView
from quotestar.plans.warehouse import month_number
from quotestar.session import scratch_dir
from quotestar.sources import tables as src
from tests.compare import assert_same_bag


def _rows(table):
    return [tuple(row) for row in table.collect()]


def test_replaced_months_leave_the_others_alone(spark):
    table = MonthlyTable(spark, scratch_dir(spark, "monthly"), "word STRING")
    assert table.read().isEmpty() and table.row_counts() == {}
    words = spark.createDataFrame([("a", 202001), ("b", 202001), ("c", 202002)], "word string, trade_month int")
    table.replace(words, [202001, 202002])
    table.replace(words.where("word = 'a'"), [202001])
    assert sorted(_rows(table.read())) == [("a", 202001), ("c", 202002)]
    assert _rows(table.read([202002, 202003])) == [("c", 202002)]
    table.replace(words, [])
    table.replace(words.where("false"), [202001])
    assert table.row_counts() == {202002: 1}


def test_a_refreshed_view_is_the_whole_view_and_a_second_refresh_writes_nothing(spark, odd_dir):
    wh = star_jobs._stage_everything(spark, odd_dir, "view")
    view, landed = StoredStarView(wh), wh.landed_run_dates()
    loads = [landed[:-1], landed[-1:]]
    for load in loads:
        wh.upsert_star(load)
        view.refresh(load)
    want = star_jobs.stock_star_view(spark, odd_dir).select(VIEW_COLUMNS)
    assert_same_bag(_rows(view.read()), _rows(want), "refreshed view")
    assert view.refresh(landed).where("rewritten or added_rows + changed_rows > 0").isEmpty()


def test_audits_kept_per_load_equal_full_ones_also_after_a_reload(spark, small_dir):
    tables = src.bar_lines(spark, small_dir), src.company_info(spark, small_dir), src.indices_info(spark, small_dir)
    wh = star_jobs.new_warehouse(spark, "audits")
    audits = KeyAudits(wh)
    days = sorted(row.run_date for row in tables[0].select("run_date").distinct().collect())
    half = len(days) // 2
    for load in (days[half:], days[:half], days[-3:]):  # the newest first; the last ones again
        wh.stage(*tables, load)
        audits.update(load)
    bars = wh.staged_bars().withColumn("trade_month", month_number(F.col("trade_date")))
    lookups = (wh.staged(name) for name in ("company_info_staging", "indices_info_staging"))
    want = key_audit_log(broken_key_starts(bars), *lookups, wh.markers().select("run_date"))
    assert_same_bag(_rows(audits.log()), _rows(want), "audit log")
    assert not want.where("audit = 'stock_fact_key' and violations > 0").isEmpty()


def test_overlapping_windows_hold_what_each_run_extracted(spark, small_dir):
    first, last, days_back = "2019-12-01", "2019-12-29", 30
    bars = {}
    for run in range(5):
        run_date = dt.date.fromisoformat(first) + dt.timedelta(days=7 * run)
        archive, members = src.quote_archive(spark, small_dir), src.watchlist_members(spark, small_dir)
        for bar in star_jobs.extract_week(archive, members, run_date, days_back).where("kind = 'stock'").collect():
            prices = [None if value is None or value != value else round(value, 6)
                      for value in (bar.open, bar.close, bar.high, bar.low, bar.volume)]
            bars.setdefault((bar.symbol, bar.trade_date), {})[run_date] = prices
    got = star_jobs.backfill_overlapping_weeks(spark, small_dir, first, last, days_back).collect()
    assert {(r.stock_symbol, r.calendar_date) for r in got} == set(bars) and len(got) == len(bars)
    for r in got:
        runs = bars[r.stock_symbol, r.calendar_date]
        assert (r.first_run, r.last_run) == (min(runs), max(runs))
        prices = [r.open_price, r.close_price, r.high_price, r.low_price, r.volume]
        assert [None if value is None else round(float(value), 6) for value in prices] == runs[max(runs)]
        assert r.corrected == (runs[min(runs)] != runs[max(runs)])
