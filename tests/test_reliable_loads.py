"""Landing, staging and reloading neither lose nor add rows; flat and odd series give no errors."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotestar.functions.casting import price_from_text
from quotestar.operators import analytics as an
from quotestar.operators.quality import adjustment_changes
from quotestar.plans import star_jobs
from quotestar.session import scratch_dir
from quotestar.sources import tables as src

RUN_DATE = dt.date(2020, 1, 5)
BAR = ("watchlist_id long, run_date date, symbol string, trade_date date, open double, high double, low double, "
       "close double, adj_close double, volume long")
LINE = ("kind string, file_name string, watchlist_id long, run_date date, landed_at timestamp_ntz, line_no int, "
        "symbol string, date string, open string, high string, low string, close string, adj_close string, "
        "volume string")
FACT = "stock_symbol string, calendar_date date, close_price double"


def _bars(spark, watchlists, run_date=RUN_DATE):
    day = run_date - dt.timedelta(days=2)
    rows = [(w, run_date, f"S{n:02}", day, 1.0, 2.0, 0.5, 1.5, 1.5, n) for w in watchlists for n in range(20)]
    return spark.createDataFrame(rows, BAR)


def _expected(spark, *pairs):
    return spark.createDataFrame(list(pairs), "run_date date, watchlist_id long")


def test_one_run_date_of_a_large_batch_reads_alone_by_path_and_name(spark, small_dir):
    wh = star_jobs._stage_everything(spark, small_dir, "exact")
    want = star_jobs.stage_run_date(spark, small_dir, str(RUN_DATE)).count()
    assert wh.staged_bars([RUN_DATE]).count() == want > 0
    named = [spark.table(f"staging_{wh.database}.{kind}_data_staging").where(F.col("run_date") == RUN_DATE).count()
             for kind in ("stock", "index")]
    assert sum(named) == want


def test_append_mode_stages_every_lookup_load(spark, small_dir):
    counts = {r.table_name: r.row_count for r in star_jobs.append_replay_counts(spark, small_dir, 1).collect()}
    company = src.company_info(spark, small_dir).select("symbol", "name", "sector", "industry").distinct()
    assert counts["stock_dimension"] == company.count()
    indices = src.indices_info(spark, small_dir).select("symbol", "name", "description").distinct()
    assert counts["market_index_dimension"] == indices.count()


def _lines(spark, run_date, closes):
    at = dt.datetime.combine(run_date, dt.time(6))
    rows = [("stock", f"stock_data_{run_date}.csv", 1, run_date, at, n + 2, symbol, day, "1", "1", "1", close, "1", "1")
            for n, (symbol, day, close) in enumerate(closes)]
    return spark.createDataFrame(rows, LINE)


def test_a_corrected_reload_brings_back_the_version_it_had_replaced(spark, small_dir):
    first, second = dt.date(2020, 1, 5), dt.date(2020, 1, 12)
    company, indices = src.company_info(spark, small_dir), src.indices_info(spark, small_dir)
    wh = star_jobs.new_warehouse(spark, "reload")

    def load(run_date, closes):
        wh.stage(_lines(spark, run_date, closes), company, indices, [run_date])
        wh.upsert_star([run_date])
        return {(r.stock_symbol, str(r.calendar_date), float(r.close_price)) for r in wh.fact("stock").collect()}

    load(first, [("X", "2020-01-03", "1")])
    assert load(second, [("X", "2020-01-03", "2"), ("Y", "2020-02-03", "3")]) == {
        ("X", "2020-01-03", 2.0), ("Y", "2020-02-03", 3.0)}
    assert load(second, [("Y", "2020-02-03", "3")]) == {("X", "2020-01-03", 1.0), ("Y", "2020-02-03", 3.0)}
    # A reload without any valid bar takes its bars away, also the only one of a month.
    assert load(second, [("Y", "no date", "3")]) == {("X", "2020-01-03", 1.0)}


def test_a_midweek_run_date_loads_what_it_extracts(spark, small_dir):
    bars = star_jobs.extract_week_bars(spark, small_dir, "2020-01-08").where("kind = 'stock'")
    fact = star_jobs.run_elt_week(spark, small_dir, "2020-01-08")
    assert fact.count() == bars.select("symbol", "trade_date").distinct().count() > 0


def test_text_with_a_final_line_break_is_no_price(spark):
    row = spark.createDataFrame([("12.5\n", "12.5")], "bad string, good string")
    assert tuple(row.select(*(price_from_text(F.col(c)).isNull() for c in row.columns)).first()) == (True, False)


def test_flat_short_and_unnamed_series(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(40)]
    rows = [("FLAT", day, 5.0) for day in days] + [("SHORT", day, 5.0) for day in days[:3]]
    rows += [(None, day, 5.0 + n % 3) for n, day in enumerate(days)]
    fact = spark.createDataFrame(rows, FACT)
    returns = an.daily_returns(fact)
    index = returns.where("stock_symbol is null").select(F.lit("^I").alias("index_symbol"), "calendar_date", "simple_return")
    beta = {r.stock_symbol: r for r in an.beta_to_index(returns, index, "^I").collect()}
    assert beta["FLAT"].correlation is None and beta[None].correlation == pytest.approx(1.0)
    assert "SHORT" not in beta
    volatility = an.rolling_volatility(fact).where("stock_symbol is null and vol_20 is not null")
    assert volatility.count() == 21


def test_ewma_follows_its_recursion_over_several_blocks(spark):
    squares = [((n * 7919) % 13 - 6) / 100 for n in range(2500)]
    start = dt.date(2010, 1, 1)
    rows = [("A", start + dt.timedelta(days=n), r) for n, r in enumerate(squares)]
    returns = spark.createDataFrame(rows, "stock_symbol string, calendar_date date, simple_return double")
    got = [r.ewma_vol for r in an.ewma_volatility(returns).orderBy("calendar_date").collect()]
    variance = squares[0] ** 2
    for n, value in enumerate(squares):
        variance = 0.94 * variance + 0.06 * value**2 if n else variance
        assert got[n] == pytest.approx(math.sqrt(variance), rel=1e-12)


def test_a_zero_adjusted_close_is_no_error(spark):
    rows = [("A", dt.date(2020, 1, n), 1.0, 1.0, 1.0, 1.0, price, 1, dt.datetime(2020, 2, 1)) for n, price in
            ((1, 1.0), (2, 0.0), (3, 1.0))]
    archive = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, "
                                    "close double, adj_close double, volume long, fetched_at timestamp_ntz")
    assert [r.trade_date.day for r in adjustment_changes(archive).collect()] == [2]


def test_period_returns_start_at_the_last_bar_before_the_period(spark):
    rows = [("A", dt.date(2023, 12, 29), 50.0), ("A", dt.date(2024, 2, 29), 80.0), ("A", dt.date(2024, 3, 25), 90.0),
            ("A", dt.date(2024, 3, 31), 100.0), ("A", dt.date(2024, 4, 1), float("nan")), ("B", dt.date(2024, 1, 1), 0.0)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, adj_close double")
    (row,) = an.period_returns(bars).collect()
    assert (row.symbol, row.as_of_date, row.return_1y) == ("A", dt.date(2024, 3, 31), None)
    assert [row.return_1w, row.return_1m, row.return_3m, row.return_ytd] == pytest.approx([0.25, 0.25, 1.0, 1.0])


def test_repaired_files_bring_their_weeks_and_a_second_repair_changes_nothing(spark, small_dir):
    before = star_jobs.price_series(spark, small_dir).select("stock_symbol", "calendar_date")
    wh = star_jobs._stage_everything(spark, small_dir, "repair")
    wh.upsert_star()
    keys = {r.calendar_date: r.date_key for r in wh.fact("stock").select("calendar_date", "date_key").distinct().collect()}
    star_jobs.repair(spark, small_dir, wh)
    once = wh.fact("stock").collect()
    repaired = spark.read.parquet(wh.path("repairs")).where("kind = 'stock'")
    assert {r.reason for r in repaired.collect()} == {"missing", "rejected"}
    loaded = {(r.stock_symbol, r.calendar_date) for r in once}
    assert {tuple(r) for r in before.collect()} < loaded
    assert all(r.date_key == keys.get(r.calendar_date, r.date_key) for r in once)
    archive = {(r.symbol, r.trade_date) for r in src.quote_archive(spark, small_dir).collect()}
    members = {(r.watchlist_id, r.symbol.strip().upper()) for r in src.watchlist_members(spark, small_dir).where(
        "kind = 'stock' and added_on is null and removed_on is null").collect()}
    for file in repaired.collect():
        week = [file.run_date - dt.timedelta(days=n) for n in range(1, 8)]
        wanted = {(symbol, day) for watchlist, symbol in members if watchlist == file.watchlist_id for day in week}
        assert wanted & archive <= loaded
    star_jobs.repair(spark, small_dir, wh)
    assert sorted(map(str, wh.fact("stock").collect())) == sorted(map(str, once))
