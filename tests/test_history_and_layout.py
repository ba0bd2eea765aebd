"""Corrections over time, the clustered layout, the append-mode chain and the learned scores."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from quotestar.operators.history import stock_fact_history
from quotestar.operators.incremental import price_series
from quotestar.operators.models import bad_tick_scores, return_profile_clusters
from quotestar.plans import audit_jobs, star_jobs
from quotestar.sources import tables as src
from tests.compare import assert_same_bag

LINE = ("kind string, file_name string, watchlist_id long, run_date date, landed_at timestamp_ntz, line_no int, "
        "symbol string, date string, open string, high string, low string, close string, adj_close string, "
        "volume string")
ARCHIVE = ("symbol string, trade_date date, open double, high double, low double, close double, adj_close double, "
           "volume long, fetched_at timestamp_ntz")
VALUES = ["stock_symbol", "calendar_date", "open_price", "close_price", "high_price", "low_price", "volume"]


def _lines(spark, landings):
    """Made-up landings: (file, run date's day, hour landed, [(symbol, date, close)])."""
    rows = []
    for file, day, hour, bars in landings:
        at = dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)
        rows += [("stock", file, 1, dt.date(2020, 1, day), at, n, symbol, date, "1", "1", "1", close, "1", "1")
                 for n, (symbol, date, close) in enumerate(bars)]
    return spark.createDataFrame(rows, LINE)


def test_history_replays_the_load_at_every_landing(spark):
    x, y = "2020-01-02", "2020-01-03"
    lines = _lines(spark, [
        ("a", 5, 1, [("X", x, "1"), ("X", y, "5"), (None, x, "7")]),
        ("b", 5, 2, [("X", x, "1"), ("X", x, "1")]),  # another watchlist's copy, twice
        ("a", 5, 3, [("X", x, "2"), (None, x, "7")]),  # corrected; y withdrawn
        ("b", 5, 4, [("X", x, "bad")]),  # rejected, yet it replaces the copy
        ("c", 12, 5, [("X", y, "5"), ("X", x, "3")]),  # a later run date wins; y comes back
        ("c", 12, 6, [("X", y, "5")]),
    ])
    history = stock_fact_history(lines).collect()
    for hour in range(1, 7):
        at = dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)
        want = price_series(lines.where(F.col("landed_at") <= at), "stock").select(VALUES).collect()
        got = [tuple(r[name] for name in VALUES) for r in history
               if r.valid_from <= at and (r.valid_to is None or at < r.valid_to)]
        assert_same_bag(got, [tuple(r) for r in want], f"hour {hour}")
    closes = sorted((r.version, float(r.close_price)) for r in history if (r.stock_symbol, str(r.calendar_date)) == ("X", x))
    assert closes == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 2.0)]


def test_open_history_is_the_loaded_fact(spark, odd_dir):
    still = audit_jobs.stock_fact_history(spark, odd_dir).where("valid_to is null").select(VALUES)
    fact = star_jobs.price_series(spark, odd_dir).select(VALUES)
    assert_same_bag([tuple(r) for r in still.collect()], [tuple(r) for r in fact.collect()], "open history")


def test_clustered_files_are_sorted_and_hold_the_fact(spark, small_dir):
    paths = star_jobs.clustered_facts(spark, small_dir)
    for kind, path in paths.items():
        place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
        rows = spark.read.parquet(path).select(place, "date_key", f"{kind}_symbol").orderBy("place").collect()
        for one, following in zip(rows, rows[1:]):
            if one.place[0] == following.place[0]:
                assert (one[1], one[2] or "") <= (following[1], following[2] or "")
    whole = star_jobs.populate_star_append(spark, small_dir)
    inside = whole.where("calendar_date between '2019-10-15' and '2019-12-31'").count()
    report = star_jobs.clustered_fact_date_range(spark, small_dir, "2019-10-15", "2019-12-31").collect()[0]
    assert (report.total_rows, report.range_rows) == (whole.count(), inside)
    assert inside < report.scanned_rows < report.total_rows and report.scanned_files < report.total_files
    report = star_jobs.clustered_fact_date_range(spark, small_dir, "1900-01-01", "2100-01-01").collect()[0]
    assert report.range_rows == report.scanned_rows == report.total_rows


def test_append_mode_weeks_repeat_each_line_for_every_pair_of_transforms(spark, small_dir):
    rows = star_jobs.run_elt_append(spark, small_dir, "2019-12-29", "2020-01-05").collect()
    keys = Counter((r.stock_symbol, r.calendar_date) for r in rows)
    watchlists = Counter()
    for day in ("2019-12-29", "2020-01-05"):
        bars = star_jobs.extract_week_bars(spark, small_dir, day).where("kind = 'stock'").collect()
        for bar in bars:  # staged once per watchlist; seen by two transforms, or by the last one only
            watchlists[bar.symbol, bar.trade_date] += 3 if day < "2020" else 1
    assert keys == watchlists and keys


def test_a_planted_bad_tick_ranks_first(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(60)]
    closes = {day: 100 + n % 4 for n, day in enumerate(days)}
    closes[days[30]] = 1000
    lines = _lines(spark, [("a", 5, 1, [("X", str(day), str(close)) for day, close in closes.items()] + [
        ("NEW", "2020-01-01", "5"), ("X", None, "5"), ("X", "2020-05-01", "0")])])
    scores = bad_tick_scores(lines, spark.createDataFrame([], ARCHIVE)).collect()
    assert len(scores) == 62
    dated = {(r.symbol, r.trade_date): r for r in scores}
    assert dated["NEW", days[0]].score is None and dated["X", dt.date(2020, 5, 1)].score == 1
    priced = [r for r in scores if r.symbol == "X" and r.close > 0 and r.trade_date > days[0]]
    assert all(r.score is not None for r in priced)
    assert max(priced, key=lambda r: r.score).trade_date == days[30]
    assert [r.trade_date for r in priced if r.suspect] == [days[30]]


def test_stocks_with_few_returns_stay_without_a_cluster(spark):
    day = dt.date(2020, 1, 1)
    rows = [(name, day + dt.timedelta(days=n), size * (-1) ** n) for name, size, count in
            (("CALM", 0.01, 30), ("CALM2", 0.011, 30), ("WILD", 0.5, 30), ("SHORT", 0.01, 3)) for n in range(count)]
    returns = spark.createDataFrame(rows, "stock_symbol string, calendar_date date, simple_return double")
    cluster = {r.stock_symbol: r.cluster for r in return_profile_clusters(returns, k=2).collect()}
    assert cluster["SHORT"] is None and cluster["CALM"] == cluster["CALM2"] != cluster["WILD"]


def test_landed_lines_add_up(spark, odd_dir):
    counts = audit_jobs.load_reconciliation(spark, odd_dir)
    assert counts.where("absorbed_lines < 0").isEmpty()
    facts = {r.kind: r.n for r in counts.groupBy("kind").agg(F.sum("fact_rows").alias("n")).collect()}
    assert facts["stock"] == price_series(src.bar_lines(spark, odd_dir, "stock"), "stock").count()
