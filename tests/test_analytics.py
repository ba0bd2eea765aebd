"""Analytics without reference SQL, checked against brute-force Python on rows built here.

The prices and returns below are made up for the tests; they include NULLs, ties, a symbol
with one bar, a flat series and a zero price.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from quotestar.operators import analytics as an
from quotestar.operators import models

D0 = dt.date(2021, 1, 4)


def _day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def _series(seed: int, n: int) -> list[float | None]:
    rnd = random.Random(seed)
    out, p = [], 100.0
    for _ in range(n):
        p = max(0.0, p * (1 + rnd.uniform(-0.05, 0.05)))
        out.append(round(p, 2) if rnd.random() > 0.1 else None)
    return out


@pytest.fixture(scope="module")
def closes():
    data = {
        "AAA": _series(1, 60),
        "BBB": _series(2, 45),
        "ONE": [12.5],
        "FLAT": [10.0] * 8,
        "UP": [1.0, 2.0, 2.0, 3.0],
        "TIES": [5.0, 3.0, 5.0, 3.0, 4.0],
        "ZERO": [0.0, 0.0, 1.0, 0.5],
        "NULLS": [None, 7.0, None, 3.5],
    }
    return {s: [(_day(i), c) for i, c in enumerate(v)] for s, v in data.items()}


def _brute_drawdown(series):
    best = (0.0, None, None)
    peak = None
    for day, close in series:
        if close is None:
            continue
        if peak is None or close > peak[0]:
            peak = (close, day)
        dd = close / peak[0] - 1 if peak[0] != 0 else 0.0
        if dd < best[0] - 1e-15 or (abs(dd - best[0]) <= 1e-15 and dd < 0 and day < best[2]):
            best = (dd, peak[1], day)
    return best if best[0] < 0 else (0.0, None, None)


def test_max_drawdown_matches_brute_force(spark, closes):
    rows = [(s, d, None if c is None else Decimal(str(c))) for s, v in closes.items() for d, c in v]
    fact = spark.createDataFrame(rows, "stock_symbol string, calendar_date date, close_price decimal(20,10)")
    got = {r.stock_symbol: (r.max_drawdown, r.peak_date, r.trough_date) for r in an.max_drawdown(fact).collect()}
    want = {s: _brute_drawdown(v) for s, v in closes.items() if any(c is not None for _, c in v)}
    assert set(got) == set(want)
    for s, (dd, peak, trough) in want.items():
        assert math.isclose(got[s][0], dd, abs_tol=1e-12), s
        assert got[s][1:] == (peak, trough), s


def _returns_rows(closes):
    rows = []
    for s, v in closes.items():
        prev = None
        for d, c in v:
            if prev is not None and c is not None and prev not in (None, 0):
                rows.append((s, d, c / prev - 1))
            prev = c
    return rows


def test_ewma_volatility_follows_its_recursion(spark, closes):
    rows = _returns_rows(closes)
    returns = spark.createDataFrame(rows, "stock_symbol string, calendar_date date, simple_return double")
    got = {(r.stock_symbol, r.calendar_date): r.ewma_vol for r in an.ewma_volatility(returns).collect()}
    want = {}
    for s in {r[0] for r in rows}:
        v = None
        for _, d, r in sorted(x for x in rows if x[0] == s):
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            want[(s, d)] = math.sqrt(v)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-15), k


def test_beta_and_correlation_match_numpy(spark):
    rnd = random.Random(7)
    idx = [(_day(i), rnd.gauss(0, 0.01)) for i in range(80) if i % 7 != 3]
    stocks = []
    for s, b in (("AAA", 1.5), ("BBB", -0.4), ("FEW", 1.0)):
        n = 80 if s != "FEW" else 5
        for i in range(n):
            if i % 11 == 0:
                continue
            stocks.append((s, _day(i), b * (idx[i % len(idx)][1] if i < len(idx) else 0.0) + rnd.gauss(0, 0.002)))
    sr = spark.createDataFrame(stocks, "stock_symbol string, calendar_date date, simple_return double")
    ir = spark.createDataFrame([("^IDX", d, r) for d, r in idx] + [("^OTHER", _day(1), 0.5)],
                               "index_symbol string, calendar_date date, simple_return double")
    got = {r.stock_symbol: r for r in an.beta_to_index(sr, ir, "^IDX", min_pairs=10).collect()}
    idx_by_day = dict(idx)
    for s in ("AAA", "BBB"):
        pairs = [(r, idx_by_day[d]) for sym, d, r in stocks if sym == s and d in idx_by_day]
        x = np.array([p[1] for p in pairs])
        y = np.array([p[0] for p in pairs])
        assert got[s].pairs == len(pairs)
        assert math.isclose(got[s].beta, np.cov(y, x, ddof=1)[0, 1] / np.var(x, ddof=1), rel_tol=1e-9)
        assert math.isclose(got[s].correlation, np.corrcoef(y, x)[0, 1], rel_tol=1e-9)
    assert "FEW" not in got


def test_index_correlations_match_pairwise_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for s in ("^A", "^B", "^C"):
        for i in range(60):
            if rnd.random() < 0.15:
                continue
            rows.append((s, _day(i), rnd.gauss(0, 0.01)))
    returns = spark.createDataFrame(rows, "index_symbol string, calendar_date date, simple_return double")
    got = {(r.index_a, r.index_b): r for r in an.return_correlations(returns, ["^A", "^B", "^C"], 10).collect()}
    by = {s: {d: r for sym, d, r in rows if sym == s} for s in ("^A", "^B", "^C")}
    for a in by:
        for b in by:
            if a == b:
                continue
            days = sorted(set(by[a]) & set(by[b]))
            want = np.corrcoef([by[a][d] for d in days], [by[b][d] for d in days])[0, 1]
            assert got[(a, b)].pairs == len(days)
            assert math.isclose(got[(a, b)].correlation, want, rel_tol=1e-9)
    assert len(got) == 6


def test_volatility_forecast_matches_least_squares(spark):
    rnd = np.random.default_rng(4)
    series = {"AAA": rnd.normal(0, 0.02, 90), "BBB": rnd.normal(0, 0.01, 60), "FEW": rnd.normal(0, 0.01, 21), "EDGE": rnd.normal(0, 0.03, 22)}
    rows = [(name, _day(i), float(r)) for name, values in series.items() for i, r in enumerate(values)]
    rows += [("AAA", _day(500), None), (None, _day(0), 0.5)]
    returns = spark.createDataFrame(rows, "stock_symbol string, calendar_date date, simple_return double")
    got = {r.stock_symbol: r for r in models.volatility_forecast(returns).collect()}

    def features(s, at):
        return [1.0, s[at], s[at - 4 : at + 1].mean(), s[at - 21 : at + 1].mean()]

    squares = {name: values**2 for name, values in series.items() if len(values) >= 22}
    known = [(features(s, at), s[at + 1 : at + 6].mean()) for s in squares.values() for at in range(21, len(s) - 5)]
    weights = np.linalg.lstsq(np.array([x for x, _ in known]), np.array([y for _, y in known]), rcond=None)[0]
    assert set(got) == set(squares)
    for name, s in squares.items():
        last = features(s, len(s) - 1)
        assert got[name].as_of_date == _day(len(s) - 1) and got[name].train_rows == len(known)
        assert got[name].forecast_vol == pytest.approx(math.sqrt(252 * max(0.0, weights @ last)), rel=1e-8)
        assert got[name].recent_vol == pytest.approx(math.sqrt(252 * last[3]), rel=1e-12)
    (alone,) = models.volatility_forecast(returns.where("stock_symbol = 'EDGE'")).collect()
    assert alone.forecast_vol is None and alone.train_rows == 0
