"""Risk metrics in both conventions against a NumPy brute force over made-up price series."""

import datetime as dt
import math

import numpy as np
import pytest

from starloom.plans.risk import arithmetic, drawdown_periods, geometric, series_points


@pytest.fixture(scope="module")
def prices(spark):
    rng = np.random.default_rng(42)
    rows = []
    start = dt.date(2024, 1, 1)
    for s in ("up", "noisy", "flat"):
        p = 100.0
        for i in range(60):
            if s == "up":
                p *= 1.01
            elif s == "noisy":
                p *= float(1 + rng.normal(0.001, 0.02))
            rows.append((s, start + dt.timedelta(days=i), p))
    return spark.createDataFrame(rows, "coin_id string, day date, close double"), rows


def _series(rows, name):
    return np.array([p for s, _, p in rows if s == name])


def test_arithmetic_matches_numpy(prices):
    df, rows = prices
    got = {r["coin_id"]: r for r in arithmetic(series_points(df)).collect()}
    p = _series(rows, "noisy")
    r = p[1:] / p[:-1] - 1
    g = got["noisy"]
    assert g["n"] == len(r)
    assert math.isclose(g["annual_return"], r.mean() * 252, rel_tol=1e-9)
    assert math.isclose(g["volatility"], r.std(ddof=1) * math.sqrt(252), rel_tol=1e-9)
    ex = r - 0.02 / 252
    assert math.isclose(g["sharpe"], ex.mean() / r.std(ddof=1) * math.sqrt(252), rel_tol=1e-9)
    assert math.isclose(g["sortino"], ex.mean() / r[r < 0].std(ddof=1) * math.sqrt(252), rel_tol=1e-9)
    assert math.isclose(g["var_hist_95"], -np.quantile(r, 0.05), rel_tol=1e-9)
    assert math.isclose(g["max_drawdown"], -(p / np.maximum.accumulate(p) - 1).min(), rel_tol=1e-9)
    assert got["up"]["max_drawdown"] == 0.0 and got["up"]["sortino"] == math.inf
    assert got["flat"]["sharpe"] == 0.0


def test_geometric_matches_numpy(prices):
    df, rows = prices
    got = {r["coin_id"]: r for r in geometric(series_points(df)).collect()}
    p = _series(rows, "noisy")
    r = p[1:] / p[:-1] - 1
    g = got["noisy"]
    ann = np.prod(1 + r) ** (252 / len(r)) - 1
    assert math.isclose(g["annual_return"], ann, rel_tol=1e-9)
    assert math.isclose(g["var_95"], np.quantile(r, 0.05), rel_tol=1e-9)
    assert -1 <= g["max_drawdown"] <= 0
    assert math.isclose(g["positive_share"], (r > 0).mean(), rel_tol=1e-12)
    assert got["up"]["sortino"] == math.inf


def test_drawdown_days(prices):
    df, rows = prices
    got = {r["coin_id"]: r for r in drawdown_periods(series_points(df)).collect()}
    assert got["up"]["max_drawdown"] == 0.0 and got["up"]["peak_day"] == got["up"]["trough_day"] == dt.date(2024, 1, 1)
    days = [d for s, d, _ in rows if s == "noisy"]
    p = _series(rows, "noisy")
    dd = p / np.maximum.accumulate(p) - 1
    t = int(np.argmin(dd))
    peak_val = np.maximum.accumulate(p)[t]
    peak = min(i for i in range(t + 1) if p[i] == peak_val)
    assert (got["noisy"]["trough_day"], got["noisy"]["peak_day"]) == (days[t], days[peak])
