"""Target books on daily prices, and trailing regressions, against values worked out apart."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from factorfold.operators.regression import trailing_regression
from factorfold.plans import portfolio_backtest, portfolio_value_at_risk
from factorfold.sources.tables import SCHEMAS, table_path

A, B, UNPRICED = 1, 2, 3


def _tables(spark, root, days, prices, weights) -> str:
    """Made-up tables: index days, (asset, day, price) prints and (book, month end, asset, weight)."""
    noon = dt.time(12, tzinfo=dt.timezone.utc)
    rows = {
        "index_levels": [(1, "MKT", day, 100.0) for day in days],
        "trades": [(i, asset, dt.datetime.combine(day, noon), 1, price, 1.0, None, None, None,
                    dt.datetime.combine(day, noon)) for i, (asset, day, price) in enumerate(prices)],
        "target_weights": [(book, day, asset, weight, dt.datetime.combine(day, noon))
                           for book, day, asset, weight in weights],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(table_path(str(root), name))
    return str(root)


def test_books_drift_pay_for_trades_and_stay_lost(spark, tmp_path):
    jan30, jan31, feb3, feb28, mar2 = days = [
        dt.date(2020, 1, 30), dt.date(2020, 1, 31), dt.date(2020, 2, 3), dt.date(2020, 2, 28),
        dt.date(2020, 3, 2)]
    root = _tables(
        spark, tmp_path, days,
        # the print of a Saturday counts on the Monday after
        [(A, jan31, 10.0), (A, dt.date(2020, 2, 1), 20.0), (B, jan30, 10.0), (B, mar2, 5.0)],
        [(1, jan31, A, 0.5), (1, jan31, B, 0.5), (1, jan31, UNPRICED, 0.2), (1, feb28, B, 1.0),
         (2, jan31, A, -1.5), (2, feb28, B, 1.0)])
    got = {(r.portfolio_id, r.day): (r.value, r.turnover)
           for r in portfolio_backtest(spark, root).collect()}
    sold = 0.999 * 1.5 * (1 - 0.002 * 2 / 3)
    want = {(1, jan31): (0.999, 0.5), (1, feb3): (0.999 * 1.5, 0.0), (1, feb28): (sold, 2 / 3),
            (1, mar2): (sold / 2, 0.0), (2, jan31): (0.9985, 0.75), (2, feb3): (0.0, 0.0),
            (2, feb28): (0.0, 0.0), (2, mar2): (0.0, 0.0)}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-12)


def test_value_at_risk_replays_the_latest_days(spark, tmp_path):
    days = [d for d in (dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(400)) if d.weekday() < 5]
    prices = 100 * np.exp(np.cumsum(np.random.default_rng(5).normal(0, 0.02, len(days))))
    jan, nov = dt.date(2021, 1, 29), dt.date(2020, 11, 30)  # November has too few days behind it
    root = _tables(spark, tmp_path, days, [(A, d, float(p)) for d, p in zip(days, prices)],
                   [(1, nov, A, 1.0), (1, jan, A, -0.5), (2, jan, UNPRICED, 1.0)])
    end = days.index(jan) + 1
    lowest = np.sort(-0.5 * (prices[1:end] / prices[:end - 1] - 1)[-260:])[:13]
    got = {(r.portfolio_id, r.period): (r.var_95, r.es_95)
           for r in portfolio_value_at_risk(spark, root).collect()}
    assert got.keys() == {(1, 2021 * 12), (2, 2021 * 12)}
    assert got[1, 2021 * 12] == pytest.approx((-lowest[-1], -lowest.mean()), rel=1e-9)
    assert got[2, 2021 * 12] == (0.0, 0.0)


def test_trailing_regression_equals_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(p, *map(float, rng.normal(size=4))) for p in range(8) for _ in range(5)]
    frame = spark.createDataFrame(rows, "period long, a double, b double, c double, y double")
    got = {r.period: r for r in trailing_regression(frame, ["a", "b", "c"], "y", 3).collect()}
    assert sorted(got) == list(range(1, 11))
    for p, row in got.items():
        past = np.array([r[1:] for r in rows if p - 3 <= r[0] < p])
        fit = np.linalg.lstsq(np.c_[np.ones(len(past)), past[:, :3]], past[:, 3], rcond=None)[0]
        assert row.n_train == len(past)
        assert (row.intercept, row.beta_a, row.beta_b, row.beta_c) == pytest.approx(tuple(fit))


def test_trailing_regression_is_null_where_factors_repeat_each_other(spark):
    rows = [(0, float(i), 2.0 * i + 1, float(i * i)) for i in range(9)]
    frame = spark.createDataFrame(rows, "period long, a double, b double, y double")
    (row,) = trailing_regression(frame, ["a", "b"], "y", 1).collect()
    assert (row.n_train, row.intercept, row.beta_a, row.beta_b) == (9, None, None, None)
