"""Operators on small hand-built inputs whose answers are known without any engine."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorfold.operators.bars import price_bars
from factorfold.operators.calendar import align_calendar
from factorfold.operators.liquidity import price_impact
from factorfold.operators.performance import active_return_stats, drawdown, performance_summary
from factorfold.operators.pit import point_in_time_join
from factorfold.operators.portfolios import (
    holding_returns,
    long_short,
    quantile_portfolios,
    screen_top_k,
    turnover,
)
from factorfold.operators.regression import factor_premium, market_beta
from factorfold.operators.returns import momentum, period_returns
from factorfold.operators.rolling import rolling_stats
from factorfold.operators.scores import factor_scores, winsorized_zscores
from factorfold.sources.clean import counted_prints, keep_latest

UTC = dt.timezone.utc
PRINTS = "trade_id long, asset_id long, ts timestamp, seq long, price double, qty double"


def ts(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2020, 3, 31, 23, minute, second, tzinfo=UTC)


def day(d: int) -> int:
    """Day of the month of the date `d` days after the epoch."""
    return (dt.datetime(1970, 1, 1) + dt.timedelta(days=d)).day


def by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_bar_ties_on_time_and_sequence_break_by_price(spark):
    rows = [(1, 7, ts(0), 5, 12.0, 3.0), (2, 7, ts(0), 5, 10.0, 1.0)]
    bar = price_bars(counted_prints(spark.createDataFrame(rows, PRINTS)), "month").first()
    assert (bar.open, bar.close, bar.high, bar.low) == (10.0, 12.0, 12.0, 10.0)
    assert (bar.volume, bar.notional, bar.vwap, bar.n_trades) == (4.0, 46.0, 11.5, 2)


def test_bars_count_copies_once_and_skip_bad_prints(spark):
    rows = [
        (1, 7, ts(0), 1, 10.0, 2.0), (1, 7, ts(0), 1, 10.0, 2.0),   # exact copies
        (2, 7, ts(1), 2, None, 5.0), (3, 7, ts(2), 3, 0.0, 5.0),    # null and zero price
        (4, 7, ts(3), 4, 11.0, None),                                # null quantity
        (5, 7, ts(4), 5, 12.0, 1.0),
        (6, 7, dt.datetime(2020, 4, 1, 0, 0, tzinfo=UTC), 1, 13.0, 1.0),  # next month in UTC
    ]
    bars = by_key(price_bars(counted_prints(spark.createDataFrame(rows, PRINTS)), "month")
                  .collect(), "period")
    march, april = 2020 * 12 + 2, 2020 * 12 + 3
    assert set(bars) == {(march,), (april,)}
    m = bars[(march,)]
    assert (m.open, m.close, m.volume, m.n_trades) == (10.0, 12.0, 3.0, 2)
    assert m.vwap == pytest.approx(32.0 / 3.0)
    day = price_bars(counted_prints(spark.createDataFrame(rows, PRINTS)), "day")
    assert sorted(r.day for r in day.collect()) == [dt.date(2020, 3, 31), dt.date(2020, 4, 1)]


def test_returns_use_calendar_neighbours_and_survive_zero_prices(spark):
    panel = spark.createDataFrame([(1, 0, 100.0), (1, 1, 110.0), (1, 3, 121.0),
                                   (2, 0, 0.0), (2, 1, 5.0)], "asset_id long, period long, vwap double")
    got = by_key(period_returns(panel).collect(), "asset_id", "period")
    assert got[(1, 0)].ret is None
    assert got[(1, 1)].ret == pytest.approx(0.1)
    assert got[(1, 3)].ret is None and got[(1, 1)].fwd_ret is None
    assert got[(2, 0)].ret is None and got[(2, 1)].ret is None


def test_momentum_skips_the_latest_month(spark):
    rows = [(1, p, float(100 + p)) for p in range(14) if p != 5]
    got = by_key(momentum(spark.createDataFrame(rows, "asset_id long, period long, vwap double"))
                 .collect(), "period")
    assert got[(12,)].momentum == pytest.approx(111.0 / 100.0 - 1)
    assert got[(13,)].momentum == pytest.approx(112.0 / 101.0 - 1)
    assert got[(6,)].momentum is None                   # month 5 has no price


def test_align_calendar_fills_at_most_max_stale(spark):
    closes = spark.createDataFrame([(1, 0, 1.0), (1, 5, 2.0), (1, 7, 3.0), (2, 4, 9.0)],
                                   "asset_id long, period long, close double")
    got = by_key(align_calendar(closes, "close", 3).collect(), "asset_id", "period")
    assert sorted(k[1] for k in got if k[0] == 1) == [0, 1, 2, 3, 5, 6, 7]
    assert (got[(1, 3)].close, got[(1, 3)].filled, got[(1, 3)].stale) == (1.0, True, 3)
    assert (got[(1, 6)].close, got[(1, 6)].stale) == (2.0, 1)
    assert (got[(1, 7)].filled, got[(1, 7)].stale) == (False, 0)
    assert [k for k in got if k[0] == 2] == [(2, 4)]


def test_rolling_stats_need_a_full_window(spark):
    rows = [(1, p, float(p)) for p in range(14)] + [(2, p, 1.0) for p in range(12) if p != 3]
    got = by_key(rolling_stats(spark.createDataFrame(rows, "asset_id long, period long, ret double"))
                 .collect(), "asset_id", "period")
    assert got[(1, 10)].mean_12 is None
    assert got[(1, 11)].mean_12 == pytest.approx(5.5)
    assert got[(1, 13)].sd_12 == pytest.approx(3.605551275463989)
    assert all(got[(2, p)].mean_12 is None for p in range(12) if p != 3)


def test_quintiles_exclude_null_signals_and_weights_sum_to_one(spark):
    rows = [(0, i, float(i % 7) if i != 3 else None) for i in range(1, 13)]
    q = quantile_portfolios(spark.createDataFrame(rows, "period long, asset_id long, s double"), "s")
    got = q.collect()
    assert len(got) == 11 and 3 not in {r.asset_id for r in got}
    sums = q.groupBy("portfolio_id").agg(F.sum("weight").alias("w")).collect()
    assert sorted(r.portfolio_id for r in sums) == [1, 2, 3, 4, 5]
    assert all(r.w == pytest.approx(1.0) for r in sums)


def test_holding_returns_rescale_over_priced_holdings(spark):
    holdings = spark.createDataFrame([(1, 0, 10, 0.5), (1, 0, 11, 0.5), (2, 0, 11, 1.0)],
                                     "portfolio_id long, period long, asset_id long, weight double")
    fwd = spark.createDataFrame([(10, 0, 0.1), (11, 0, None)],
                                "asset_id long, period long, fwd_ret double")
    got = holding_returns(holdings, fwd).collect()
    assert len(got) == 1
    assert (got[0].portfolio_id, got[0].period, got[0].ret) == (1, 1, pytest.approx(0.1))
    assert (got[0].n_assets, got[0].n_priced) == (2, 1)


def test_holding_returns_null_when_priced_weights_cancel(spark):
    holdings = spark.createDataFrame([(1, 0, 10, 0.5), (1, 0, 11, -0.5)],
                                     "portfolio_id long, period long, asset_id long, weight double")
    fwd = spark.createDataFrame([(10, 0, 0.1), (11, 0, 0.2)],
                                "asset_id long, period long, fwd_ret double")
    assert holding_returns(holdings, fwd).first().ret is None


def test_turnover_between_consecutive_rebalances(spark):
    holdings = spark.createDataFrame(
        [(1, 0, 1, 0.5), (1, 0, 2, 0.5), (1, 3, 2, 0.5), (1, 3, 3, 0.5), (1, 4, 4, 1.0)],
        "portfolio_id long, period long, asset_id long, weight double")
    got = by_key(turnover(holdings).collect(), "period")
    assert got[(0,)].prev_period is None and got[(0,)].turnover is None
    assert (got[(3,)].prev_period, got[(3,)].turnover) == (0, pytest.approx(0.5))
    assert got[(4,)].turnover == pytest.approx(1.0)


def test_drawdown_examples(spark):
    rows = [(1, 0, -0.2), (1, 1, 0.5), (1, 2, -0.25), (2, 0, 0.1), (2, 1, -1.0), (2, 2, 0.5),
            (3, 0, -1.5), (3, 1, 0.2)]
    got = by_key(drawdown(spark.createDataFrame(rows, "f long, t long, ret double"), "f", "t")
                 .collect(), "f", "t")
    assert [got[(1, t)].wealth for t in range(3)] == pytest.approx([0.8, 1.2, 0.9])
    assert [got[(1, t)].drawdown for t in range(3)] == pytest.approx([-0.2, 0.0, -0.25])
    assert [got[(2, t)].wealth for t in range(3)] == pytest.approx([1.1, 0.0, 0.0])
    assert [got[(2, t)].drawdown for t in range(3)] == pytest.approx([0.0, -1.0, -1.0])
    assert [got[(3, t)].wealth for t in range(2)] == [0.0, 0.0]


def test_performance_summary(spark):
    rows = [(1, t, r) for t, r in enumerate([0.01, 0.02, -0.01, 0.03])] + [(2, 0, 0.05),
                                                                            (3, 0, 0.1), (3, 1, -1.0),
                                                                            (4, 0, 0.01), (4, 1, 0.01)]
    got = by_key(performance_summary(spark.createDataFrame(rows, "f long, t long, ret double"),
                                     "f", "t").collect(), "f")
    r = [0.01, 0.02, -0.01, 0.03]
    wealth = 1.01 * 1.02 * 0.99 * 1.03
    mean = sum(r) / 4
    sd = (sum((x - mean) ** 2 for x in r) / 3) ** 0.5
    assert got[(1,)].ann_return == pytest.approx(wealth ** 3 - 1)
    assert got[(1,)].ann_vol == pytest.approx(sd * 12 ** 0.5)
    assert got[(1,)].sharpe == pytest.approx(mean / sd * 12 ** 0.5)
    assert got[(1,)].max_drawdown == pytest.approx(0.99 - 1)
    assert got[(2,)].ann_vol is None and got[(2,)].sharpe is None and got[(2,)].n_periods == 1
    assert got[(3,)].ann_return == -1.0 and got[(3,)].max_drawdown == -1.0
    assert got[(4,)].sharpe is None


def test_point_in_time_join_tolerance_and_ties(spark):
    rows = spark.createDataFrame([(1, t) for t in (1, 2, 4, 9)], "k long, t long").select(
        "k", F.timestamp_seconds(F.col("t") * 86400).alias("t"))
    facts = spark.createDataFrame([(1, 2, "A", 1), (1, 5, "B", 1), (1, 5, "C", 2)],
                                  "k long, ft long, v string, tb long").select(
        "k", F.timestamp_seconds(F.col("ft") * 86400).alias("ft"), "v", "tb")
    strict = point_in_time_join(rows, facts, "k", "t", "ft", ["v"], ["tb"], "3 days", strict=True)
    got = {r.t.day if r.t else None: r.v for r in strict.collect()}
    assert got == {day(1): None, day(2): None, day(4): "A", day(9): None}
    loose = point_in_time_join(rows, facts, "k", "t", "ft", ["v"], ["tb"], "3 days", strict=False)
    assert {r.t.day: r.v for r in loose.collect()} == {day(1): None, day(2): "A", day(4): "A",
                                                       day(9): None}
    at_five = spark.createDataFrame([(1, 6)], "k long, t long").select(
        "k", F.timestamp_seconds(F.col("t") * 86400).alias("t"))
    assert point_in_time_join(at_five, facts, "k", "t", "ft", ["v"], ["tb"]).first().v == "C"


def test_keep_latest_prefers_latest_then_greater_and_keeps_null(spark):
    rows = [(1, 1, 5.0), (1, 2, None), (2, 1, 1.0), (2, 1, 3.0), (3, 1, None), (3, 1, 2.0)]
    got = dict(keep_latest(spark.createDataFrame(rows, "k long, stamp long, v double"),
                           ["k"], "stamp", "v").collect())
    assert got == {1: None, 2: 3.0, 3: 2.0}


def test_screen_top_k_ranks_highest_first(spark):
    rows = [(0, i, float(i % 4)) for i in range(1, 9)] + [(1, 1, 1.0)]
    got = screen_top_k(spark.createDataFrame(rows, "period long, asset_id long, v double"), "v", 3)
    top = sorted((r.period, r["rank"], r.asset_id, r.weight) for r in got.collect())
    assert top == [(0, 1, 3, pytest.approx(1 / 3)), (0, 2, 7, pytest.approx(1 / 3)),
                   (0, 3, 2, pytest.approx(1 / 3)), (1, 1, 1, 1.0)]


def test_market_beta_recovers_a_linear_relation(spark):
    market = spark.createDataFrame([(p, m) for p, m in enumerate([0.01, -0.02, 0.03, 0.0])],
                                   "period long, market_ret double")
    rets = spark.createDataFrame(
        [(1, p, 0.001 + 1.5 * m) for p, m in enumerate([0.01, -0.02, 0.03, 0.0])]
        + [(2, 0, 0.05), (3, 0, 0.01), (3, 1, 0.01)], "asset_id long, period long, ret double")
    got = by_key(market_beta(rets, market).collect(), "asset_id")
    assert got[(1,)].beta == pytest.approx(1.5) and got[(1,)].alpha == pytest.approx(0.001)
    assert got[(1,)].r2 == pytest.approx(1.0)
    assert got[(2,)].n_obs == 1 and got[(2,)].beta is None
    assert got[(3,)].beta == pytest.approx(0.0, abs=1e-12) and got[(3,)].r2 is None


def test_factor_premium_t_statistic(spark):
    rows = []
    for p, slope in enumerate([1.0, 2.0, 3.0]):
        rows += [(p, a, float(a), slope * a) for a in range(1, 4)]
    rows += [(3, 1, 1.0, 0.5)]                          # one asset: no slope that month
    got = factor_premium(spark.createDataFrame(rows, "period long, asset_id long, x double, "
                                                     "fwd_ret double"), "x").first()
    assert got.n_periods == 3 and got.mean_slope == pytest.approx(2.0)
    assert got.t_stat == pytest.approx(2.0 * 3 ** 0.5 / 1.0)


def test_factor_scores_need_every_signal(spark):
    names = ["a", "b"]
    rows = [(i, 0, n, float(i * (1 if n == "a" else -1))) for i in range(1, 6) for n in names]
    rows.append((6, 0, "a", 100.0))
    got = by_key(factor_scores(spark.createDataFrame(rows, "asset_id long, period long, "
                                                           "signal string, value double"),
                               names).collect(), "asset_id")
    assert got[(6,)].score is None and got[(6,)].n_signals == 1
    assert got[(1,)].n_signals == 2
    a, b = np.array([1.0, 2, 3, 4, 5, 100]), -np.array([1.0, 2, 3, 4, 5])
    z = []
    for values in (a, b):
        clipped = np.clip(values, *np.quantile(values, [0.01, 0.99]))
        z.append(((clipped - clipped.mean()) / clipped.std(ddof=1))[:5])
    assert [got[(i,)].score for i in range(1, 6)] == pytest.approx((z[0] + z[1]) / 2)


def test_active_return_stats(spark):
    # binary fractions, so that equal active returns are exactly equal
    bench = spark.createDataFrame([(p, m) for p, m in enumerate([0.5, 0.25, -0.125, None])],
                                  "period long, market_ret double")
    rows = [(1, 0, 0.625), (1, 1, 0.25), (1, 2, -0.0625), (1, 3, 0.5), (2, 0, 0.75),
            (3, 0, 0.75), (3, 1, 0.5)]
    got = by_key(active_return_stats(spark.createDataFrame(rows, "f long, period long, ret double"),
                                     bench, "f").collect(), "f")
    active = [0.125, 0.0, 0.0625]
    mean = sum(active) / 3
    sd = (sum((a - mean) ** 2 for a in active) / 2) ** 0.5
    assert got[(1,)].n_obs == 3 and got[(1,)].mean_active == pytest.approx(mean)
    assert got[(1,)].tracking_error == pytest.approx(sd * 12 ** 0.5)
    assert got[(1,)].information_ratio == pytest.approx(mean / sd * 12 ** 0.5)
    assert got[(2,)].tracking_error is None and got[(2,)].information_ratio is None
    assert got[(3,)].information_ratio is None          # constant active return


def test_factor_scores_within_groups_standardize_separately(spark):
    rows = []
    for sector, shift in (("a", 0.0), ("b", 1000.0)):
        for i in range(1, 5):
            asset = i if sector == "a" else 10 + i
            rows += [(asset, 0, sector, "x", shift + i), (asset, 0, sector, "y", -shift - i)]
    df = spark.createDataFrame(rows, "asset_id long, period long, sector string, "
                                     "signal string, value double")
    got = by_key(factor_scores(df, ["x", "y"], within=["sector"]).collect(), "asset_id")
    # the same ranks inside each sector give the same score despite the shift
    for i in range(1, 5):
        assert got[(i,)].score == pytest.approx(got[(10 + i,)].score)
        assert got[(i,)].sector == "a" and got[(10 + i,)].n_signals == 2


def test_print_quality_counts(spark, tmp_path):
    # made-up prints for the test: a copy, an invalid print, a late print and a tenfold print
    from factorfold.plans.quality import print_quality

    base = dt.datetime(2020, 3, 2, 14, 30, tzinfo=UTC)

    def at(minutes: int) -> dt.datetime:
        return base + dt.timedelta(minutes=minutes)

    rows = [(1, 7, at(0), 1, 10.0, 1.0, at(0)), (1, 7, at(0), 1, 10.0, 1.0, at(0)),
            (2, 7, at(1), 2, 11.0, 1.0, at(12)), (3, 7, at(2), 3, None, 1.0, at(2)),
            (4, 7, at(3), 4, 100.0, 1.0, at(3)), (5, 7, at(4), 5, 9.0, 2.0, at(4))]
    schema = ("trade_id long, asset_id long, ts timestamp, seq long, price double, qty double, "
              "recv_ts timestamp")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "trades.parquet"))
    got = print_quality(spark, str(tmp_path)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.n_rows, r.n_prints, r.n_copies, r.n_invalid, r.n_late) == (6, 5, 1, 1, 1)
    assert r.n_outliers == 1                            # 100 against a median of 10.5


def test_long_short_needs_both_legs(spark):
    rows = [(5, 1, 0.10), (1, 1, 0.04), (5, 2, 0.02), (3, 2, 0.5), (1, 3, 0.01), (5, 3, None)]
    got = long_short(spark.createDataFrame(rows, "portfolio_id int, period long, ret double"),
                     5, 1).collect()
    assert [(r.period, r.long_ret, r.short_ret) for r in got] == [(1, 0.10, 0.04)]
    assert got[0].spread == pytest.approx(0.06)


def test_zscores_of_null_values_and_null_groups(spark):
    rows = [(g, i, v) for g in ("a", None) for i, v in enumerate([1.0, 2.0, None, 4.0, 9.0])]
    rows += [("b", 1, None), ("c", 1, 5.0), ("d", 1, 3.0), ("d", 2, 3.0)]
    got = {(r.g, r.i): r.z for r in winsorized_zscores(
        spark.createDataFrame(rows, "g string, i long, v double"), "v", ["g"], "i").collect()}
    values = np.array([1.0, 2, 4, 9])
    clipped = np.clip(values, *np.quantile(values, [0.01, 0.99]))
    want = dict(zip([0, 1, 3, 4], (clipped - clipped.mean()) / clipped.std(ddof=1)))
    assert len(got) == len(rows)
    for (g, i), z in got.items():
        assert z == (pytest.approx(want[i]) if g in ("a", None) and i in want else None)


def test_trading_costs_count_the_first_book_as_bought_from_cash(spark):
    books = spark.createDataFrame(
        [(1, 10, "A", 0.5), (1, 10, "B", 0.5), (1, 12, "B", 0.5), (1, 12, "C", 0.5)],
        "portfolio_id long, period long, asset_id string, weight double")
    got = {r.period: r.turnover for r in turnover(books, from_cash=True).collect()}
    assert got == {10: 0.5, 12: 0.5}
    assert {r.period: r.turnover for r in turnover(books).collect()} == {10: None, 12: 0.5}


def test_price_impact_measures_returns_over_days_without_trades(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2021, 1, 28), 10.0, 100.0), (1, dt.date(2021, 2, 3), 11.0, 1000.0),
         (1, dt.date(2021, 2, 4), 5.5, 500.0), (2, dt.date(2021, 2, 4), 7.0, 1.0)],
        "asset_id long, day date, close double, notional double")
    got = {(r.asset_id, r.period % 12): (r.n_days, r.illiquidity)
           for r in price_impact(days, scale=1.0).collect()}
    assert got == {(1, 0): (0, None), (2, 1): (0, None),
                   (1, 1): (2, pytest.approx((0.1 / 1000 + 0.5 / 500) / 2))}
