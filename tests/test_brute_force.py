"""Operators on random inputs against plain-Python brute force.

Each test builds many keys with ties, nulls and gaps in one DataFrame,
runs the operator once, and recomputes every answer in Python.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from factorfold.operators.calendar import align_calendar
from factorfold.operators.performance import drawdown
from factorfold.operators.pit import point_in_time_join
from factorfold.operators.portfolios import turnover
from factorfold.sources.clean import keep_latest


def test_keep_latest_random(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(40), rng.randrange(5), rng.choice([None, 1.0, 2.0, rng.random()]))
            for _ in range(600)]
    got = dict(keep_latest(spark.createDataFrame(rows, "k long, stamp long, v double"),
                           ["k"], "stamp", "v").collect())
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        latest = max(r[1] for r in mine)
        values = [r[2] for r in mine if r[1] == latest and r[2] is not None]
        assert got[k] == (max(values) if values else None)


def test_turnover_random(spark):
    rng = random.Random(12)
    rows = []
    for p in range(6):
        for period in sorted(rng.sample(range(12), rng.randint(1, 6))):
            for a in rng.sample(range(8), rng.randint(1, 5)):
                rows.append((p, period, a, round(rng.uniform(-0.5, 1.0), 4)))
    got = {(r.portfolio_id, r.period): (r.prev_period, r.turnover)
           for r in turnover(spark.createDataFrame(
               rows, "portfolio_id long, period long, asset_id long, weight double")).collect()}
    book = defaultdict(dict)
    for p, period, a, w in rows:
        book[(p, period)][a] = w
    for p in {r[0] for r in rows}:
        periods = sorted(per for (q, per) in book if q == p)
        for i, per in enumerate(periods):
            prev, value = got[(p, per)]
            if i == 0:
                assert prev is None and value is None
                continue
            now, before = book[(p, per)], book[(p, periods[i - 1])]
            want = 0.5 * sum(abs(now.get(a, 0.0) - before.get(a, 0.0)) for a in set(now) | set(before))
            assert prev == periods[i - 1] and value == pytest.approx(want, abs=1e-12)


def test_align_calendar_random(spark):
    rng = random.Random(13)
    rows = []
    for a in range(30):
        for period in sorted(rng.sample(range(40), rng.randint(1, 12))):
            rows.append((a, period, float(period) + a / 100))
    got = {(r.asset_id, r.period): (r.close, r.filled, r.stale)
           for r in align_calendar(spark.createDataFrame(
               rows, "asset_id long, period long, close double"), "close", 3).collect()}
    seen = defaultdict(dict)
    for a, period, c in rows:
        seen[a][period] = c
    want = {}
    for a, closes in seen.items():
        for period in range(min(closes), max(closes) + 1):
            src = max(q for q in closes if q <= period)
            if period - src <= 3:
                want[(a, period)] = (closes[src], period != src, period - src)
    assert got == want


def test_point_in_time_join_random(spark):
    rng = random.Random(14)
    epoch = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    facts = [(rng.randrange(10), rng.randrange(100), rng.randrange(3), i) for i in range(200)]
    lefts = [(rng.randrange(10), rng.randrange(110)) for _ in range(300)]
    lefts = sorted(set(lefts))

    def at(day):
        return epoch + dt.timedelta(days=day)

    left_df = spark.createDataFrame([(k, t, at(t)) for k, t in lefts],
                                    "k long, day long, t timestamp")
    fact_df = spark.createDataFrame([(k, at(t), tb, i) for k, t, tb, i in facts],
                                    "k long, ft timestamp, tb long, fid long")
    got = {(r.k, r.day): r.fid for r in point_in_time_join(
        left_df, fact_df, "k", "t", "ft", ["fid"], ["tb", "fid"], "30 days").collect()}
    for k, t in lefts:
        known = [f for f in facts if f[0] == k and f[1] < t]
        want = None
        if known:
            best = max(known, key=lambda f: (f[1], f[2], f[3]))
            want = best[3] if t - best[1] <= 30 else None
        assert got[(k, t)] == want


def test_drawdown_random(spark):
    rng = random.Random(15)
    rows = [(f, t, rng.choice([rng.uniform(-0.3, 0.3), rng.uniform(-0.3, 0.3), -1.0, -1.2]))
            for f in range(20) for t in range(rng.randint(1, 30))]
    got = {(r.f, r.t): (r.wealth, r.drawdown) for r in drawdown(
        spark.createDataFrame(rows, "f long, t long, ret double"), "f", "t").collect()}
    for f in {r[0] for r in rows}:
        wealth, peak = 1.0, 1.0
        for _, t, ret in sorted(r for r in rows if r[0] == f):
            wealth = wealth * max(1.0 + ret, 0.0)
            peak = max(peak, wealth)
            w, d = got[(f, t)]
            assert math.isclose(w, wealth, rel_tol=1e-12, abs_tol=0.0)
            assert math.isclose(d, wealth / peak - 1.0, rel_tol=1e-12, abs_tol=1e-15)
            assert -1.0 <= d <= 0.0


def _ntile(n_rows: int, k: int) -> list[int]:
    k = min(k, n_rows)
    base, extra = divmod(n_rows, k)
    out = []
    for b in range(1, k + 1):
        out += [b] * (base + (1 if b <= extra else 0))
    return out


def test_quantile_portfolios_random(spark):
    from factorfold.operators.portfolios import quantile_portfolios

    rng = random.Random(16)
    rows = [(p, a, rng.choice([None, 0.5, 1.0, round(rng.gauss(0, 1), 3)]))
            for p in range(8) for a in rng.sample(range(100), rng.randint(1, 40))]
    got = {(r.period, r.asset_id): (r.portfolio_id, r.weight) for r in quantile_portfolios(
        spark.createDataFrame(rows, "period long, asset_id long, s double"), "s", 5).collect()}
    want = {}
    for p in {r[0] for r in rows}:
        ranked = sorted((r[2], r[1]) for r in rows if r[0] == p and r[2] is not None)
        buckets = _ntile(len(ranked), 5) if ranked else []
        sizes = {b: buckets.count(b) for b in set(buckets)}
        for (_, a), b in zip(ranked, buckets):
            want[(p, a)] = (b, 1.0 / sizes[b])
    assert got.keys() == want.keys()
    for key, (b, w) in want.items():
        assert got[key][0] == b and got[key][1] == pytest.approx(w)


def test_holding_returns_random(spark):
    from factorfold.operators.portfolios import holding_returns

    rng = random.Random(17)
    holdings = [(p, t, a, rng.choice([0.0, 0.1, 0.25, -0.1]))
                for p in range(5) for t in range(6) for a in rng.sample(range(20), 4)]
    fwd = [(a, t, rng.choice([None, round(rng.uniform(-0.2, 0.2), 4)]))
           for a in range(20) for t in range(6)]
    got = {(r.portfolio_id, r.period): r for r in holding_returns(
        spark.createDataFrame(holdings, "portfolio_id long, period long, asset_id long, "
                                        "weight double"),
        spark.createDataFrame(fwd, "asset_id long, period long, fwd_ret double")).collect()}
    ret_of = {(a, t): r for a, t, r in fwd}
    want = {}
    for p in range(5):
        for t in range(6):
            held = [(w, ret_of.get((a, t))) for q, u, a, w in holdings if (q, u) == (p, t)]
            if not held:
                continue
            priced = [(w, r) for w, r in held if r is not None]
            if priced:
                total = sum(w for w, _ in priced)
                value = sum(w * r for w, r in priced) / total if total != 0 else None
                want[(p, t + 1)] = (value, len(held), len(priced))
    assert got.keys() == want.keys()
    for key, (value, n_assets, n_priced) in want.items():
        row = got[key]
        assert (row.n_assets, row.n_priced) == (n_assets, n_priced)
        assert (row.ret is None) if value is None else row.ret == pytest.approx(value)
