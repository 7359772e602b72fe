"""Totals and prices handed from slice to slice, and validity intervals, against plain loops.

All prints and accounts are drawn at random for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from factorfold.functions.time import instant_month_period
from factorfold.operators.slices import overlapping_covariance, running_total, volume_bars, with_reference
from factorfold.operators.versions import valid_at, value_versions

EPOCH = dt.datetime(2021, 1, 31, 23, 0, tzinfo=dt.timezone.utc)
FUND = 9
SCHEMA = "trade_id long, asset_id long, ts timestamp, seq long, price double, qty double"


def at(seconds: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def prints():
    """Prints of four assets over two hours and a month's end, many at one instant; asset 3 trades once."""
    draw = random.Random(21)
    rows = [(i, draw.choice([1, 1, 1, 2, FUND]), at(draw.randrange(0, 7200, 20)), draw.randrange(2),
             draw.choice([10.0, 11.0, 12.5]), float(draw.choice([1, 40, 900]))) for i in range(700)]
    return [*rows, (700, 3, at(30), 0, 5.0, 2.0)]


@pytest.fixture(scope="module")
def feed(spark, prints):
    return spark.createDataFrame(prints, SCHEMA).repartition(4)


@pytest.mark.parametrize("minutes", [1, 7, 100_000])
def test_running_total_does_not_depend_on_slices(feed, prints, minutes):
    found = running_total(feed, "asset_id", ["ts", "seq", "trade_id"], "qty", "before", minutes)
    total, want = defaultdict(float), {}
    for trade_id, asset, _, _, _, qty in sorted(prints, key=lambda r: (r[2], r[3], r[0])):
        want[trade_id] = total[asset]
        total[asset] += qty
    assert {r.trade_id: r.before for r in found.collect()} == want


def test_volume_bars_equal_a_plain_loop(feed, prints):
    total, bars = defaultdict(float), defaultdict(list)
    for row in sorted(prints, key=lambda r: (r[2], r[3], r[0])):
        bars[row[1], int(total[row[1]] // 500)].append(row)
        total[row[1]] += row[5]
    found = volume_bars(feed, 500).collect()
    assert len(found) == len(bars)
    for r in found:
        rows = bars[r.asset_id, r.bar]
        price = [p[4] for p in rows]
        assert (r.open, r.high, r.low, r.close) == (price[0], max(price), min(price), price[-1])
        assert (r.n_trades, r.volume) == (len(rows), sum(p[5] for p in rows))
        assert r.vwap == pytest.approx(sum(p[4] * p[5] for p in rows) / r.volume)
    assert sum(r.volume for r in found) == sum(p[5] for p in prints)


def test_fractions_of_shares_fill_bars_exactly(spark):
    """A tenth of a share has no exact binary form, so ten of them may add up to a little less than one."""
    feed = spark.createDataFrame([(i, 1, at(i * 900), 0, 5.0, 0.1) for i in range(300)], SCHEMA).repartition(5)
    assert {(r.bar, r.n_trades) for r in volume_bars(feed, 1).collect()} == {(bar, 10) for bar in range(30)}


def test_rows_without_asset_or_time_are_left_out(feed, prints, spark):
    odd = spark.createDataFrame([(900, None, at(50), 0, 10.0, 5.0), (901, 1, None, 0, 10.0, 5.0)], SCHEMA)
    total = running_total(feed.union(odd), "asset_id", ["ts", "seq", "trade_id"], "qty", "before")
    assert sorted(r.trade_id for r in total.collect()) == [r[0] for r in prints]
    around = with_reference(feed.union(odd), FUND)
    assert sorted(r.trade_id for r in around.collect()) == [r[0] for r in prints if r[1] != FUND]


@pytest.mark.parametrize("minutes", [1, 7, 100_000])
def test_reference_prices_equal_a_search(feed, prints, minutes):
    fund = [(r[2], r[3], r[4]) for r in prints if r[1] == FUND]
    found = with_reference(feed, FUND, minutes=minutes).select(
        "trade_id", "before.price", F.col("after.price").alias("next")).collect()
    assert {r.trade_id: (r.price, r.next) for r in found} == {
        r[0]: (max((f for f in fund if f[0] <= r[2]), default=(None,))[-1],
               min((f for f in fund if f[0] >= r[2]), default=(None,))[-1])
        for r in prints if r[1] != FUND}


def test_rows_without_any_reference_price_stay(feed, prints):
    found = with_reference(feed, 77)
    assert found.count() == len(prints) and found.where("before is not null or after is not null").isEmpty()


@pytest.mark.parametrize("minutes", [1, 100_000])
def test_covariance_equals_all_overlapping_pairs(feed, prints, minutes):
    ticks = (feed.groupBy("asset_id", "ts").agg(F.max(F.struct("seq", "price")).alias("last"))
             .select("asset_id", instant_month_period("ts").alias("period"), "ts", "last.*"))
    last = {}
    for _, asset, ts, seq, price, _ in prints:
        last[asset, ts] = max(last.get((asset, ts), (-1, 0.0)), (seq, price))
    series = defaultdict(list)
    for (asset, ts), (_, price) in sorted(last.items()):
        series[asset, ts.year * 12 + ts.month - 1].append((ts, math.log(price)))
    changes = {k: [(s, t, b - a) for (s, a), (t, b) in zip(v, v[1:])] for k, v in series.items()}
    want = {k: (len(own), sum(x * y for s, t, x in own for u, v, y in changes[FUND, k[1]] if u < t and v > s))
            for k, own in changes.items() if k[0] != FUND and own and changes.get((FUND, k[1]))}
    found = {(r.asset_id, r.period): (r.n_changes, r.covariance)
             for r in overlapping_covariance(ticks, FUND, minutes).collect()}
    assert len({period for _, period in want}) == 2 and found.keys() == want.keys()
    for key, (n, covariance) in want.items():
        assert found[key] == (n, pytest.approx(covariance, abs=1e-12))


def test_versions_give_the_figures_known_on_any_past_date(spark):
    draw = random.Random(5)
    rows = [(i, draw.randrange(6), at(draw.randrange(12)), draw.choice([None, 1.0, 2.0]),
             draw.choice([None, 5.0, 7.0])) for i in range(90)]
    rows += rows[:20]  # delivered twice
    facts = spark.createDataFrame(rows, "report long, k long, known timestamp, a double, b double")
    versions = value_versions(facts, ["k"], ["a", "b"], "known", "report").cache()
    for second in range(-1, 13):
        found = {(r.k, r.figure): r.value for r in valid_at(versions, F.lit(at(second))).collect()}
        latest = {}
        for report, k, known, a, b in rows:
            if known <= at(second):
                latest[k] = max(latest.get(k, (at(-9), -1)), (known, report, a, b), key=lambda r: r[:2])
        assert found == {(k, f): r[i] for k, r in latest.items() for i, f in ((2, "a"), (3, "b"))}
    for group in {(r.k, r.figure) for r in versions.collect()}:
        mine = sorted((r for r in versions.collect() if (r.k, r.figure) == group), key=lambda r: r.valid_from)
        for a, b in zip(mine, mine[1:]):
            assert a.valid_to == b.valid_from and a.value != b.value
            assert b.change == (None if None in (a.value, b.value) else b.value - a.value)
        assert mine[0].change is None and mine[-1].valid_to is None


def test_empty_feeds_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert volume_bars(none, 10).isEmpty() and with_reference(none, FUND).isEmpty()
    ticks = none.select("asset_id", F.lit(1).cast("long").alias("period"), "ts", "seq", "price")
    assert overlapping_covariance(ticks, FUND).isEmpty()
