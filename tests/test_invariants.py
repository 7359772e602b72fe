"""Properties the jobs must keep on real tables, whatever the values."""

from __future__ import annotations

from pyspark.sql import functions as F

import factorfold.plans as plans
from factorfold.functions.time import instant_month_period
from factorfold.operators.bars import monthly_vwap, monthly_vwap_of_feed, price_bars
from factorfold.operators.portfolios import quantile_portfolios
from factorfold.operators.returns import momentum, period_returns
from factorfold.sources.clean import counted_prints, valid_prints
from factorfold.sources.tables import read_table
from tests.compare import assert_same


def test_quintile_weights_sum_to_one(spark, tables_root):
    q = plans.value_quintiles(spark, str(tables_root / "sf0.01"))
    sums = q.groupBy("period", "portfolio_id").agg(F.sum("weight").alias("w"))
    assert sums.where(F.abs(F.col("w") - 1) > 1e-9).count() == 0


def test_drawdowns_lie_between_minus_one_and_zero(spark, tables_root):
    d = plans.fund_drawdowns(spark, str(tables_root / "odd"))
    assert d.where((F.col("drawdown") < -1) | (F.col("drawdown") > 0)).count() == 0
    s = plans.fund_performance_summary(spark, str(tables_root / "odd"))
    assert s.where((F.col("max_drawdown") < -1) | (F.col("max_drawdown") > 0)).count() == 0


def test_repartitioning_the_input_changes_nothing(spark, tables_root):
    trades = read_table(spark, str(tables_root / "odd"), "trades")
    plain = price_bars(counted_prints(trades), "day").toPandas()
    shuffled = price_bars(counted_prints(trades.repartition(13, "trade_id")), "day").toPandas()
    # sums of doubles may round differently in another order: 1e-12 relative
    assert_same(shuffled, plain, ["asset_id", "day"], rel=1e-12, abs_=0.0)


def test_later_months_do_not_change_earlier_signals_or_portfolios(spark, tables_root):
    trades = read_table(spark, str(tables_root / "sf0.01"), "trades")
    cutoff = 2021 * 12
    early = trades.where(instant_month_period("ts") < cutoff)

    def formed(t):
        panel = momentum(period_returns(monthly_vwap(counted_prints(t))))
        return (panel.where(F.col("period") < cutoff).select("asset_id", "period", "momentum"),
                quantile_portfolios(panel, "momentum").where(F.col("period") < cutoff))

    full_mom, full_q = formed(trades)
    early_mom, early_q = formed(early)
    # sums of doubles may round differently when the input is split
    # differently, so momentum is compared to 1e-12 relative
    pairs = full_mom.alias("f").join(early_mom.alias("e"), ["asset_id", "period"], "full_outer")
    assert pairs.count() == full_mom.count() == early_mom.count()
    off = pairs.where(~(F.col("f.momentum").isNull() & F.col("e.momentum").isNull())
                      & (F.col("f.momentum").isNull() | F.col("e.momentum").isNull()
                         | (F.abs(F.col("f.momentum") - F.col("e.momentum"))
                            > 1e-12 * F.abs(F.col("e.momentum")))))
    assert off.count() == 0
    assert full_q.exceptAll(early_q).count() == 0 and early_q.exceptAll(full_q).count() == 0


def test_vwap_of_the_feed_equals_vwap_of_counted_prints(spark, tables_root):
    trades = read_table(spark, str(tables_root / "odd"), "trades")
    narrow = monthly_vwap_of_feed(valid_prints(trades)).toPandas()
    counted = monthly_vwap(counted_prints(trades)).toPandas()
    assert_same(narrow, counted, ["asset_id", "period"], rel=1e-12, abs_=0.0)
