"""Wealth, drawdown and summary statistics of return series.

A series is a long table ``id, time, ret``.  Running quantities use
windows partitioned by the series id and ordered by time, so one task
holds one series, whose length is bounded by the calendar, not by the
number of series.  Summaries are hash aggregations per series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def growth_factor(ret: Column | str) -> Column:
    """``1 + ret``, floored at 0: a loss of 100% or more wipes wealth out for good."""
    ret = F.col(ret) if isinstance(ret, str) else ret
    return F.greatest(F.lit(1.0) + ret, F.lit(0.0))


def drawdown(series: DataFrame, by: str, time: str, ret: str = "ret") -> DataFrame:
    """Adds ``wealth`` and ``drawdown`` to each row of each series.

    ``wealth`` is the running product of ``1 + ret`` from 1 (0 from the
    first return of -100% or worse on); ``drawdown = wealth / peak - 1``
    with the peak the greatest of 1 and all wealth so far, so it lies in
    [-1, 0].  The product is multiplied out in time order, not taken
    through logarithms, so it is exact to the last bit of each factor.
    """
    upto = (Window.partitionBy(by).orderBy(time)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_wealth = series.withColumn("wealth", F.product(growth_factor(ret)).over(upto))
    peak = F.greatest(F.lit(1.0), F.max("wealth").over(upto))
    return with_wealth.withColumn("drawdown", F.col("wealth") / peak - F.lit(1.0))


def performance_summary(series: DataFrame, by: str, time: str, ret: str = "ret",
                        periods_per_year: int = 12, rf: float = 0.0,
                        count_name: str = "n_periods") -> DataFrame:
    """Annualized return, volatility, Sharpe ratio and maximum drawdown per series.

    ``ann_return = W ** (periods_per_year / n) - 1`` with ``W`` the final
    wealth; ``ann_vol`` is the sample standard deviation of the returns
    times ``sqrt(periods_per_year)``; ``sharpe`` is the mean excess return
    over `rf` (a per-period rate) divided by the sample standard deviation
    of the excess returns, times ``sqrt(periods_per_year)``.  Volatility
    and Sharpe ratio are null for fewer than two periods, the Sharpe ratio
    also for a zero deviation.  ``max_drawdown`` is the least drawdown.

    Output: ``by, count_name, ann_return, ann_vol, sharpe, max_drawdown``.
    """
    scale = math.sqrt(periods_per_year)
    excess = F.col(ret) - F.lit(rf)
    stats = drawdown(series, by, time, ret).groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.product(growth_factor(ret)).alias("_wealth"),
        F.stddev_samp(ret).alias("_sd"),
        F.avg(excess).alias("_mean_excess"),
        F.stddev_samp(excess).alias("_sd_excess"),
        F.min("drawdown").alias("max_drawdown"))
    n = F.col(count_name)
    return stats.select(
        by, n.cast("long").alias(count_name),
        (F.pow(F.col("_wealth"), F.lit(float(periods_per_year)) / n) - F.lit(1.0))
        .alias("ann_return"),
        F.when(n >= 2, F.col("_sd") * F.lit(scale)).alias("ann_vol"),
        F.when(n >= 2, F.try_divide(F.col("_mean_excess"), F.col("_sd_excess")) * F.lit(scale))
        .alias("sharpe"),
        "max_drawdown")


def active_return_stats(series: DataFrame, benchmark: DataFrame, by: str, period: str = "period",
                        ret: str = "ret", benchmark_ret: str = "market_ret",
                        periods_per_year: int = 12) -> DataFrame:
    """Active return against a benchmark: mean, tracking error and information ratio.

    `benchmark` has one row per period.  The active return of a period is
    ``ret - benchmark_ret`` where both are known; ``tracking_error`` is its
    sample standard deviation times ``sqrt(periods_per_year)`` and
    ``information_ratio`` its mean over that deviation times the same
    factor.  Both are null for fewer than two periods, the ratio also for
    a zero deviation.

    Output: ``by, n_obs, mean_active, tracking_error, information_ratio``.
    """
    scale = math.sqrt(periods_per_year)
    active = (series.select(by, period, ret)
              .join(benchmark.select(period, benchmark_ret), period)
              .where(F.col(ret).isNotNull() & F.col(benchmark_ret).isNotNull())
              .select(by, (F.col(ret) - F.col(benchmark_ret)).alias("_a")))
    stats = active.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("_a").alias("mean_active"),
        F.stddev_samp("_a").alias("_sd"))
    n = F.col("n_obs")
    return stats.select(
        by, n.cast("long").alias("n_obs"), "mean_active",
        F.when(n >= 2, F.col("_sd") * F.lit(scale)).alias("tracking_error"),
        F.when((n >= 2) & (F.col("_sd") > 0),
               F.col("mean_active") / F.col("_sd") * F.lit(scale)).alias("information_ratio"))
