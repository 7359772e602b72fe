"""Liquidity measures from daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return
from factorfold.functions.time import date_month_period


def price_impact(days: DataFrame, by: str = "asset_id", scale: float = 1e6) -> DataFrame:
    """Mean of absolute daily return over daily traded value, per asset and month (Amihud, 2002).

    `days` has one row per asset and day with trades: ``by, day, close, notional``.
    A day's return is measured from the asset's latest earlier day with trades,
    however long ago; its first day has none.  The window holds one asset's days,
    whose number the calendar bounds.

    Output: ``by, period, n_days, illiquidity``, times `scale`; null without a return.
    """
    before = F.lag("close").over(Window.partitionBy(by).orderBy("day"))
    moves = days.select(by, date_month_period("day").alias("period"), "notional",
                        simple_return(F.col("close"), before).alias("ret"))
    return moves.groupBy(by, "period").agg(
        F.count("ret").alias("n_days"),
        (F.lit(scale) * F.avg(F.abs("ret") / F.col("notional"))).alias("illiquidity"))
