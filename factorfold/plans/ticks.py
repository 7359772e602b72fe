"""Jobs over single prints: volume bars and prices next to those of the market-tracking fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.functions.time import instant_month_period
from factorfold.operators.sketches import daily_summaries, intraday_moves, span_percentiles
from factorfold.operators.slices import overlapping_covariance, with_reference
from factorfold.operators.slices import volume_bars as bars_by_volume
from factorfold.plans import panels
from factorfold.session import materialize
from factorfold.sources.clean import counted_prints, valid_prints

#: The fund that tracks the broad market.
MARKET_FUND = 1_000_000


def volume_bars(spark: SparkSession, root: str, size: int = 10_000) -> DataFrame:
    """Bars per asset that close after `size` traded shares instead of a fixed time."""
    return bars_by_volume(counted_prints(panels.trades(spark, root)), size)


def tick_asof_prices(spark: SparkSession, root: str, fund: int = MARKET_FUND) -> DataFrame:
    """Each print with the latest price of `fund` at that moment, however old."""
    prints = counted_prints(panels.trades(spark, root)).drop("qty")
    return with_reference(prints, fund).select(
        "trade_id", "asset_id", "ts", "price", F.col("before.ts").alias("fund_ts"),
        F.col("before.price").alias("fund_price"))


def async_covariances(spark: SparkSession, root: str, fund: int = MARKET_FUND) -> DataFrame:
    """Monthly covariance of each asset's price changes with those of `fund`, print by print.

    A copy of an instant's last print is that print, so prints need no de-duplication.
    """
    ticks = (valid_prints(panels.trades(spark, root)).groupBy("asset_id", "ts")
             .agg(F.max(F.struct("seq", "price")).alias("last"))
             .select("asset_id", instant_month_period("ts").alias("period"), "ts", "last.*"))
    return overlapping_covariance(ticks, fund).select(
        "asset_id", "period", "n_changes", F.round("covariance", 12).alias("covariance"))


def price_move_percentiles(spark: SparkSession, root: str,
                           span_days: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Percentiles of price moves between successive prints, over spans that end with each month.

    One summary per day is stored, and every span is answered from those.
    """
    stored = materialize(daily_summaries(intraday_moves(counted_prints(panels.trades(spark, root))),
                                         "day", "move"))
    spans = stored.select(F.last_day("day").alias("span_end")).distinct().withColumn(
        "span_days", F.explode(F.array(*map(F.lit, span_days))))
    found = span_percentiles(stored, spans, [0.05, 0.25, 0.5, 0.75, 0.95])
    return found.select("span_end", "span_days", F.col("n").alias("n_moves"), *[
        F.col("values")[i].alias(name) for i, name in enumerate(("p05", "p25", "p50", "p75", "p95"))])
