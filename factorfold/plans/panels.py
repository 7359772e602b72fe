"""Derived panels shared by the jobs: monthly bars, prices, returns, trading months, signals.

Each function reads only the columns it needs from the given tables
folder, so Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.functions.time import instant_month_period
from factorfold.operators.bars import last_prices, monthly_vwap_of_feed, price_bars
from factorfold.operators.returns import momentum, period_returns
from factorfold.sources.clean import counted_prints, latest_signals, valid_prints
from factorfold.sources.tables import read_table

# The vendor signals a composite score combines, in the order they are reported.
FACTOR_SIGNALS = ("value", "quality", "growth", "low_risk", "sentiment")


def trades(spark: SparkSession, root: str) -> DataFrame:
    """The tick prints as delivered, with their declared schema."""
    return read_table(spark, root, "trades")


def monthly_bars_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars per asset from counted prints."""
    return price_bars(counted_prints(trades(spark, root)), "month")


def monthly_closes(spark: SparkSession, root: str) -> DataFrame:
    """``asset_id, period, close``: price of each asset's last valid print per month.

    Copies cannot change a last price, so no de-duplication is spent here.
    """
    return last_prices(valid_prints(trades(spark, root)), "month")


def monthly_vwaps(spark: SparkSession, root: str) -> DataFrame:
    """``asset_id, period, vwap`` with each print counted once."""
    return monthly_vwap_of_feed(valid_prints(trades(spark, root)))


def monthly_return_panel(spark: SparkSession, root: str) -> DataFrame:
    """``asset_id, period, vwap, ret, fwd_ret`` on adjacent calendar months."""
    return period_returns(monthly_vwaps(spark, root), "vwap")


def momentum_panel(spark: SparkSession, root: str, lookback: int = 12,
                   skip: int = 1) -> DataFrame:
    """``asset_id, period, vwap, ret, fwd_ret, momentum`` (momentum at p uses prices to p-skip)."""
    return momentum(monthly_return_panel(spark, root), "vwap", lookback, skip)


def traded_months(spark: SparkSession, root: str) -> DataFrame:
    """``asset_id, period`` for every month with at least one valid print.

    Existence needs no de-duplication: a copy of a valid print is valid,
    so partial aggregation shrinks the prints before any shuffle.
    """
    prints = valid_prints(trades(spark, root))
    return prints.select("asset_id", instant_month_period("ts").alias("period")).distinct()


def signal_panel(spark: SparkSession, root: str, names=FACTOR_SIGNALS) -> DataFrame:
    """``asset_id, period, signal, value``: latest non-null values of the named signals."""
    latest = latest_signals(read_table(spark, root, "signals"))
    return latest.where(F.col("signal").isin(list(names)) & F.col("value").isNotNull())
