"""OHLC, volume and VWAP bars from tick prints.

Bars are one aggregation per asset and bucket over counted prints (see
:func:`factorfold.sources.counted_prints`).  Open and close are the prices
of the least and greatest ``(ts, seq, price)``: comparing the whole struct
settles ties on time and sequence number by price, exactly as ordering
the prints would, without sorting any bucket.  The aggregation runs
partially in every task before its shuffle, so only one row per asset
and bucket per task moves, however busy the asset.

Struct extremes keep Spark on its sort-based aggregation, which sorts
each task's rows locally.  That is cheaper than the alternative of a
second full shuffle to roll prints up to ticks first.

Closing prices alone need no de-duplication: a copy of the last print
is the last print.  :func:`last_prices` therefore skips the copy shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorfold.functions.time import instant_month_period, utc_date

BAR_COLUMNS = ("open", "high", "low", "close", "volume", "notional", "vwap", "n_trades")

_BUCKETS = {
    "day": ("day", utc_date),
    "month": ("period", instant_month_period),
}


def _tick(ts: str = "ts") -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col("seq").alias("seq"), F.col("price").alias("price"))


def bar_aggregates(ts: str = "ts") -> list[Column]:
    """Open, high, low, close, volume, notional and print count in one pass."""
    return [
        F.min(_tick(ts))["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(_tick(ts))["price"].alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).alias("notional"),
        F.count(F.lit(1)).alias("n_trades"),
    ]


def _bucket(freq: str, bucket: Column | None, bucket_name: str | None) -> tuple[Column, str]:
    if bucket is None:
        bucket_name, make = _BUCKETS[freq]
        bucket = make(F.col("ts"))
    return bucket, bucket_name


def price_bars(prints: DataFrame, freq: str = "month", bucket: Column | None = None,
               bucket_name: str | None = None) -> DataFrame:
    """Bars per asset and bucket from counted prints.

    `freq` is ``"day"`` (UTC calendar date, column ``day``) or ``"month"``
    (month index, column ``period``).  A custom `bucket` expression over
    ``ts`` with its `bucket_name` may be given instead.

    Output: ``asset_id, <bucket>, open, high, low, close, volume,
    notional, vwap, n_trades``.
    """
    bucket, bucket_name = _bucket(freq, bucket, bucket_name)
    bars = prints.groupBy("asset_id", bucket.alias(bucket_name)).agg(*bar_aggregates())
    return bars.select("asset_id", bucket_name, "open", "high", "low", "close", "volume",
                       "notional", (F.col("notional") / F.col("volume")).alias("vwap"),
                       F.col("n_trades").cast("long").alias("n_trades"))


def last_prices(prints: DataFrame, freq: str = "month", bucket: Column | None = None,
                bucket_name: str | None = None, name: str = "close") -> DataFrame:
    """``asset_id, <bucket>, close``: price of the last valid print per asset and bucket.

    Takes valid prints with or without their copies; the result is the
    same, so no de-duplication shuffle is spent on it.
    """
    bucket, bucket_name = _bucket(freq, bucket, bucket_name)
    return (prints.groupBy("asset_id", bucket.alias(bucket_name))
            .agg(F.max(_tick())["price"].alias(name)))


def monthly_vwap(prints: DataFrame) -> DataFrame:
    """``asset_id, period, vwap`` with VWAP = sum(price*qty) / sum(qty) of counted prints.

    Only sums are needed, which aggregate partially before the shuffle on
    ``(asset_id, period)``.
    """
    return (prints.groupBy("asset_id", instant_month_period("ts").alias("period"))
            .agg((F.sum(F.col("price") * F.col("qty")) / F.sum("qty")).alias("vwap")))


def monthly_vwap_of_feed(valid: DataFrame) -> DataFrame:
    """``asset_id, period, vwap`` from valid prints that may still hold copies.

    Copies collapse on ``(trade_id, asset_id, period)`` with partial
    aggregation before the shuffle, and each print carries only
    ``price * qty`` and ``qty``: the narrowest row that keeps the VWAP
    exact.  Equals :func:`monthly_vwap` over counted prints.
    """
    per_print = valid.groupBy(
        "trade_id", "asset_id", instant_month_period("ts").alias("period")).agg(
        F.max(F.col("price") * F.col("qty")).alias("_pq"), F.max("qty").alias("_q"))
    return (per_print.groupBy("asset_id", "period")
            .agg((F.sum("_pq") / F.sum("_q")).alias("vwap")))
