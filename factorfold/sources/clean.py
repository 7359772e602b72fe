"""Cleaning rules for the delivered feeds.

Each feed arrives dirty: exact copies, revisions delivered later, null or
non-positive prices.  These functions turn a raw table into the rows the
analytics count, once.  Every rule is a hash aggregation that combines
rows map-side before it shuffles, so a key delivered many times never
floods one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorfold.functions.time import date_month_period

PRINT_COLUMNS = ("trade_id", "asset_id", "ts", "seq", "price", "qty")


def valid_prints(trades: DataFrame) -> DataFrame:
    """Prints with a positive price and quantity (copies still present).

    The predicates reach the Parquet scan as pushed filters and only the
    six columns the bars need are read.
    """
    return (trades.select(*PRINT_COLUMNS)
            .where((F.col("price") > 0) & (F.col("qty") > 0)))


def counted_prints(trades: DataFrame) -> DataFrame:
    """Valid prints with each trade_id counted once.

    Copies of a print are identical, so any one of them stands for all.
    Grouping on the print's identity aggregates partially in every task
    before its shuffle: however many copies of one print arrive, each task
    passes on at most one, and hashing on ``trade_id`` with the time
    spreads the busiest asset over every partition.
    """
    return (valid_prints(trades)
            .groupBy("trade_id", "asset_id", "ts", "seq")
            .agg(F.max("price").alias("price"), F.max("qty").alias("qty")))


def keep_latest(df: DataFrame, keys: Sequence[str], stamp: str, value: str) -> DataFrame:
    """Per `keys`, the `value` of the row with the latest `stamp`.

    Ties on `stamp` go to the greater non-null value; a null value that is
    the latest stays null.  The greatest ``(stamp, value)`` says all this in one
    aggregation, since a null compares below any value; it combines map-side,
    so a key re-delivered many times still leaves each task as a single row.
    """
    latest = F.max(F.struct(F.col(stamp).alias("stamp"), F.col(value).alias("value")))
    return df.groupBy(*keys).agg(latest["value"].alias(value))


def latest_signals(signals: DataFrame) -> DataFrame:
    """Vendor signals as ``asset_id, period, signal, value``.

    Names are trimmed and lower-cased; per asset, month-end and name the
    latest delivery wins.  Values may be null (a withdrawn signal); callers
    drop them where a missing signal means no row.
    """
    named = signals.select(
        "asset_id", "as_of", F.lower(F.trim("signal")).alias("signal"), "value", "sent_at")
    latest = keep_latest(named, ["asset_id", "as_of", "signal"], "sent_at", "value")
    return latest.select(
        "asset_id", date_month_period("as_of").alias("period"), "signal", "value")


def latest_books(target_weights: DataFrame) -> DataFrame:
    """Target holdings as ``portfolio_id, as_of, asset_id, weight``.

    Per portfolio, rebalance date and asset the latest submission wins;
    holdings whose kept weight is null are dropped, zero weights stay.
    """
    latest = keep_latest(
        target_weights.select("portfolio_id", "as_of", "asset_id", "weight", "submitted_at"),
        ["portfolio_id", "as_of", "asset_id"], "submitted_at", "weight")
    return latest.where(F.col("weight").isNotNull())


def latest_weights(target_weights: DataFrame) -> DataFrame:
    """The holdings of :func:`latest_books` by month: ``portfolio_id, period, asset_id, weight``."""
    return latest_books(target_weights).select(
        "portfolio_id", date_month_period("as_of").alias("period"), "asset_id", "weight")


def fund_monthly_returns(fund_returns: DataFrame) -> DataFrame:
    """One return per fund and month: nulls dropped, the smallest distinct value kept."""
    return (fund_returns.where(F.col("ret").isNotNull())
            .groupBy("fund_id", "month")
            .agg(F.min("ret").alias("ret")))


def index_month_closes(index_levels: DataFrame, index_code: str) -> DataFrame:
    """Month-end closes ``index_code, period, close`` of one index.

    The close of a month is that of its latest day with a non-null close;
    rows repeated for a day are copies, so any of them serves.
    """
    days = (index_levels.where((F.col("index_code") == index_code) & F.col("close").isNotNull())
            .select("index_code", "day", "close"))
    return (days.groupBy("index_code", date_month_period("day").alias("period"))
            .agg(F.max_by("close", "day").alias("close")))
