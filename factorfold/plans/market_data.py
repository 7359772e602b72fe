"""Jobs over tick prints and accounts: bars, returns, calendars, betas, fundamentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return
from factorfold.functions.time import month_end_instant
from factorfold.operators.bars import price_bars
from factorfold.operators.calendar import align_calendar
from factorfold.operators.liquidity import price_impact
from factorfold.operators.pit import point_in_time_join
from factorfold.operators.regression import market_beta
from factorfold.operators.returns import value_at_offset
from factorfold.operators.rolling import rolling_stats
from factorfold.plans import panels
from factorfold.sources.clean import counted_prints, index_month_closes
from factorfold.sources.tables import read_table


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLC, volume, notional and VWAP bars per asset (UTC calendar days)."""
    return price_bars(counted_prints(panels.trades(spark, root)), "day")


def amihud_illiquidity(spark: SparkSession, root: str) -> DataFrame:
    """Price impact per asset and month: mean absolute daily return per million traded."""
    return price_impact(daily_bars(spark, root).select("asset_id", "day", "close", "notional"))


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly OHLC, volume, notional and VWAP bars per asset."""
    return panels.monthly_bars_panel(spark, root)


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly VWAP with the return from the previous month and to the next one."""
    return panels.monthly_return_panel(spark, root)


def momentum_12_1(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month momentum skipping the latest month, on monthly VWAP."""
    return panels.momentum_panel(spark, root).select("asset_id", "period", "momentum")


def filled_monthly_closes(spark: SparkSession, root: str, max_stale: int = 3) -> DataFrame:
    """Month-end closes on a gap-free calendar, carried forward at most `max_stale` months."""
    return align_calendar(panels.monthly_closes(spark, root), "close", max_stale)


def rolling_return_stats(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Trailing `n`-month mean and sample deviation of monthly VWAP returns."""
    panel = panels.monthly_return_panel(spark, root).select("asset_id", "period", "ret")
    return rolling_stats(panel, "ret", n)


def market_month_returns(spark: SparkSession, root: str, index_code: str = "MKT") -> DataFrame:
    """``period, market_ret``: month-end to month-end return of one index.

    Like every per-series return here, the previous month is a range frame
    over the index's own months (a window partitioned by the index), so a
    month whose predecessor has no close gets a null return.
    """
    closes = index_month_closes(read_table(spark, root, "index_levels"), index_code)
    prev = value_at_offset("close", -1, by="index_code")
    return closes.select("period", simple_return(F.col("close"), prev).alias("market_ret"))


def market_betas(spark: SparkSession, root: str, rf: float = 0.0) -> DataFrame:
    """Alpha, beta and R-squared of monthly close-to-close returns on the broad market."""
    closes = panels.monthly_closes(spark, root)
    rets = closes.select("asset_id", "period",
                         simple_return(F.col("close"), value_at_offset("close", -1))
                         .alias("ret"))
    return market_beta(rets, market_month_returns(spark, root), rf=rf)


def point_in_time_book_to_market(spark: SparkSession, root: str,
                                 max_age: str = "365 days") -> DataFrame:
    """Month-end close with the latest accounts known by then, and book-to-market.

    The accounts used for month p are those published before the month
    ends and at most `max_age` earlier; a restatement counts from its own
    publication time, so history is never rewritten with later figures.
    """
    rows = panels.monthly_closes(spark, root).withColumn(
        "_month_end", month_end_instant(F.col("period")))
    facts = read_table(spark, root, "fundamentals").select(
        "asset_id", "known_at", "report_id", "fiscal_end", "book_equity", "shares_out")
    joined = point_in_time_join(
        rows, facts, by="asset_id", left_time="_month_end", fact_time="known_at",
        fact_columns=["report_id", "fiscal_end", "book_equity", "shares_out"],
        tie_break=["fiscal_end", "report_id"], tolerance=max_age, strict=True)
    b2m = F.when(F.col("shares_out") > 0,
                 F.try_divide(F.col("book_equity"), F.col("close") * F.col("shares_out")))
    return joined.select("asset_id", "period", "close", "report_id", "fiscal_end",
                         "book_equity", "shares_out", b2m.alias("book_to_market"))
