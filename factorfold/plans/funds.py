"""Jobs over reported fund returns: drawdowns and performance summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorfold.functions.time import date_month_period
from factorfold.operators.performance import active_return_stats, drawdown, performance_summary
from factorfold.operators.regression import market_beta
from factorfold.plans.market_data import market_month_returns
from factorfold.sources.clean import fund_monthly_returns
from factorfold.sources.tables import read_table


def fund_series(spark: SparkSession, root: str) -> DataFrame:
    """``fund_id, month, ret``: one cleaned return per fund and month."""
    return fund_monthly_returns(read_table(spark, root, "fund_returns"))


def fund_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative wealth and drawdown from the running peak per fund and month."""
    return drawdown(fund_series(spark, root), "fund_id", "month", "ret").select(
        "fund_id", "month", "ret", "wealth", "drawdown")


def fund_performance_summary(spark: SparkSession, root: str, periods_per_year: int = 12,
                             rf: float = 0.0) -> DataFrame:
    """Annualized return, volatility, Sharpe ratio and maximum drawdown per fund."""
    return performance_summary(fund_series(spark, root), "fund_id", "month", "ret",
                               periods_per_year, rf, count_name="n_months")


def fund_market_betas(spark: SparkSession, root: str, rf: float = 0.0) -> DataFrame:
    """Per fund: alpha, beta and R-squared of its monthly returns on the broad market.

    Fund months map to the month index of their date; the market return
    of a month is the broad index's month-end to month-end return.
    """
    rets = fund_series(spark, root).select(
        "fund_id", date_month_period("month").alias("period"), "ret")
    return market_beta(rets, market_month_returns(spark, root), by="fund_id", rf=rf)


def fund_information_ratios(spark: SparkSession, root: str,
                            periods_per_year: int = 12) -> DataFrame:
    """Per fund: mean monthly return over the broad market, tracking error, information ratio."""
    rets = fund_series(spark, root).select(
        "fund_id", date_month_period("month").alias("period"), "ret")
    return active_return_stats(rets, market_month_returns(spark, root), "fund_id",
                               periods_per_year=periods_per_year)
