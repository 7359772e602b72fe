"""Momentum quintile strategy: formation, next-month returns, turnover, performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorfold.operators.performance import performance_summary
from factorfold.operators.portfolios import holding_returns, quantile_portfolios, turnover
from factorfold.plans import panels


def momentum_quintiles(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """``period, asset_id, portfolio_id, weight``: monthly sorts on 12-1 momentum."""
    panel = panels.momentum_panel(spark, root)
    return quantile_portfolios(panel, "momentum", n)


def momentum_quintile_returns(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Next-month equal-weighted return of each momentum quintile.

    Formation at month p uses prices up to p-1; the return is earned from
    p to p+1 and labelled p+1.  Holdings without a price next month are
    left out of the mean and reported through ``n_priced``.
    """
    panel = panels.momentum_panel(spark, root)
    holdings = quantile_portfolios(panel, "momentum", n, carry=["fwd_ret"])
    return holding_returns(holdings, None, weight=None)


def momentum_quintile_performance(spark: SparkSession, root: str,
                                  periods_per_year: int = 12, rf: float = 0.0) -> DataFrame:
    """Annualized return, volatility, Sharpe ratio and maximum drawdown of each quintile."""
    series = momentum_quintile_returns(spark, root)
    return performance_summary(series, "portfolio_id", "period", "ret",
                               periods_per_year, rf, count_name="n_months")


def momentum_quintile_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Monthly one-way turnover of each equal-weighted momentum quintile."""
    return turnover(momentum_quintiles(spark, root))
