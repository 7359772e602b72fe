"""Factor portfolios built from shared panels: value from accounts, long-short spreads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return
from factorfold.functions.time import month_end_instant
from factorfold.operators.performance import performance_summary
from factorfold.operators.pit import point_in_time_join
from factorfold.operators.portfolios import holding_returns, long_short, quantile_portfolios
from factorfold.operators.ranking import group_rank
from factorfold.operators.regression import market_beta
from factorfold.operators.returns import momentum, period_returns, value_at_offset
from factorfold.plans import panels
from factorfold.plans.market_data import market_month_returns, point_in_time_book_to_market
from factorfold.plans.momentum import momentum_quintile_returns
from factorfold.session import materialize
from factorfold.sources.tables import read_table


def with_accounts(spark: SparkSession, root: str, rows: DataFrame, fields: list[str],
                  max_age: str = "365 days") -> DataFrame:
    """Adds account `fields` to monthly rows carrying ``asset_id, period``.

    The accounts are the asset's latest publication before the month ends
    and at most `max_age` old (ties on publication time go to the later
    quarter, then the larger report id), as
    :func:`point_in_time_book_to_market` uses them.
    """
    rows = rows.withColumn("_month_end", month_end_instant(F.col("period")))
    facts = read_table(spark, root, "fundamentals").select(
        "asset_id", "known_at", "report_id", "fiscal_end", *fields)
    joined = point_in_time_join(
        rows, facts, by="asset_id", left_time="_month_end", fact_time="known_at",
        fact_columns=list(fields), tie_break=["fiscal_end", "report_id"],
        tolerance=max_age, strict=True)
    keep = [c for c in rows.columns if c != "_month_end"]
    return joined.select(*keep, *fields)


def with_book_to_market(spark: SparkSession, root: str, rows: DataFrame,
                        max_age: str = "365 days") -> DataFrame:
    """Adds ``book_to_market`` to monthly rows carrying ``asset_id, period, close``."""
    joined = with_accounts(spark, root, rows, ["book_equity", "shares_out"], max_age)
    b2m = F.when(F.col("shares_out") > 0,
                 F.try_divide(F.col("book_equity"), F.col("close") * F.col("shares_out")))
    return joined.select(*rows.columns, b2m.alias("book_to_market"))


def book_to_market_panel(spark: SparkSession, root: str) -> DataFrame:
    """``asset_id, period, close, vwap, ret, fwd_ret, book_to_market`` in one pass over prints."""
    bars = panels.monthly_bars_panel(spark, root).select("asset_id", "period", "close", "vwap")
    return with_book_to_market(spark, root, period_returns(bars, "vwap"))


def book_to_market_quintile_returns(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Next-month returns of five equal-weighted portfolios sorted on book-to-market.

    Each month, assets with a point-in-time book-to-market are sorted
    ascending (rounded to 9 decimals, ties by asset id) into quintiles, so
    bucket 5 holds the cheapest stocks relative to their book value.  The
    return is the mean next-month VWAP return of the priced holdings,
    labelled with the month it is earned in.
    """
    panel = book_to_market_panel(spark, root)
    holdings = quantile_portfolios(panel, "book_to_market", n, carry=["fwd_ret"])
    return holding_returns(holdings, None, weight=None)


def profitability_quintile_returns(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Next-month returns of five equal-weighted portfolios sorted on return on equity.

    Return on equity is the latest known quarter's net income over its
    book equity (null unless the equity is positive), from the accounts
    published before the month ends and at most 365 days old.  Assets with
    a monthly VWAP and a return on equity are sorted ascending (rounded to
    9 decimals, ties by asset id), so bucket 5 holds the most profitable.
    The return is the mean next-month VWAP return of the priced holdings,
    labelled with the month it is earned in.
    """
    panel = with_accounts(spark, root, panels.monthly_return_panel(spark, root),
                          ["net_income", "book_equity"])
    roe = F.when(F.col("book_equity") > 0,
                 F.try_divide(F.col("net_income"), F.col("book_equity")))
    holdings = quantile_portfolios(panel.withColumn("roe", roe), "roe", n, carry=["fwd_ret"])
    return holding_returns(holdings, None, weight=None)


def momentum_long_short(spark: SparkSession, root: str) -> DataFrame:
    """Monthly return of the winners' quintile minus the losers' (5 minus 1).

    One row per month in which both extreme quintiles have a return:
    ``long_ret`` (quintile 5), ``short_ret`` (quintile 1) and
    ``spread = long_ret - short_ret``.
    """
    return long_short(momentum_quintile_returns(spark, root), 5, 1)


def factor_spreads(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """``strategy, period, spread``: top-minus-bottom quintile returns of three factors.

    Strategies: ``momentum_12_1`` (sorted on 12-1 momentum of monthly VWAP),
    ``value_signal`` (the vendor value signal) and ``book_to_market``
    (point-in-time accounts).  Each month the quintile-``n`` portfolio's
    next-month return minus quintile 1's is one observation, labelled with
    the month it is earned in.

    All three sorts share one monthly panel, materialized once, and one
    ranking, so the prints are read and de-duplicated a single time.
    """
    bars = panels.monthly_bars_panel(spark, root).select("asset_id", "period", "close", "vwap")
    panel = materialize(momentum(period_returns(bars, "vwap"), "vwap"))
    fwd = panel.select("asset_id", "period", "fwd_ret")
    keyed = {
        "momentum_12_1": panel.withColumnRenamed("momentum", "key"),
        "value_signal": (panels.signal_panel(spark, root, ["value"])
                         .join(fwd, ["asset_id", "period"], "left")
                         .withColumnRenamed("value", "key")),
        "book_to_market": with_book_to_market(
            spark, root, panel.select("asset_id", "period", "close", "fwd_ret"))
        .withColumnRenamed("book_to_market", "key"),
    }
    sorts = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("strategy"), "period", "asset_id", "key", "fwd_ret")
        for name, rows in keyed.items()])
    holdings = quantile_portfolios(sorts, "key", n, carry=["fwd_ret"], within=["strategy"])
    leg = lambda k: F.avg(F.when(F.col("portfolio_id") == k, F.col("fwd_ret")))
    return (holdings.groupBy("strategy", "period").agg((leg(n) - leg(1)).alias("spread"))
            .where("spread is not null")
            .select("strategy", (F.col("period") + 1).cast("long").alias("period"), "spread"))


def size_value_factors(spark: SparkSession, root: str) -> DataFrame:
    """Small-minus-big and high-minus-low returns per currency and month (Fama and French, 1993).

    Each month's assets with a positive market value and book-to-market are cut at the
    median market value and at the 30% and 70% points of book-to-market.  The six
    portfolios are weighted by market value and earn the next month's close-to-close
    return; a factor is null if a portfolio it needs has none.  Currencies are sorted
    apart, since market values in different ones do not compare.
    """
    currency = read_table(spark, root, "assets").select("asset_id", "currency")
    accounts = point_in_time_book_to_market(spark, root)
    panel = accounts.select(
        "asset_id", "period", "book_to_market",
        (F.col("close") * F.col("shares_out")).alias("size"),
        simple_return(value_at_offset("close", 1), F.col("close")).alias("fwd"))
    sorted_on = panel.where("size > 0 and book_to_market > 0").join(currency, "asset_id")
    for key in ("size", "book_to_market"):
        sorted_on = group_rank(sorted_on, ["currency", "period"], [key, "asset_id"],
                               rank=f"{key}_rank", size="n").drop(*["n"] * (key == "size"))
    by_value = F.col("book_to_market_rank") * 10
    cells = {(size, value): is_size & is_value
             for size, is_size in (("small", F.col("size_rank") * 2 <= F.col("n") + 1),
                                   ("big", F.col("size_rank") * 2 > F.col("n") + 1))
             for value, is_value in (("low", by_value <= F.col("n") * 3),
                                     ("middle", (by_value > F.col("n") * 3)
                                      & (by_value <= F.col("n") * 7)),
                                     ("high", by_value > F.col("n") * 7))}
    earned = {cell: F.try_divide(
        F.sum(F.when(chosen, F.col("size") * F.col("fwd"))),
        F.sum(F.when(chosen & F.col("fwd").isNotNull(), F.col("size"))))
        for cell, chosen in cells.items()}

    def mean(side: str) -> Column:
        legs = [ret for cell, ret in earned.items() if side in cell
                and (side in ("small", "big") or "middle" not in cell)]
        return reduce(Column.__add__, legs) / len(legs)

    return (sorted_on.groupBy("currency", "period")
            .agg((mean("small") - mean("big")).alias("smb"), (mean("high") - mean("low")).alias("hml"),
                 F.count(F.lit(1)).alias("n_assets"), F.count("fwd").alias("n_priced"))
            .where("n_priced > 0").withColumn("period", (F.col("period") + 1).cast("long")))


def factor_spread_performance(spark: SparkSession, root: str, n: int = 5,
                              periods_per_year: int = 12) -> DataFrame:
    """Performance of the top-minus-bottom quintile spread of three classic factors.

    The spreads are those of :func:`factor_spreads`; the summary is
    :func:`performance_summary` over each strategy's months.

    Output: ``strategy, n_months, ann_return, ann_vol, sharpe, max_drawdown``.
    """
    return performance_summary(factor_spreads(spark, root, n), "strategy", "period", "spread",
                               periods_per_year, count_name="n_months")


def factor_spread_alphas(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Alpha, beta and R-squared of each factor spread on the broad market's monthly return.

    A spread that earns a positive alpha is a premium the market's own
    movement does not explain.  Months where both the spread and the
    market return exist count.

    Output: ``strategy, n_obs, alpha, beta, r2``.
    """
    spreads = factor_spreads(spark, root, n).withColumnRenamed("spread", "ret")
    return market_beta(spreads, market_month_returns(spark, root), by="strategy")
