"""Jobs over submitted portfolio targets: realized returns and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.operators.overlap import overlapping_sets
from factorfold.operators.portfolios import holding_returns, turnover
from factorfold.plans import panels
from factorfold.session import materialize
from factorfold.sources.clean import latest_books, latest_weights
from factorfold.sources.tables import read_table


def target_holdings(spark: SparkSession, root: str) -> DataFrame:
    """``portfolio_id, period, asset_id, weight``: latest submission per holding."""
    return latest_weights(read_table(spark, root, "target_weights"))


def portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Next-month return of each target book, rescaled over holdings priced next month."""
    fwd = panels.monthly_return_panel(spark, root).select("asset_id", "period", "fwd_ret")
    return holding_returns(target_holdings(spark, root), fwd, weight="weight")


def portfolio_turnover(spark: SparkSession, root: str) -> DataFrame:
    """One-way turnover of each book between consecutive rebalances."""
    return turnover(target_holdings(spark, root))


def net_portfolio_returns(spark: SparkSession, root: str, cost_rate: float = 0.002) -> DataFrame:
    """Next-month return of each target book after trading costs at its rebalance.

    The cost is `cost_rate` times the one-way turnover from the book before; a
    portfolio's first book is bought from cash, so half its gross weight is turned over.
    """
    books = materialize(target_holdings(spark, root))
    fwd = panels.monthly_return_panel(spark, root).select("asset_id", "period", "fwd_ret")
    gross = holding_returns(books, fwd, weight="weight")
    traded = turnover(books, from_cash=True).select(
        "portfolio_id", (F.col("period") + 1).cast("long").alias("period"), "turnover")
    cost = F.lit(cost_rate) * F.col("turnover")
    return gross.join(traded, ["portfolio_id", "period"]).select(
        "portfolio_id", "period", F.col("ret").alias("gross_ret"), "turnover",
        cost.alias("cost"), (F.col("ret") - cost).alias("net_ret"))


def crowded_books(spark: SparkSession, root: str, overlap: float = 0.5) -> DataFrame:
    """Pairs of portfolios whose books of one date hold mostly the same assets, whatever their weights."""
    held = latest_books(read_table(spark, root, "target_weights")).where("weight != 0")
    return overlapping_sets(held, ["as_of"], "portfolio_id", "asset_id", overlap).select(
        "as_of", F.col("a").alias("portfolio_a"), F.col("b").alias("portfolio_b"), "n_shared", "overlap")
