"""Portfolio formation, holding returns, turnover and long-short spreads.

Portfolios are long tables ``portfolio_id, period, asset_id, weight``.
Formation ranks assets per period with :func:`group_rank`, so a large
cross-section is sorted by many tasks rather than one per month.
Returns and turnover are joins and hash aggregations keyed on
(portfolio, period, asset), which spread a big book over the cluster and
combine partially before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorfold.operators.ranking import group_rank, ntile_bucket, ntile_bucket_size
from factorfold.session import materialize


def quantile_portfolios(panel: DataFrame, signal: str, n: int = 5, by: str = "asset_id",
                        period: str = "period", decimals: int | None = 9,
                        portfolio: str = "portfolio_id", carry: Sequence[str] = (),
                        within: Sequence[str] = ()) -> DataFrame:
    """Equal-weighted buckets of each period's assets sorted on `signal`.

    Rows with a null signal are left out.  Assets are sorted ascending by
    ``(signal rounded to decimals, by)`` and cut into ``min(n, count)``
    buckets whose sizes differ by at most one, the earlier buckets taking
    the extra assets; bucket 1 holds the lowest values.  Rounding first
    makes values that differ only by floating-point noise tie, so the
    id decides between them on every engine.

    With `within` columns (for example the name of a strategy) each of their
    values is sorted on its own, all in one ranking.

    Output: ``*within, period, by, portfolio, weight`` with weight = 1 / bucket size,
    followed by the `carry` columns of the panel (for example the return
    each holding earns next period, which then needs no join back).
    """
    carry, within = list(carry), list(within)
    key = F.round(F.col(signal), decimals) if decimals is not None else F.col(signal)
    scored = (panel.where(F.col(signal).isNotNull())
              .select(*within, period, by, key.alias("_key"), *carry))
    ranked = group_rank(scored, [*within, period], ["_key", by], rank="_rank", size="_size")
    placed = ranked.select(*within, period, by, "_size", *carry,
                           ntile_bucket("_rank", "_size", n).alias(portfolio))
    bucket_n = ntile_bucket_size(portfolio, "_size", n)
    return placed.select(*within, period, by, portfolio, (F.lit(1.0) / bucket_n).alias("weight"),
                         *carry)


def screen_top_k(panel: DataFrame, signal: str, k: int = 10, by: str = "asset_id",
                 period: str = "period", decimals: int | None = 9,
                 descending: bool = True) -> DataFrame:
    """Equal weights on the `k` best assets of each period.

    Rows with a null signal are left out; `panel` should already hold
    only eligible assets.  Ranks run from the highest rounded signal
    (lowest if not `descending`), ties going to the smaller id.

    Output: ``period, by, rank, weight`` with weight = 1 / number kept.
    """
    key = F.round(F.col(signal), decimals) if decimals is not None else F.col(signal)
    scored = panel.where(F.col(signal).isNotNull()).select(period, by, key.alias("_key"))
    sort_key = F.col("_key").desc() if descending else F.col("_key").asc()
    ranked = group_rank(scored, [period], [sort_key, F.col(by)], rank="_rank", size="_size")
    kept = ranked.where(F.col("_rank") <= k)
    n_kept = F.least(F.col("_size"), F.lit(k).cast("long"))
    return kept.select(period, by, F.col("_rank").cast("int").alias("rank"),
                       (F.lit(1.0) / n_kept).alias("weight"))


def holding_returns(holdings: DataFrame, returns: DataFrame | None,
                    portfolio: str = "portfolio_id",
                    by: str = "asset_id", period: str = "period", ret: str = "fwd_ret",
                    weight: str | None = "weight") -> DataFrame:
    """Return earned next period by each portfolio formed at `period`.

    `holdings` has ``portfolio, period, by`` (and `weight`); `returns` has
    ``by, period, ret`` where `ret` is the return from `period` to the
    next one.  The result is labelled with the period the return is
    earned in (``period + 1``).  With `returns` None the holdings already
    carry the `ret` column.  Over the holdings whose return is known
    ``ret = sum(weight * ret) / sum(weight)`` (null if that weight sum is
    0), or their plain mean when `weight` is None.  ``n_assets`` counts
    holdings and ``n_priced`` those with a return; periods without a
    priced holding give no row.
    """
    if returns is None:
        joined = holdings
    else:
        joined = holdings.join(returns.select(by, period, ret), [by, period], "left")
    priced = F.col(ret).isNotNull()
    if weight is None:
        value = F.avg(ret)
    else:
        value = F.try_divide(F.sum(F.when(priced, F.col(weight) * F.col(ret))),
                             F.sum(F.when(priced, F.col(weight))))
    out = joined.groupBy(portfolio, period).agg(
        value.alias("ret"),
        F.count(F.lit(1)).alias("n_assets"),
        F.count(ret).alias("n_priced"))
    return (out.where(F.col("n_priced") > 0)
            .select(portfolio, (F.col(period) + 1).cast("long").alias(period), "ret",
                    "n_assets", "n_priced"))


def turnover(holdings: DataFrame, portfolio: str = "portfolio_id", by: str = "asset_id",
             period: str = "period", weight: str = "weight",
             from_cash: bool = False) -> DataFrame:
    """One-way turnover between a portfolio's consecutive rebalances.

    ``turnover[p] = 0.5 * sum(abs(w[p] - w[prev]))`` over assets held in
    either period, an absent asset weighing 0, where ``prev`` is the
    portfolio's latest earlier period with holdings (null for its first,
    and so is the turnover, unless `from_cash` counts the first book as bought).  Rather than a full outer join of each book
    with its predecessor, every holding adds ``+w`` to its own period and
    ``-w`` to the portfolio's next one; one aggregation per
    (portfolio, period, asset) then forms the differences.

    `holdings` must be unique on ``(portfolio, period, by)``.  They are
    read twice (for the rebalance calendar and for the weights), so they
    are materialized first.
    Output: ``portfolio, period, prev_period, turnover``.
    """
    holdings = materialize(holdings.select(portfolio, period, by, weight))
    periods = holdings.select(portfolio, period).distinct()
    seq = Window.partitionBy(portfolio).orderBy(period)
    links = periods.select(portfolio, period,
                           F.lag(period).over(seq).alias("prev_period"),
                           F.lead(period).over(seq).alias("_next"))
    linked = holdings.select(portfolio, period, by, weight).join(
        links.select(portfolio, period, "_next"), [portfolio, period])
    moves = linked.select(portfolio, period, by, F.col(weight).alias("_d")).unionByName(
        linked.where(F.col("_next").isNotNull())
        .select(portfolio, F.col("_next").alias(period), by, (-F.col(weight)).alias("_d")))
    per_asset = moves.groupBy(portfolio, period, by).agg(F.sum("_d").alias("_d"))
    per_book = per_asset.groupBy(portfolio, period).agg(
        (F.lit(0.5) * F.sum(F.abs("_d"))).alias("_turnover"))
    return (links.join(per_book, [portfolio, period], "left")
            .select(portfolio, period, "prev_period",
                    F.when(F.lit(from_cash) | F.col("prev_period").isNotNull(),
                           F.col("_turnover")).alias("turnover")))


def long_short(series: DataFrame, long_id: int, short_id: int, portfolio: str = "portfolio_id",
               period: str = "period", ret: str = "ret") -> DataFrame:
    """Return of one portfolio minus another, per period where both have one.

    Output: ``period, long_ret, short_ret, spread``.
    """
    legs = (series.where(F.col(portfolio).isin(long_id, short_id))
            .groupBy(period).agg(
                F.max(F.when(F.col(portfolio) == long_id, F.col(ret))).alias("long_ret"),
                F.max(F.when(F.col(portfolio) == short_id, F.col(ret))).alias("short_ret")))
    return (legs.where(F.col("long_ret").isNotNull() & F.col("short_ret").isNotNull())
            .select(period, "long_ret", "short_ret",
                    (F.col("long_ret") - F.col("short_ret")).alias("spread")))
