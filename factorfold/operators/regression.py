"""Time-series and cross-sectional regressions as aggregations.

Least-squares slopes need only co-moments, which Spark's ``covar_samp``
and ``var_samp`` aggregates maintain with numerically stable updates and
merge across partial aggregates, so neither regression gathers a group's
observations in one place.  R-squared is formed from the same moments
behind a zero-variance guard (``corr`` raises on a constant series under
ANSI mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def market_beta(returns: DataFrame, market: DataFrame, by: str = "asset_id",
                period: str = "period", ret: str = "ret", market_ret: str = "market_ret",
                rf: float = 0.0) -> DataFrame:
    """Per `by`: alpha, beta and R-squared of excess returns on the market's.

    `returns` has ``by, period, ret``; `market` has ``period, market_ret``
    (one row per period).  Periods where both returns are known count;
    ``beta = cov(r, m) / var(m)``, ``alpha = mean(r) - beta * mean(m)`` on
    returns in excess of the per-period rate `rf`, ``r2`` = squared
    correlation.  Alpha and beta are null with fewer than two observations
    or a zero market variance; ``r2`` also when the asset's returns do not
    vary.

    Output: ``by, n_obs, alpha, beta, r2``.
    """
    r = F.col(ret) - F.lit(rf)
    m = F.col(market_ret) - F.lit(rf)
    obs = (returns.select(by, period, ret)
           .join(market.select(period, market_ret), period)
           .where(F.col(ret).isNotNull() & F.col(market_ret).isNotNull())
           .select(by, r.alias("_r"), m.alias("_m")))
    stats = obs.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("_r").alias("_mean_r"), F.avg("_m").alias("_mean_m"),
        F.covar_samp("_r", "_m").alias("_cov"),
        F.var_samp("_m").alias("_var_m"), F.var_samp("_r").alias("_var_r"))
    fit = (F.col("n_obs") >= 2) & (F.col("_var_m") > 0)
    beta = F.when(fit, F.col("_cov") / F.col("_var_m"))
    return stats.select(
        by, F.col("n_obs").cast("long").alias("n_obs"),
        F.when(fit, F.col("_mean_r") - beta * F.col("_mean_m")).alias("alpha"),
        beta.alias("beta"),
        F.when(fit & (F.col("_var_r") > 0),
               F.col("_cov") * F.col("_cov") / (F.col("_var_m") * F.col("_var_r"))).alias("r2"))


def cross_sectional_slopes(panel: DataFrame, x: str, y: str,
                           group: Sequence[str]) -> DataFrame:
    """Per group, the least-squares slope of `y` on `x` over rows with both.

    ``slope = cov(x, y) / var(x)``, null below two rows or at zero
    variance.  Output: ``*group, n_obs, slope``.
    """
    group = list(group)
    obs = panel.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = obs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_var"))
    fit = (F.col("n_obs") >= 2) & (F.col("_var") > 0)
    return stats.select(*group, "n_obs",
                        F.when(fit, F.col("_cov") / F.col("_var")).alias("slope"))


def factor_premium(panel: DataFrame, signal: str, ret: str = "fwd_ret",
                   period: str = "period", by: Sequence[str] = ()) -> DataFrame:
    """Fama-MacBeth premium of `signal`: mean per-period slope and its t-statistic.

    Each period regresses `ret` (the next period's return) on `signal`
    across assets; the slopes are then averaged.  Groups with observations
    but no slope still give a row, with ``n_periods = 0``.
    ``t_stat = mean * sqrt(n) / sd`` over the ``n`` periods with a slope,
    null if ``n < 2`` or the slopes do not vary.  `by` adds grouping
    columns, e.g. the signal name in a long table of signals.

    Output: ``*by, n_periods, mean_slope, t_stat``.
    """
    by = list(by)
    slopes = cross_sectional_slopes(panel, signal, ret, [*by, period])
    stats = slopes.groupBy(*by).agg(
        F.count("slope").alias("n_periods"),
        F.avg("slope").alias("mean_slope"),
        F.stddev_samp("slope").alias("_sd"))
    n = F.col("n_periods")
    t = F.when((n >= 2) & (F.col("_sd") > 0),
               F.col("mean_slope") * F.sqrt(n.cast("double")) / F.col("_sd"))
    return stats.select(*by, n.cast("long").alias("n_periods"), "mean_slope", t.alias("t_stat"))


def trailing_regression(rows: DataFrame, factors: Sequence[str], target: str, n: int,
                        period: str = "period") -> DataFrame:
    """Least-squares fits of `target` on several `factors`, one per period, over the `n` before it.

    `rows` holds complete observations, each weighing the same.  Every period is reduced to
    its sums of products first, so the overlapping spans add up small rows only, and the
    normal equations are solved by elimination on one row per period.  Coefficients are null
    if the observations do not determine all of them.

    Output: ``period, n_train, intercept, beta_<factor>`` for periods with an observation
    among the `n` before.
    """
    names = [*factors, target]
    pairs = [(a, b) for i, a in enumerate(factors) for b in names[i:]]
    sums = ({f"_{a}": F.col(a) for a in names}
            | {f"_{a}_{b}": F.col(a) * F.col(b) for a, b in pairs})
    per_period = rows.groupBy(period).agg(
        F.count(F.lit(1)).alias("n_train"), *[F.sum(v).alias(k) for k, v in sums.items()])
    fit = (per_period
           .withColumn(period, F.explode(F.sequence(F.col(period) + 1, F.col(period) + n)))
           .groupBy(period).agg(*[F.sum(c).alias(c) for c in ["n_train", *sums]]))
    fit = fit.withColumns({
        f"_{a}_{b}": F.col(f"_{a}_{b}") - F.col(f"_{a}") * F.col(f"_{b}") / F.col("n_train")
        for a, b in pairs} | {f"_scale_{a}": F.col(f"_{a}_{a}") for a in factors})
    for i, a in enumerate(factors):
        own = F.col(f"_{a}_{a}")  # what the factors before leave unexplained
        fit = fit.withColumn(f"_{a}_{a}", F.when(own > 1e-9 * F.col(f"_scale_{a}"), own))
        fit = fit.withColumns({
            f"_{b}_{c}": F.col(f"_{b}_{c}") - F.col(f"_{a}_{b}") * F.col(f"_{a}_{c}") / own
            for b, c in pairs if b in factors[i + 1:]})
    intercept = F.col(f"_{target}")
    for i, a in reversed(list(enumerate(factors))):
        rest = F.col(f"_{a}_{target}")
        for b in factors[i + 1:]:
            rest = rest - F.col(f"_{a}_{b}") * F.col(f"beta_{b}")
        fit = fit.withColumn(f"beta_{a}", rest / F.col(f"_{a}_{a}"))
        intercept = intercept - F.col(f"beta_{a}") * F.col(f"_{a}")
    return fit.select(period, "n_train", (intercept / F.col("n_train")).alias("intercept"),
                      *[f"beta_{a}" for a in factors])
