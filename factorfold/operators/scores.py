"""Cross-sectional winsorizing, standardizing and composite factor scores.

Signals arrive as a long table ``asset_id, period, signal, value``.  All
statistics are per (period, signal) cross-section:

* exact quantiles come from :func:`group_rank` (the values at the two
  ranks around each quantile position), so no group is gathered into one
  task the way ``percentile`` would gather it;
* means and deviations are hash aggregations;
* each per-group table has one row per (period, signal) and is joined
  back to the rows, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorfold.operators.ranking import group_rank
from factorfold.session import materialize


def _quantile_parts(q: float, size: Column) -> tuple[Column, Column, Column]:
    """Lower rank, upper rank and weight of the upper value for quantile `q`.

    The q-quantile of ``n`` sorted values sits at 1-based position
    ``1 + q * (n - 1)``; between two ranks it is interpolated linearly.
    """
    pos = F.lit(1.0) + F.lit(q) * (size - 1).cast("double")
    lo = F.floor(pos)
    return lo, F.ceil(pos), pos - lo


def group_quantiles(df: DataFrame, value: str, group: Sequence[str], id_col: str,
                    qs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated quantiles of `value` per `group`.

    Null values are ignored.  `id_col` breaks ties so that ranks are
    unique.  Output: ``*group, n, q_<i>`` for each quantile in `qs`.
    """
    group = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*group, id_col, value)
    ranked = group_rank(vals, group, [value, id_col], rank="_rank", size="_n")
    return ranked_quantiles(ranked, value, group, qs, rank="_rank", size="_n")


def ranked_quantiles(ranked: DataFrame, value: str, group: Sequence[str], qs: Sequence[float],
                     rank: str = "rank", size: str = "group_size") -> DataFrame:
    """Quantiles of `value` per `group` from rows already ranked by it.

    `ranked` carries the output of :func:`group_rank` ordered by `value`
    (nulls excluded): only the rows at the ranks around each quantile
    position are read.  Output: ``*group, n, q_<i>``.
    """
    group = list(group)
    ranked = ranked.select(*group, value, F.col(rank).alias("_rank"), F.col(size).alias("_n"))
    size = F.col("_n")
    parts = [_quantile_parts(q, size) for q in qs]
    wanted = None
    for lo, hi, _ in parts:
        cond = (F.col("_rank") == lo) | (F.col("_rank") == hi)
        wanted = cond if wanted is None else (wanted | cond)
    picks = ranked.where(wanted)
    aggs = []
    for i, (lo, hi, _) in enumerate(parts):
        aggs.append(F.max(F.when(F.col("_rank") == lo, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_rank") == hi, F.col(value))).alias(f"_hi{i}"))
    bounds = picks.groupBy(*group, "_n").agg(*aggs)
    out = [F.col(g) for g in group] + [F.col("_n").alias("n")]
    for i, (_, _, frac) in enumerate(parts):
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(f"q_{i}"))
    return bounds.select(*out)


def winsorized_zscores(df: DataFrame, value: str, group: Sequence[str], id_col: str,
                       lower: float = 0.01, upper: float = 0.99,
                       out: str = "z") -> DataFrame:
    """Adds `out`: `value` clipped to its group's quantiles, then standardized.

    ``z = (clipped - mean) / sd`` with mean and sample deviation of the
    clipped values in the group; null for null values, groups of fewer
    than two values and groups whose clipped values do not vary.

    The values are ranked once by :func:`group_rank`, and the bounds and moments of a
    group are handed to each partition that holds some of its rows, so no group's rows
    ever have to meet in one task.
    """
    group = list(group)
    given = F.col("_given")  # nulls are ranked apart, so ranks and sizes count values only
    ranked = materialize(group_rank(
        df.withColumn("_given", F.col(value).isNotNull()), [*group, "_given"], [value, id_col],
        rank="_rank", size="_n", part_name="_part")
        .withColumn("_key", F.struct(*group)))  # structs of nulls are equal, nulls are not
    parts = ranked.select("_part", "_key").distinct()

    def with_statistics(rows: DataFrame, statistics: DataFrame) -> DataFrame:
        return rows.join(parts.join(statistics, "_key"), ["_part", "_key"], "left")

    bounds = ranked_quantiles(ranked.where(given), value, ["_key"], [lower, upper],
                              rank="_rank", size="_n").drop("n")
    clipped = with_statistics(ranked, bounds).withColumn(
        "_clipped", F.when(given, F.least(F.greatest(F.col(value), F.col("q_0")), F.col("q_1"))))
    moments = clipped.groupBy("_key").agg(F.avg("_clipped").alias("_mean"),
                                          F.stddev_samp("_clipped").alias("_sd"))
    z = F.when(F.col("_sd") > 0, (F.col("_clipped") - F.col("_mean")) / F.col("_sd"))
    return with_statistics(clipped, moments).select(*df.columns, z.alias(out))


def factor_scores(signals: DataFrame, names: Sequence[str], clip: float = 0.01,
                  weights: Sequence[float] | None = None, by: str = "asset_id",
                  period: str = "period", signal: str = "signal",
                  value: str = "value", within: Sequence[str] = ()) -> DataFrame:
    """Composite score per asset and period from a long table of signals.

    Each named signal is winsorized at quantiles ``clip`` and ``1 - clip``
    within its period (and the `within` columns, e.g. a sector, for
    neutral scores) and z-scored; the composite is the weighted sum of
    the z-scores (equal weights ``1 / len(names)`` by default) and is null
    unless every named signal has a z-score.  Rows exist for every asset
    and period with at least one non-null named signal;
    ``n_signals`` counts its z-scores.

    Output: ``by, period, *within, score, n_signals``.
    """
    within = list(within)
    names = list(names)
    weights = list(weights) if weights is not None else [1.0 / len(names)] * len(names)
    if len(weights) != len(names):
        raise ValueError("one weight per signal name is required")
    present = signals.where(F.col(signal).isin(names) & F.col(value).isNotNull()).select(
        by, period, *within, signal, value)
    z = winsorized_zscores(present, value, [period, *within, signal], by, clip, 1.0 - clip)
    weight_of = F.lit(None).cast("double")
    for name, w in zip(names, weights):
        weight_of = F.when(F.col(signal) == name, F.lit(float(w))).otherwise(weight_of)
    equal = len(set(weights)) == 1
    contribution = F.col("z") if equal else F.col("z") * weight_of
    per_asset = z.groupBy(by, period, *within).agg(
        F.sum(contribution).alias("_sum"),
        F.count("z").alias("n_signals"))
    total = F.col("_sum") * F.lit(float(weights[0])) if equal else F.col("_sum")
    return per_asset.select(
        by, period, *within,
        F.when(F.col("n_signals") == len(names), total).alias("score"),
        F.col("n_signals").cast("int").alias("n_signals"))
