"""The few common movements behind a panel of returns, found without naming any factor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorfold.session import materialize

SCHEMA = "component int, period long, score double, share double"


def standardized(panel: DataFrame, value: str, least: float = 1e-9) -> DataFrame:
    """``asset_id, period, x``: `value` less its asset's mean, in standard deviations.

    Nulls are left out, and so are assets whose `value` hardly varies or occurs once.
    """
    rows = panel.where(F.col(value).isNotNull()).select("asset_id", "period", F.col(value).alias("x"))
    stats = rows.groupBy("asset_id").agg(F.collect_list(F.struct("period", "x")).alias("all"),  # one per month
                                         F.avg("x").alias("mean"), F.stddev_samp("x").alias("spread"))
    return (stats.where(F.col("spread") > least).select("asset_id", "mean", "spread", F.explode("all").alias("row"))
            .select("asset_id", "row.period", ((F.col("row.x") - F.col("mean")) / F.col("spread")).alias("x")))


def principal_components(rows: DataFrame, n: int = 5, least: float = 1e-9) -> DataFrame:
    """The `n` movements over time that explain most of ``x`` in `rows` (asset_id, period, x).

    A missing ``x`` counts as 0.  Spark adds up the products of every two months over all assets;
    that table is as wide as the calendar, however many assets there are, and its
    eigenvectors are the components.

    Output: ``component`` (1 explains most), ``period, score`` (squares add up to 1) and ``share``,
    the part of all squares of ``x`` that the component explains; none with a share up to `least`.
    """
    each = F.collect_list(F.struct("period", "x"))
    pairs = (rows.groupBy("asset_id").agg(each.alias("all")).select("all", F.explode("all").alias("a"))
             .select("a", F.explode("all").alias("b")).where("a.period <= b.period"))
    products = materialize(pairs.groupBy(F.col("a.period").alias("a"), F.col("b.period").alias("b")).agg(
        F.sum(F.col("a.x") * F.col("b.x")).alias("product"))).toPandas()
    periods = np.unique(products["a"])
    a, b = np.searchsorted(periods, products["a"]), np.searchsorted(periods, products["b"])
    table = np.zeros((len(periods), len(periods)))
    table[a, b] = table[b, a] = products["product"]
    found = []
    if table.any():
        values, vectors = np.linalg.eigh(table)
        shares = values[::-1] / np.trace(table)
        found = [(i + 1, int(period), float(score), float(shares[i]))
                 for i in range(min(n, len(periods))) if shares[i] > least
                 for period, score in zip(periods, vectors[:, -1 - i])]
    return rows.sparkSession.createDataFrame(found, SCHEMA)
