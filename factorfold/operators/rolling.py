"""Trailing statistics over calendar periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_stats(panel: DataFrame, value: str = "ret", n: int = 12, by: str = "asset_id",
                  period: str = "period", suffix: str | None = None) -> DataFrame:
    """Adds trailing mean and sample standard deviation of `value`.

    The frame covers periods ``t-n+1 .. t`` of the same key; both
    statistics are null unless all `n` periods carry a non-null value.
    Columns are named ``mean_<n>`` and ``sd_<n>`` (or with `suffix`).
    """
    suffix = suffix or str(n)
    w = Window.partitionBy(by).orderBy(period).rangeBetween(-(n - 1), 0)
    full = F.count(value).over(w) == n
    return (panel.withColumn(f"mean_{suffix}", F.when(full, F.avg(value).over(w)))
            .withColumn(f"sd_{suffix}", F.when(full, F.stddev_samp(value).over(w))))
