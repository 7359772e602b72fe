"""Gap-free calendars with bounded forward fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def align_calendar(bars: DataFrame, value: str = "close", max_stale: int = 3,
                   by: str = "asset_id", period: str = "period") -> DataFrame:
    """Fill gaps inside each key's history with its last `value`.

    Every observed period yields itself; a run of missing periods after it
    yields at most `max_stale` filled rows.  Nothing is filled before the
    first or after the last observation.  Each input row expands into at
    most ``1 + max_stale`` rows via ``explode(sequence(...))``, so the
    output never materialises a full calendar per key.

    Output: ``by, period, value, filled, stale``.
    """
    w = Window.partitionBy(by).orderBy(period)
    nxt = F.lead(period).over(w)
    last_fill = F.least(F.coalesce(nxt - 1, F.col(period)), F.col(period) + max_stale)
    spans = bars.select(by, period, value, last_fill.alias("_last"))
    filled = spans.select(
        by, F.col(period).alias("_seen"), value,
        F.explode(F.sequence(F.col(period), F.col("_last"))).alias(period))
    stale = (F.col(period) - F.col("_seen")).cast("int")
    return filled.select(by, period, value, (stale > 0).alias("filled"), stale.alias("stale"))
