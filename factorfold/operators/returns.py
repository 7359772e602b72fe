"""Returns and momentum on a calendar of consecutive period indices.

Neighbours are addressed with range frames on the period index
(``rangeBetween(k, k)``), so a missing month yields null instead of
silently reaching back to an older row as ``lag`` would.  The window is
partitioned by asset, so one task holds one asset's bar history, which
grows with the calendar, not with trading volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return


def value_at_offset(value: str, offset: int, by: str = "asset_id",
                    period: str = "period") -> Column:
    """`value` of the same key at exactly ``period + offset`` (null if absent)."""
    w = Window.partitionBy(by).orderBy(period).rangeBetween(offset, offset)
    return F.max(value).over(w)


def period_returns(panel: DataFrame, price: str = "vwap", by: str = "asset_id",
                   period: str = "period") -> DataFrame:
    """Adds ``ret = P[t]/P[t-1] - 1`` and ``fwd_ret = P[t+1]/P[t] - 1``."""
    prev = value_at_offset(price, -1, by, period)
    nxt = value_at_offset(price, 1, by, period)
    return (panel.withColumn("ret", simple_return(F.col(price), prev))
            .withColumn("fwd_ret", simple_return(nxt, F.col(price))))


def momentum(panel: DataFrame, price: str = "vwap", lookback: int = 12, skip: int = 1,
             by: str = "asset_id", period: str = "period", name: str = "momentum") -> DataFrame:
    """Adds ``P[t-skip] / P[t-lookback] - 1``, using no price after period t-skip."""
    recent = value_at_offset(price, -skip, by, period)
    past = value_at_offset(price, -lookback, by, period)
    return panel.withColumn(name, simple_return(recent, past))
