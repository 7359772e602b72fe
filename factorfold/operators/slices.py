"""Running totals and as-of prices over one busy asset, split over many tasks.

A window over an asset's whole history puts all its prints in one task.  Here the history is
cut into slices of time.  Each slice is worked on by itself, and a small table with a row
per slice hands over what the next ones need: the total so far, or the last price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorfold.functions.time import MICROS_PER_MINUTE
from factorfold.session import materialize


def time_slice(minutes: int, ts: str = "ts") -> Column:
    """Number of the `minutes` long slice of time that `ts` falls in."""
    return F.floor(F.unix_micros(ts) / F.lit(minutes * MICROS_PER_MINUTE)).cast("long")


def running_total(rows: DataFrame, by: str, order: Sequence[str], value: str, name: str,
                  minutes: int = 60) -> DataFrame:
    """Adds `name`: the sum of `value` over the rows of the same `by` before this one.

    `order` starts with the time column ``ts`` and tells any two rows apart.
    """
    sliced = materialize(rows.where(F.col(by).isNotNull() & F.col("ts").isNotNull())).withColumn(
        "_slice", time_slice(minutes))
    preceding = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = sliced.groupBy(by, "_slice").agg(F.sum(value).alias("_total")).select(
        by, "_slice", F.coalesce(F.sum("_total").over(preceding(Window.partitionBy(by).orderBy("_slice"))),
                                 F.lit(0.0)).alias(value))
    # what came before a slice goes to its rows as one more row: without a time, it sorts first
    return sliced.unionByName(earlier, allowMissingColumns=True).withColumn(
        name, F.sum(value).over(preceding(Window.partitionBy(by, "_slice").orderBy(*order)))
    ).where("ts is not null").drop("_slice")


def volume_bars(prints: DataFrame, size: float) -> DataFrame:
    """Bars per asset that hold a traded volume of about `size` instead of a span of time.

    A print belongs to the bar numbered by how often `size` fits into all that the asset traded
    before it, over its whole history.  Prints are never split, so a bar can hold more and a number be skipped.
    Sums of fractions differ in their last bits by the order they are added up in; rounding them keeps
    a print at the edge of a bar where it belongs.
    """
    order = ["ts", "seq", "trade_id"]
    numbered = running_total(prints, "asset_id", order, "qty", "_before")
    first, last = (f(F.struct(*order, "price")) for f in (F.min, F.max))
    return (numbered.groupBy("asset_id", F.floor(F.round("_before", 9) / size).cast("long").alias("bar"))
            .agg(first.alias("first"), last.alias("last"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.sum("qty").alias("volume"),
                 (F.sum(F.col("price") * F.col("qty")) / F.sum("qty")).alias("vwap"),
                 F.count(F.lit(1)).alias("n_trades"))
            .select("asset_id", "bar", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"),
                    F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
                    "volume", "vwap", "n_trades"))


def with_reference(rows: DataFrame, reference: int, era: Column | None = None,
                   minutes: int = 5) -> DataFrame:
    """Rows of all assets but `reference`, each with that asset's prices around its ``ts``.

    Adds structs (ts, seq, price): ``before``, the latest at or before the row, and ``after``, the
    earliest at or after it; of prices at one instant, ``before`` takes the greatest by (seq, price),
    ``after`` the least.  Also adds ``first`` and ``last`` of the row's `era`; nothing reaches
    from one era (by default, there is only one) into another.  A struct is null if there is no such price.
    """
    own = F.when(F.col("asset_id") == reference, F.struct("ts", "seq", "price"))
    era = F.lit(0).cast("long") if era is None else era
    sliced = rows.select("*", era.alias("_era"), time_slice(minutes).alias("_slice"), own.alias("_own"))
    key = ["_era", "_slice"]
    # rows of one instant are peers in a range frame, so each sees all prices of its own instant
    up, down = (Window.partitionBy(*key).orderBy(c).rangeBetween(Window.unboundedPreceding, 0)
                for c in (F.col("ts"), F.col("ts").desc()))
    seen = materialize(sliced.select(
        "*", F.max("_own").over(up).alias("_before"), F.min("_own").over(down).alias("_after")))

    # a row per slice with any rows, so the calendar bounds it
    slices = seen.groupBy(*key).agg(F.min("_own").alias("_low"), F.max("_own").alias("_high"))
    in_era = Window.partitionBy("_era")
    earlier, later = (in_era.orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
                      for c in (F.col("_slice"), F.col("_slice").desc()))
    handed = slices.select(
        *key, F.max("_high").over(earlier).alias("_earlier"), F.min("_low").over(later).alias("_later"),
        F.min("_low").over(in_era).alias("first"), F.max("_high").over(in_era).alias("last"))
    return seen.where(F.col("asset_id") != reference).join(handed, key).select(
        *rows.columns, F.coalesce("_before", "_earlier").alias("before"),
        F.coalesce("_after", "_later").alias("after"), "first", "last")


def overlapping_covariance(ticks: DataFrame, reference: int, minutes: int = 60) -> DataFrame:
    """Covariance of each asset with `reference` per month, though they trade at different times.

    Multiplies every log price change of the asset with every change of the reference that
    overlaps it in time, and adds up (Hayashi and Yoshida, 2005).  The changes that overlap
    one from s to t follow each other, so their sum is the reference's log price at its first tick
    at or after t less that at its last tick at or before s: no pairs are formed.
    `ticks` has one row per asset and instant: asset_id, period, ts, seq, price.
    Returns ``asset_id, period, n_changes, covariance`` for months in which both change.
    """
    around = with_reference(ticks, reference, era=F.col("period")).where("first.ts < last.ts")
    tick = F.struct("ts", F.log("price").alias("price"),
                    F.log(F.coalesce("before", "first")["price"]).alias("low"),
                    F.log(F.coalesce("after", "last")["price"]).alias("high"))

    def change(now: Column, then: Column) -> Column:
        return (now["price"] - then["price"]) * (now["high"] - then["low"])

    in_slice = Window.partitionBy("asset_id", "period", "_slice").orderBy("tick.ts")
    parts = (around.select("asset_id", "period", time_slice(minutes).alias("_slice"), tick.alias("tick"))
             .withColumn("part", change(F.col("tick"), F.lag("tick").over(in_slice)))
             .groupBy("asset_id", "period", "_slice")
             .agg(F.sum("part").alias("part"), F.count(F.lit(1)).alias("n"),
                  F.min("tick").alias("first"), F.max("tick").alias("last")))
    # the change from one slice into the next
    across = change(F.col("first"), F.lag("last").over(
        Window.partitionBy("asset_id", "period").orderBy("_slice")))
    return (parts.withColumn("across", across).groupBy("asset_id", "period")
            .agg((F.sum("n") - 1).alias("n_changes"),
                 (F.coalesce(F.sum("part"), F.lit(0.0)) + F.coalesce(F.sum("across"), F.lit(0.0)))
                 .alias("covariance"))
            .where("n_changes > 0"))
