"""Percentiles over any span of days from one small summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return
from factorfold.functions.time import utc_date

#: With this size a summary misses a percentile's rank by less than half a percent.
SKETCH_SIZE = 800


def intraday_moves(prints: DataFrame) -> DataFrame:
    """``day, move``: each print's price against the asset's print before it on the same UTC day."""
    day = prints.select("asset_id", utc_date("ts").alias("day"), "ts", "seq", "trade_id", "price")
    before = F.lag("price").over(Window.partitionBy("asset_id", "day").orderBy("ts", "seq", "trade_id"))
    return day.select("day", simple_return(F.col("price"), before).alias("move")).where("move is not null")


def daily_summaries(rows: DataFrame, day: str, value: str, size: int = SKETCH_SIZE) -> DataFrame:
    """``day, n, sketch``: a mergeable quantile sketch (Karnin et al., 2016) of each day's values."""
    return rows.groupBy(F.col(day).alias("day")).agg(
        F.count(value).alias("n"), F.kll_sketch_agg_double(value, F.lit(size)).alias("sketch"))


def span_percentiles(summaries: DataFrame, spans: DataFrame, ranks: Sequence[float]) -> DataFrame:
    """Percentiles of all values on the `span_days` days up to `span_end`, for every row of `spans`.

    Output: ``span_end, span_days, n`` and an array ``values`` in the order of `ranks`, from the
    summaries alone; spans without a value have no row.
    """
    days = spans.select("span_end", "span_days", F.explode(F.sequence(
        F.date_sub("span_end", F.col("span_days") - 1), F.col("span_end"))).alias("day"))
    merged = days.join(summaries, "day").groupBy("span_end", "span_days").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("span_end", "span_days", "n", F.kll_sketch_get_quantile_double(
        "sketch", F.array(*map(F.lit, ranks))).alias("values"))
