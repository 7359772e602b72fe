"""Feed quality: what the trade feed delivered per asset and month, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorfold.functions.time import instant_month_period, utc_date
from factorfold.plans import panels


def print_quality(spark: SparkSession, root: str, lateness: str = "10 minutes",
                  outlier_factor: float = 5.0) -> DataFrame:
    """Per asset and UTC month: delivered rows, prints, copies, invalid, late and outlying prints.

    * ``n_rows``: rows delivered; ``n_prints``: distinct ``trade_id``;
      ``n_copies = n_rows - n_prints``;
    * ``n_invalid``: prints with a null or non-positive price or quantity;
    * ``n_late``: valid prints received more than `lateness` after their time;
    * ``n_outliers``: valid prints priced above `outlier_factor` times, or
      below its inverse times, the median valid price of the asset's UTC
      day (the exact median, interpolated between the two middle prices).

    Only the removal of copies shuffles single prints.  They are then counted per
    price, of which even a busy asset has few in a day, and running counts over a
    day's prices give the median.
    """
    trades = panels.trades(spark, root).select(
        "trade_id", "asset_id", "ts", "seq", "price", "qty", "recv_ts")
    prints = trades.groupBy("trade_id", "asset_id", "ts", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.max("price").alias("price"),
        F.max("qty").alias("qty"), F.max("recv_ts").alias("recv_ts"))
    valid = F.coalesce((F.col("price") > 0) & (F.col("qty") > 0), F.lit(False))
    late = F.col("recv_ts") > F.col("ts") + F.expr(f"INTERVAL {lateness}")
    prices = prints.groupBy(
        "asset_id", utc_date("ts").alias("day"), instant_month_period("ts").alias("period"),
        F.when(valid, F.col("price")).alias("price")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("prints"),
        F.count_if(valid).alias("valid"), F.count_if(valid & late).alias("late"))

    day = Window.partitionBy("asset_id", "day")
    so_far = day.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = prices.withColumn("up_to", F.sum("valid").over(so_far)).withColumn(
        "n", F.sum("valid").over(day))
    at = lambda rank: F.min(F.when(F.col("up_to") >= rank, F.col("price"))).over(day)
    median = (at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2
    outlying = ((F.col("price") > F.lit(outlier_factor) * F.col("median"))
                | (F.col("price") < F.col("median") / F.lit(outlier_factor)))
    return counted.withColumn("median", median).groupBy("asset_id", "period").agg(
        F.sum("rows").alias("n_rows"), F.sum("prints").alias("n_prints"),
        (F.sum("rows") - F.sum("prints")).alias("n_copies"),
        F.sum(F.col("prints") - F.col("valid")).alias("n_invalid"), F.sum("late").alias("n_late"),
        F.sum(F.when(outlying, F.col("valid")).otherwise(0)).alias("n_outliers"))
