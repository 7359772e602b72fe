"""Event studies: how prices move around published accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.functions.time import utc_date
from factorfold.operators.bars import last_prices
from factorfold.operators.portfolios import quantile_portfolios
from factorfold.plans import panels
from factorfold.session import materialize
from factorfold.sources.clean import valid_prints
from factorfold.sources.tables import read_table


def earnings_surprises(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, asset_id, day, surprise`` of first announcements.

    The surprise is the change of net income from the same quarter a year earlier, as first
    announced, over book equity.  Later restatements do not count, nor do announcements made
    before that of the earlier quarter.
    """
    facts = read_table(spark, root, "fundamentals")
    first = F.min(F.struct("known_at", "report_id", "net_income", "book_equity"))
    announced = materialize(facts.groupBy("asset_id", "fiscal_end").agg(first.alias("first"))
                            .select("asset_id", "fiscal_end", "first.*"))
    year_ago = announced.select(
        "asset_id", F.col("fiscal_end").alias("year_ago"),
        F.col("known_at").alias("known_before"), F.col("net_income").alias("income_before"))
    return (announced.where("book_equity > 0")
            .withColumn("year_ago", F.add_months("fiscal_end", -12).cast("date"))
            .join(year_ago, ["asset_id", "year_ago"]).where("known_before <= known_at")
            .select("report_id", "asset_id", utc_date("known_at").alias("day"),
                    ((F.col("net_income") - F.col("income_before")) / F.col("book_equity"))
                    .alias("surprise"))
            .where("surprise is not null"))


def earnings_surprise_drift(spark: SparkSession, root: str, n: int = 5, max_age: int = 7,
                            horizon: int = 60) -> DataFrame:
    """``bucket, n_events, mean_reaction, mean_drift``: abnormal returns by earnings surprise.

    Each calendar quarter's announcements are sorted into `n` buckets by surprise.  The
    reaction runs from the day before an announcement to the day after, the drift from there
    to `horizon` days after it, both less the broad market's return.  A price at most
    `max_age` days old stands in where a day has none.
    """
    events = earnings_surprises(spark, root).withColumn(
        "quarter", F.year("day") * 4 + F.quarter("day"))
    placed = quantile_portfolios(events, "surprise", n, by="report_id", period="quarter",
                                 portfolio="bucket", carry=["asset_id", "day"])
    dates = {"before": -1, "after": 1, "end": horizon}
    looked_up = F.explode(F.array(*[
        F.struct(F.lit(name).alias("date"), F.lit(shift).alias("shift"))
        for name, shift in dates.items()]))
    wanted = (placed.select("report_id", "bucket", "asset_id", "day", looked_up.alias("at"))
              .select("report_id", "bucket", "asset_id", "at.date", F.explode(F.sequence(
                  F.date_add("day", F.col("at.shift") - max_age),
                  F.date_add("day", F.col("at.shift")))).alias("day")))
    closes = last_prices(valid_prints(panels.trades(spark, root)), "day")
    market = (read_table(spark, root, "index_levels")
              .where("index_code = 'MKT' and close is not null")
              .groupBy("day").agg(F.max("close").alias("level")))

    def latest(value: str, date: str) -> Column:
        seen = (F.col("date") == date) & F.col(value).isNotNull()
        return F.max(F.when(seen, F.struct("day", value)))[value]

    priced = (wanted.join(closes, ["asset_id", "day"], "left")
              .join(F.broadcast(market), "day", "left")  # one row per trading day
              .groupBy("report_id", "bucket")
              .agg(*[latest(value, date).alias(f"{value}_{date}")
                     for value in ("close", "level") for date in dates]))

    def abnormal(start: str, end: str) -> Column:
        asset, index = [F.try_divide(F.col(f"{value}_{end}"), F.col(f"{value}_{start}"))
                        for value in ("close", "level")]
        return asset - index

    return priced.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg(abnormal("before", "after")).alias("mean_reaction"),
        F.avg(abnormal("after", "end")).alias("mean_drift"))
