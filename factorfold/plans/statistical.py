"""Jobs that look for structure in returns without a model of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.functions.time import date_month_period
from factorfold.operators.bootstrap import best_record_test
from factorfold.operators.principal import principal_components, standardized
from factorfold.plans import panels
from factorfold.session import materialize
from factorfold.sources.tables import read_table


def statistical_factors(spark: SparkSession, root: str, components: int = 5) -> DataFrame:
    """The common movements that explain most of all assets' monthly returns."""
    return principal_components(
        standardized(panels.monthly_return_panel(spark, root), "ret"), components)


def fund_skill_tests(spark: SparkSession, root: str, draws: int = 1000) -> DataFrame:
    """Per currency, the fund that beat its peers most surely, and how likely luck alone does as well.

    Of several returns reported for a month the smallest counts.
    """
    reported = read_table(spark, root, "fund_returns").where("ret is not null")
    returns = materialize(reported.groupBy("fund_id", "month").agg(F.min(F.struct("ret", "currency")).alias("r"))
                          .select("fund_id", date_month_period("month").alias("period"), "r.*"))
    peers = returns.groupBy("currency", "period").agg(F.avg("ret").alias("peers"))
    active = returns.join(peers, ["currency", "period"]).withColumn("e", F.col("ret") - F.col("peers"))
    return best_record_test(active, "currency", "fund_id", draws).withColumnRenamed("best", "best_fund")
