"""Jobs over published accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorfold.operators.versions import value_versions
from factorfold.sources.tables import read_table

FIGURES = ["book_equity", "net_income", "revenue", "shares_out"]


def account_versions(spark: SparkSession, root: str) -> DataFrame:
    """When each published figure was valid, and how far each restatement moved it."""
    return value_versions(read_table(spark, root, "fundamentals"), ["asset_id", "fiscal_end"],
                          FIGURES, "known_at", "report_id")
