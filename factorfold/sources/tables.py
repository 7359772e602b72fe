"""Parquet readers for the market-data tables.

Schemas are declared rather than inferred: a file whose footer disagrees
fails fast instead of silently changing column types downstream, and the
same schemas drive the streaming readers, which require one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "assets": (
        "asset_id long, ticker string, name string, exchange string, currency string, "
        "sector string, list_date date, delist_date date"),
    "trades": (
        "trade_id long, asset_id long, ts timestamp, seq long, price double, qty double, "
        "notional decimal(18,2), venue string, cond string, recv_ts timestamp"),
    "fundamentals": (
        "report_id long, asset_id long, fiscal_end date, known_at timestamp, currency string, "
        "book_equity double, net_income double, revenue double, shares_out double"),
    "index_levels": "index_id int, index_code string, day date, close double",
    "signals": "asset_id long, as_of date, signal string, value double, sent_at timestamp",
    "target_weights": (
        "portfolio_id long, as_of date, asset_id long, weight double, submitted_at timestamp"),
    "fund_returns": "fund_id long, month date, ret double, currency string, strategy string",
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root` (a folder or object-store prefix)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
