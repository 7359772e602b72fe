"""Table readers with declared schemas and the cleaning rules for each feed."""

from factorfold.sources.tables import SCHEMAS, read_table
from factorfold.sources.clean import (
    counted_prints,
    fund_monthly_returns,
    index_month_closes,
    latest_signals,
    latest_weights,
    valid_prints,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "counted_prints",
    "fund_monthly_returns",
    "index_month_closes",
    "latest_signals",
    "latest_weights",
    "valid_prints",
]
