"""Column expressions shared by the operators."""

from factorfold.functions.time import (
    MICROS_PER_DAY,
    date_month_period,
    instant_month_period,
    month_end_instant,
    period_month_start,
    utc_date,
)
from factorfold.functions.numeric import simple_return

__all__ = [
    "MICROS_PER_DAY",
    "date_month_period",
    "instant_month_period",
    "month_end_instant",
    "period_month_start",
    "utc_date",
    "simple_return",
]
