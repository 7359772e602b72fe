"""DataFrame operators for factor research.

Each operator takes and returns DataFrames in long format (one row per
key and period, never one column per asset) and uses only built-in Spark
expressions, aggregates and window functions.
"""

from factorfold.operators.bars import (
    BAR_COLUMNS,
    bar_aggregates,
    last_prices,
    monthly_vwap,
    monthly_vwap_of_feed,
    price_bars,
)
from factorfold.operators.calendar import align_calendar
from factorfold.operators.liquidity import price_impact
from factorfold.operators.performance import (
    active_return_stats,
    drawdown,
    performance_summary,
)
from factorfold.operators.pit import point_in_time_join
from factorfold.operators.portfolios import (
    holding_returns,
    long_short,
    quantile_portfolios,
    screen_top_k,
    turnover,
)
from factorfold.operators.ranking import group_rank, ntile_bucket, ntile_bucket_size
from factorfold.operators.regression import (
    cross_sectional_slopes,
    factor_premium,
    market_beta,
    trailing_regression,
)
from factorfold.operators.returns import momentum, period_returns, value_at_offset
from factorfold.operators.rolling import rolling_stats
from factorfold.operators.scores import (
    factor_scores,
    group_quantiles,
    ranked_quantiles,
    winsorized_zscores,
)

__all__ = [
    "active_return_stats",
    "BAR_COLUMNS",
    "align_calendar",
    "bar_aggregates",
    "cross_sectional_slopes",
    "drawdown",
    "factor_premium",
    "factor_scores",
    "group_quantiles",
    "group_rank",
    "holding_returns",
    "last_prices",
    "long_short",
    "market_beta",
    "momentum",
    "ntile_bucket",
    "ntile_bucket_size",
    "monthly_vwap",
    "monthly_vwap_of_feed",
    "performance_summary",
    "period_returns",
    "point_in_time_join",
    "price_bars",
    "price_impact",
    "quantile_portfolios",
    "ranked_quantiles",
    "rolling_stats",
    "screen_top_k",
    "trailing_regression",
    "turnover",
    "value_at_offset",
    "winsorized_zscores",
]
