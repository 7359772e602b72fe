"""Ready-to-run jobs: each takes a session and a tables folder and returns a DataFrame."""

from factorfold.plans.attribution import sector_attribution
from factorfold.plans.backtest import (
    portfolio_backtest,
    portfolio_risk_contributions,
    portfolio_value_at_risk,
)
from factorfold.plans.books import (
    crowded_books,
    net_portfolio_returns,
    portfolio_returns,
    portfolio_turnover,
)
from factorfold.plans.events import earnings_surprise_drift
from factorfold.plans.factors import (
    book_to_market_quintile_returns,
    factor_spread_alphas,
    factor_spread_performance,
    momentum_long_short,
    profitability_quintile_returns,
    size_value_factors,
)
from factorfold.plans.funds import (
    fund_drawdowns,
    fund_information_ratios,
    fund_market_betas,
    fund_performance_summary,
)
from factorfold.plans.market_data import (
    amihud_illiquidity,
    daily_bars,
    filled_monthly_closes,
    market_betas,
    momentum_12_1,
    monthly_bars,
    monthly_returns,
    point_in_time_book_to_market,
    rolling_return_stats,
)
from factorfold.plans.quality import print_quality
from factorfold.plans.momentum import (
    momentum_quintile_performance,
    momentum_quintile_returns,
    momentum_quintile_turnover,
)
from factorfold.plans.accounts import account_versions
from factorfold.plans.statistical import fund_skill_tests, statistical_factors
from factorfold.plans.ticks import (
    async_covariances,
    price_move_percentiles,
    tick_asof_prices,
    volume_bars,
)
from factorfold.plans.signals import (
    composite_factor_scores,
    factor_premia,
    return_forecasts,
    sector_neutral_scores,
    signal_decay,
    top_value_screen,
    value_quintile_returns,
    value_quintiles,
)

__all__ = [
    "account_versions",
    "amihud_illiquidity",
    "async_covariances",
    "book_to_market_quintile_returns",
    "composite_factor_scores",
    "crowded_books",
    "daily_bars",
    "earnings_surprise_drift",
    "factor_premia",
    "factor_spread_alphas",
    "factor_spread_performance",
    "filled_monthly_closes",
    "fund_drawdowns",
    "fund_information_ratios",
    "fund_market_betas",
    "fund_performance_summary",
    "fund_skill_tests",
    "market_betas",
    "momentum_12_1",
    "momentum_long_short",
    "momentum_quintile_performance",
    "momentum_quintile_returns",
    "momentum_quintile_turnover",
    "monthly_bars",
    "monthly_returns",
    "net_portfolio_returns",
    "point_in_time_book_to_market",
    "portfolio_backtest",
    "portfolio_returns",
    "portfolio_risk_contributions",
    "portfolio_turnover",
    "portfolio_value_at_risk",
    "price_move_percentiles",
    "print_quality",
    "profitability_quintile_returns",
    "return_forecasts",
    "rolling_return_stats",
    "sector_attribution",
    "sector_neutral_scores",
    "signal_decay",
    "size_value_factors",
    "statistical_factors",
    "tick_asof_prices",
    "top_value_screen",
    "value_quintile_returns",
    "value_quintiles",
    "volume_bars",
]
