"""Reference SQL for the jobs, as DuckDB text over the raw tables.

Each ``sql/<job>.sql`` states what the job of the same name returns in
plain SQL over views named after the tables (``trades``, ``signals``,
...).  The tests run it in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

TABLES = ("assets", "trades", "fundamentals", "index_levels", "signals",
          "target_weights", "fund_returns")

# Output key of each job: the columns that identify one row.
KEYS: dict[str, tuple[str, ...]] = {
    "daily_bars": ("asset_id", "day"),
    "monthly_bars": ("asset_id", "period"),
    "monthly_returns": ("asset_id", "period"),
    "momentum_12_1": ("asset_id", "period"),
    "filled_monthly_closes": ("asset_id", "period"),
    "point_in_time_book_to_market": ("asset_id", "period"),
    "rolling_return_stats": ("asset_id", "period"),
    "market_betas": ("asset_id",),
    "streaming_bars_5min": ("asset_id", "window_start"),
    "momentum_quintile_returns": ("portfolio_id", "period"),
    "momentum_quintile_performance": ("portfolio_id",),
    "momentum_quintile_turnover": ("portfolio_id", "period"),
    "value_quintiles": ("period", "asset_id"),
    "value_quintile_returns": ("portfolio_id", "period"),
    "composite_factor_scores": ("asset_id", "period"),
    "top_value_screen": ("period", "asset_id"),
    "factor_premia": ("signal",),
    "portfolio_returns": ("portfolio_id", "period"),
    "portfolio_turnover": ("portfolio_id", "period"),
    "fund_drawdowns": ("fund_id", "month"),
    "fund_performance_summary": ("fund_id",),
    "book_to_market_quintile_returns": ("portfolio_id", "period"),
    "momentum_long_short": ("period",),
    "fund_market_betas": ("fund_id",),
    "sector_neutral_scores": ("asset_id", "period"),
    "fund_information_ratios": ("fund_id",),
    "print_quality": ("asset_id", "period"),
    "factor_spread_performance": ("strategy",),
    "factor_spread_alphas": ("strategy",),
    "profitability_quintile_returns": ("portfolio_id", "period"),
    "net_portfolio_returns": ("portfolio_id", "period"),
    "amihud_illiquidity": ("asset_id", "period"),
    "size_value_factors": ("currency", "period"),
    "portfolio_backtest": ("portfolio_id", "day"),
    "portfolio_value_at_risk": ("portfolio_id", "period"),
    "portfolio_risk_contributions": ("portfolio_id", "period", "asset_id"),
    "sector_attribution": ("portfolio_id", "period", "currency", "sector"),
    "return_forecasts": ("asset_id", "period"),
    "earnings_surprise_drift": ("bucket",),
    "volume_bars": ("asset_id", "bar"),
    "account_versions": ("asset_id", "fiscal_end", "figure", "valid_from"),
    "async_covariances": ("asset_id", "period"),
    "tick_asof_prices": ("trade_id",),
    "signal_decay": ("signal", "horizon"),
    "crowded_books": ("as_of", "portfolio_a", "portfolio_b"),
    "live_book_values": ("portfolio_id", "day"),
    "signal_reactions": ("asset_id", "as_of", "signal", "sent_at"),
}


def sql_text(name: str) -> str:
    """The reference SQL of job `name`."""
    return resources.files("factorfold.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("factorfold.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
