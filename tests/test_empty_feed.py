"""Every job runs on a feed with no prints yet: trade-based results are empty, others unaffected."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import factorfold.plans as plans
from factorfold.plans.reference import TABLES
from factorfold.streaming import live_book_values, streaming_bars_5min

JOBS = {name: getattr(plans, name) for name in plans.__all__}
JOBS |= {"live_book_values": live_book_values, "streaming_bars_5min": streaming_bars_5min}
TRADE_FREE = {"value_quintiles", "composite_factor_scores", "sector_neutral_scores",
              "portfolio_turnover", "fund_drawdowns", "fund_performance_summary",
              "fund_market_betas", "fund_information_ratios", "fund_skill_tests", "account_versions",
              "crowded_books"}
# Books without any price are held as cash, and announcements count without a reaction.
ROWS_WITHOUT_PRICES = {"portfolio_backtest", "portfolio_value_at_risk", "earnings_surprise_drift",
                       "live_book_values", "signal_decay", "portfolio_risk_contributions"}


@pytest.fixture(scope="module")
def no_prints_root(tmp_path_factory, tables_root):
    root = tmp_path_factory.mktemp("no-prints")
    for table in TABLES:
        if table != "trades":
            os.symlink(tables_root / "odd" / f"{table}.parquet", root / f"{table}.parquet")
    schema = pq.read_schema(tables_root / "odd" / "trades.parquet")
    pq.write_table(schema.empty_table(), root / "trades.parquet")
    return root


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_without_prints(spark, no_prints_root, name):
    n = JOBS[name](spark, str(no_prints_root)).count()
    if name in TRADE_FREE | ROWS_WITHOUT_PRICES:
        assert n > 0
    else:
        assert n == 0
