"""Physical plans: each table scanned at most once, with pruned columns and pushed filters.

Jobs store intermediate results, and a stored result hides the plan that made it.  The
plans of all stored results are therefore checked together with the last one.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import factorfold.plans as plans
from factorfold.session import materialize
from factorfold.sources.tables import read_table

# Columns a batch job may read from the prints: the feed's venue, condition
# codes, delivered notional and receipt time are never needed.
PRINT_COLUMNS = {"trade_id", "asset_id", "ts", "seq", "price", "qty"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plans_of(job, spark, root: str) -> list[str]:
    """The plans of everything that `job` stores on its way, and of its result."""
    found, store = [], DataFrame.checkpoint

    def checkpoint(df, *args, **kwargs):
        found.append(_plan(df))
        return store(df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", checkpoint)
        found.append(_plan(job(spark, root)))
    return found


def scanned_tables(job_plans: list[str]) -> list[str]:
    paths = re.findall(r"FileScan parquet \[[^\]]*\].*?\[file:([^\]]+)\]", "\n".join(job_plans))
    return [path.rsplit("/", 1)[-1] for path in paths]


@pytest.fixture(scope="module", params=plans.__all__)
def job_plans(request, spark, tables_root):
    return plans_of(getattr(plans, request.param), spark, str(tables_root / "sf0.001"))


def test_each_table_is_scanned_at_most_once(job_plans):
    tables = scanned_tables(job_plans)
    assert tables and len(tables) == len(set(tables))


def test_no_job_funnels_rows_through_one_partition(job_plans):
    assert not any("SinglePartition" in plan for plan in job_plans)


def test_no_job_runs_python_per_row(job_plans):
    assert not any(re.search("EvalPython|PythonUDF|InPandas|InArrow", plan) for plan in job_plans)


def test_scans_before_a_stored_result_are_seen(spark, tables_root):
    def twice(session, root):
        trades = read_table(session, root, "trades")
        return materialize(trades.groupBy("asset_id").count().join(
            trades.groupBy("asset_id").agg(F.max("price")), "asset_id"))

    assert scanned_tables(plans_of(twice, spark, str(tables_root / "sf0.001"))) == \
        ["trades.parquet"] * 2


@pytest.mark.parametrize("name", ["daily_bars", "monthly_bars", "monthly_returns",
                                  "momentum_12_1", "rolling_return_stats",
                                  "filled_monthly_closes"])
def test_print_scans_read_only_needed_columns_with_pushed_filters(spark, tables_root, name):
    plan = _plan(getattr(plans, name)(spark, str(tables_root / "sf0.001")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 1
    columns = {re.sub(r"#\d+L?$", "", c.strip()) for c in scans[0].split(",")}
    assert columns <= PRINT_COLUMNS
    assert "GreaterThan(price,0.0)" in plan and "GreaterThan(qty,0.0)" in plan


def test_the_feed_report_stores_nothing(spark, tables_root):
    assert len(plans_of(plans.print_quality, spark, str(tables_root / "sf0.001"))) == 1


@pytest.mark.parametrize("name", ["portfolio_value_at_risk", "portfolio_risk_contributions"])
def test_returns_reach_the_books_by_month_not_by_day(spark, tables_root, name):
    plan = _plan(getattr(plans, name)(spark, str(tables_root / "sf0.001")))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("portfolio_id#" in k and "period#" in k for k in keys)
    assert not any("portfolio_id#" in k and re.search(r"\bt#", k) for k in keys)


def test_signal_ranks_are_not_stored(spark, tables_root):
    assert len(plans_of(plans.signal_decay, spark, str(tables_root / "sf0.001"))) == 1


@pytest.mark.parametrize("name", ["volume_bars"])
def test_slices_take_over_what_came_before_without_a_join(spark, tables_root, name):
    assert not any("Join" in plan for plan in plans_of(getattr(plans, name), spark, str(tables_root / "sf0.001")))
