"""Common movements of returns against numpy's singular value decomposition."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from factorfold.operators.principal import principal_components, standardized
from factorfold.plans import monthly_returns, statistical_factors


def plain(rows: list[tuple[int, int, float | None]]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Periods, components (one per row) and shares from the whole panel as one matrix."""
    by_asset = defaultdict(dict)
    for asset, period, value in rows:
        if value is not None:
            by_asset[asset][period] = value
    kept = {a: v for a, v in by_asset.items() if len(v) > 1 and np.std([*v.values()], ddof=1) > 1e-9}
    periods = sorted({p for v in kept.values() for p in v})
    panel = np.zeros((len(kept), len(periods)))
    for line, values in zip(panel, kept.values()):
        x = np.array([*values.values()])
        line[[periods.index(p) for p in values]] = (x - x.mean()) / x.std(ddof=1)
    _, size, components = np.linalg.svd(panel, full_matrices=False)
    return periods, components, size**2 / (size**2).sum()


def check(found, rows, n: int) -> None:
    periods, components, shares = plain(rows)
    table = {(r.component, r.period): r for r in found}
    assert table.keys() == {(i + 1, p) for i in range(n) for p in periods}
    for i in range(n):
        score = np.array([table[i + 1, p].score for p in periods])
        assert table[i + 1, periods[0]].share == pytest.approx(shares[i], rel=1e-9)
        assert abs(score @ components[i]) == pytest.approx(1, abs=1e-6)  # signs are free


def test_components_of_a_random_panel(spark):
    draw = np.random.default_rng(2)
    common = draw.normal(size=(3, 20)) * [[3], [2], [1]]
    panel = draw.normal(size=(60, 3)) @ common + draw.normal(size=(60, 20)) / 2
    rows = [(a, p, float(panel[a, p]) if draw.random() > 0.1 else None) for a in range(60) for p in range(20)]
    rows += [(100, 3, 1.0), *[(101, p, 0.5) for p in range(20)]]  # once, and always the same
    panel = spark.createDataFrame(rows, "asset_id long, period long, ret double")
    check(principal_components(standardized(panel, "ret"), 4).collect(), rows, 4)


def test_job_on_monthly_returns(spark, tables_root):
    root = str(tables_root / "sf0.01")
    rows = [(r.asset_id, r.period, r.ret) for r in monthly_returns(spark, root).collect()]
    check(statistical_factors(spark, root).collect(), rows, 5)


def test_fewer_components_where_nothing_is_left_to_explain(spark):
    rows = [(a, p, float(a * p)) for a in (1, 2) for p in range(3)]
    panel = standardized(spark.createDataFrame(rows, "asset_id long, period long, ret double"), "ret")
    found = principal_components(panel).collect()
    assert {r.component for r in found} == {1} and found[0].share == pytest.approx(1)
    assert principal_components(panel.where("period < 0")).isEmpty()
