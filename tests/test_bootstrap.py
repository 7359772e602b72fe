"""The best record against luck: the same redraws by a plain loop, and the rate of false alarms.

All records are drawn at random for the tests.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from factorfold.operators.bootstrap import best_record_test, block_draws
from factorfold.plans import fund_skill_tests

SCHEMA = "currency string, fund_id long, period long, e double"


@pytest.mark.parametrize("months", [30, 31])
def test_redraws_equal_a_plain_loop(spark, months):
    draw = np.random.default_rng(months)
    rows = [(c, f, p, float(draw.normal(0.3 * (f == 4), 1)))
            for c in "AB" for f in range(8) for p in range(100, 100 + months) if draw.random() < 0.95]
    rows += [("A", 50, 101, 9.0), *[("A", 51, p, 1.0) for p in range(100, 100 + months)]]  # too few; constant
    found = {r.currency: r for r in best_record_test(
        spark.createDataFrame(rows, SCHEMA), "currency", "fund_id", draws=200).collect()}
    calendars = spark.createDataFrame([("A", months), ("B", months)], "currency string, months long")
    starts = defaultdict(list)
    for r in block_draws(calendars, "currency", 200).collect():
        starts[r.currency, r.draw].append((r.start, months % 6 if r.cut else 6))
    for currency in "AB":
        records = defaultdict(dict)
        for c, fund, period, e in rows:
            if c == currency and fund < 50:
                records[fund][period - 100] = e
        scale = {f: math.sqrt(len(e)) / np.std([*e.values()], ddof=1) for f, e in records.items()}
        mean = {f: np.mean([*e.values()]) for f, e in records.items()}
        t, best = max((mean[f] * scale[f], -f) for f in records)
        reached = 0
        for n in range(1, 201):
            at = [(s + i) % months for s, size in starts[currency, n] for i in range(size)]
            assert len(at) == months
            again = {f: [e[i] for i in at if i in e] for f, e in records.items()}
            reached += max((np.mean(e) - mean[f]) * scale[f] for f, e in again.items() if e) >= t
        row = found[currency]
        assert (row.n_funds, row.best, row.best_t) == (8, -best, pytest.approx(t))
        assert row.p_value == pytest.approx(reached / 200, abs=0.006)


def test_luck_alone_rarely_looks_like_skill(spark):
    draw = np.random.default_rng(1)
    rows = [(f"C{c}", f, p, float(draw.normal())) for c in range(80) for f in range(5) for p in range(60)]
    found = best_record_test(spark.createDataFrame(rows, SCHEMA), "currency", "fund_id", draws=200).toPandas()
    assert len(found) == 80 and 0.3 < found["p_value"].mean() < 0.7
    assert (found["p_value"] < 0.1).mean() < 0.25


def test_job_gives_the_same_rows_every_time(spark, tables_root):
    root = str(tables_root / "sf0.01")
    first, second = (sorted(fund_skill_tests(spark, root, draws=100).collect()) for _ in range(2))
    assert first and [r[:3] + r[4:] for r in first] == [r[:3] + r[4:] for r in second]
    assert all(0 <= r.p_value <= 1 for r in first)
