"""Sector effects and risk contributions: worked examples and sums that have to hold."""

from __future__ import annotations

import pytest

from factorfold.plans import portfolio_risk_contributions
from factorfold.plans.attribution import sector_effects

PANEL = ("asset_id long, period long, currency string, sector string, size double, fwd double")
ROWS = [
    (1, 0, "USD", "tech", 300.0, 0.10),
    (2, 0, "USD", "tech", 100.0, -0.10),
    (3, 0, "USD", "food", 100.0, 0.02),
    (4, 0, "USD", None, None, 0.50),    # outside the market: no known size
    (5, 0, "USD", "food", 900.0, None),  # no price in the month after
    (6, 0, "KRW", "tech", None, 0.30),   # a currency without a market
]


def _effects(spark, holdings):
    books = spark.createDataFrame([(p, 0, a, w) for p, a, w in holdings],
                                  "portfolio_id long, period long, asset_id long, weight double")
    found = sector_effects(books, spark.createDataFrame(ROWS, PANEL)).collect()
    return {(r.portfolio_id, r.currency, r.sector): tuple(r)[4:] for r in found}


def test_effects_of_a_small_book(spark):
    # the market: tech 0.8 of it and 5%, food 0.2 and 2%, together 4.4%
    found = _effects(spark, [(1, 1, 0.2), (1, 3, 0.2), (1, 4, 0.1), (1, 5, 0.4), (1, 6, 0.1)])
    assert set(found) == {(1, "USD", "tech"), (1, "USD", "food"), (1, "USD", None)}
    assert found[1, "USD", "tech"] == pytest.approx((0.4, 0.8, -0.4 * 0.006, 0.4 * 0.05))
    assert found[1, "USD", "food"] == pytest.approx((0.4, 0.2, 0.2 * -0.024, 0.0))
    assert found[1, "USD", None] == pytest.approx((0.2, 0.0, 0.0, 0.2 * (0.5 - 0.044)))
    book = 0.4 * 0.1 + 0.4 * 0.02 + 0.2 * 0.5
    assert sum(a + s for _, _, a, s in found.values()) == pytest.approx(book - 0.044)


def test_books_that_cancel_out_or_hold_nothing_priced_have_no_effects(spark):
    assert _effects(spark, [(1, 1, 0.5), (1, 3, -0.5), (2, 5, 1.0), (3, 6, 1.0)]) == {}


def test_contributions_add_up_to_the_risk_of_the_book(spark, tables_root):
    found = portfolio_risk_contributions(spark, str(tables_root / "sf0.01")).toPandas()
    books = found.groupby(["portfolio_id", "period"])
    assert books["share"].sum().to_numpy() == pytest.approx(1)
    risk = found["contribution"] / found["share"]
    total = books["contribution"].transform("sum")
    assert (risk - total)[found["share"].abs() > 1e-6].abs().max() < 1e-9
