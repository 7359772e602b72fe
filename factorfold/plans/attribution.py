"""Why a book's return differs from its market's: sector weights and the choice of stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return
from factorfold.operators.returns import value_at_offset
from factorfold.plans.books import target_holdings
from factorfold.plans.market_data import point_in_time_book_to_market
from factorfold.session import materialize
from factorfold.sources.tables import read_table

MARKET = ["currency", "period"]
BOOK = ["portfolio_id", *MARKET]


def sector_effects(books: DataFrame, panel: DataFrame) -> DataFrame:
    """Allocation and selection effects of every sector (Brinson and Fachler, 1985).

    `books` has portfolio_id, period, asset_id and weight; `panel` has asset_id, period, currency,
    sector, size and fwd, the return that holdings of the period earn next.  The market of a currency
    holds its assets of positive `size`, weighted by it.  Both weightings are scaled to 1, and
    books whose weights cancel out are left out, as are those without a market.

    allocation = (book - market weight) x (the sector's return in the market - the market's);
    selection = what the book earned in the sector - what its weight in the market's stocks would have.
    Together they add up to the book's return less the market's.  Returns portfolio_id, period,
    currency, sector, book_weight, market_weight, allocation and selection.
    """
    size, fwd, weight = F.col("size"), F.col("fwd"), F.col("weight")
    panel = panel.where("fwd is not null")
    market = Window.partitionBy(*MARKET)  # sectors of one month
    sectors = (panel.where(size > 0).groupBy(*MARKET, "sector")
               .agg(F.sum(size).alias("size"), F.sum(size * fwd).alias("gain"))
               .select(*MARKET, "sector", (size / F.sum(size).over(market)).alias("market_weight"),
                       (F.col("gain") / size).alias("sector_ret"),
                       (F.sum("gain").over(market) / F.sum(size).over(market)).alias("market_ret")))

    total = F.sum("weight").over(Window.partitionBy(*BOOK))
    held = materialize(
        books.join(panel, ["asset_id", "period"]).groupBy(*BOOK, "sector")
        .agg(F.sum(weight).alias("weight"), F.sum(weight * fwd).alias("gain"))
        .withColumn("total", total).where(F.round("total", 9) != 0)
        .select(*BOOK, "sector", (weight / F.col("total")).alias("book_weight"),
                (F.col("gain") / F.col("total")).alias("gain")))

    both = held.unionByName(held.select(*BOOK).distinct().join(sectors, MARKET), allowMissingColumns=True)
    columns = ("book_weight", "gain", "market_weight", "sector_ret", "market_ret")
    joined = (both.groupBy(*BOOK, "sector").agg(*[F.max(c).alias(c) for c in columns])
              .na.fill(0.0, ["book_weight", "gain", "market_weight"])
              .withColumn("market_ret", F.max("market_ret").over(Window.partitionBy(*BOOK)))
              .where("market_ret is not null")
              .withColumn("sector_ret", F.coalesce("sector_ret", "market_ret")))
    allocation = (F.col("book_weight") - F.col("market_weight")) * (F.col("sector_ret") - F.col("market_ret"))
    selection = F.col("gain") - F.col("book_weight") * F.col("sector_ret")
    return joined.select("portfolio_id", "period", "currency", "sector", "book_weight", "market_weight",
                         F.round(allocation, 12).alias("allocation"), F.round(selection, 12).alias("selection"))


def sector_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sector effects of each target book in the month after it, by the currency of its assets.

    Returns run from month-end close to month-end close; the market weighs assets by market value, from
    the accounts known at the time.
    """
    assets = read_table(spark, root, "assets").select("asset_id", "currency", "sector")
    closes = point_in_time_book_to_market(spark, root).select(
        "asset_id", "period", (F.col("close") * F.col("shares_out")).alias("size"),
        simple_return(value_at_offset("close", 1), F.col("close")).alias("fwd"))
    panel = materialize(closes.join(assets, "asset_id"))
    effects = sector_effects(target_holdings(spark, root), panel)
    return effects.withColumn("period", (F.col("period") + 1).cast("long"))
