"""Target books on daily prices: their value between rebalances, value at risk and where it comes from.

All jobs count trading days of the broad market index.  Prices are kept only for the
trading days on which an asset traded; on all others its price, and so its return, stands
still.  Books and price changes meet on (asset, month), which spreads an asset that every
book holds over as many keys as there are months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return
from factorfold.functions.time import date_month_period
from factorfold.operators.bars import last_prices
from factorfold.plans import panels
from factorfold.plans.books import target_holdings
from factorfold.session import materialize
from factorfold.sources.clean import valid_prints
from factorfold.sources.tables import read_table

BOOK = ["portfolio_id", "book"]


def trading_days(spark: SparkSession, root: str, index_code: str = "MKT") -> DataFrame:
    """Every day the index has a row for, numbered from 1.

    Output: ``index_code, day, t, period, prev_day, month_end``.
    """
    days = (read_table(spark, root, "index_levels").where(F.col("index_code") == index_code)
            .select("index_code", "day", date_month_period("day").alias("period")).distinct())
    in_order = Window.partitionBy("index_code").orderBy("day")
    return materialize(days.select(
        "index_code", "day", F.row_number().over(in_order).alias("t"), "period",
        F.lag("day").over(in_order).alias("prev_day"),
        (F.lead("period", 1, -1).over(in_order) != F.col("period")).alias("month_end")))


def trading_day_closes(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """``asset_id, t, period, close, prev_close`` for trading days that bring an asset a new price.

    Prints between two trading days count on the later one, prints before the first on the first.
    """
    since = F.coalesce(F.date_add("prev_day", 1), F.lit("1900-01-01").cast("date"))
    # one row per calendar day since 1900 at most, so it always fits a broadcast
    seen_on = F.broadcast(days.select(
        "t", "period", F.explode(F.sequence(since, F.col("day"))).alias("day")))
    closes = (last_prices(valid_prints(panels.trades(spark, root)), "day").join(seen_on, "day")
              .groupBy("asset_id", "t", "period")
              .agg(F.max(F.struct("day", "close"))["close"].alias("close")))
    before = F.lag("close").over(Window.partitionBy("asset_id").orderBy("t"))
    return closes.withColumn("prev_close", before)


def _months(first: Column, last: Column) -> Column:
    """One row per month from `first` to `last`, none if `last` is earlier."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def portfolio_backtest(spark: SparkSession, root: str, cost_rate: float = 0.002) -> DataFrame:
    """``portfolio_id, day, value, turnover``: each target book's value on every trading day.

    A month's book is bought at the prices of the month's last trading day and held, its
    weights drifting, until the portfolio's next book.  Each purchase costs `cost_rate` times
    the one-way turnover from the drifted weights; the first is made from cash worth 1.
    Holdings without any price yet weigh 0.  A portfolio that has lost everything stays at 0.
    """
    days = trading_days(spark, root)
    final = F.lit(days.agg(F.max("period")).first()[0]).cast("long")
    closes = materialize(trading_day_closes(spark, root, days))

    by_month = closes.groupBy("asset_id", "period").agg(F.max_by("close", "t").alias("close"))
    next_priced = F.lead("period").over(Window.partitionBy("asset_id").orderBy("period"))
    month_closes = by_month.withColumn("until", F.coalesce(next_priced - 1, final)).select(
        "asset_id", "close", _months(F.col("period"), F.col("until")).alias("period"))

    month_ends = days.where("month_end").select("period", F.col("day").alias("bought"))
    targets = materialize(target_holdings(spark, root).join(
        F.broadcast(month_ends), "period"))  # one row per month
    in_order = Window.partitionBy("portfolio_id").orderBy("book")
    books = materialize(
        targets.select("portfolio_id", F.col("period").alias("book"), "bought").distinct()
        .withColumn("next_book", F.lead("book").over(in_order)))
    held_until = F.coalesce("next_book", final)
    holdings = materialize(
        targets.join(month_closes, ["asset_id", "period"])
        .select("portfolio_id", F.col("period").alias("book"), "asset_id", "weight",
                (F.col("weight") / F.col("close")).alias("units"))
        .join(books.drop("bought"), BOOK))

    held = holdings.select(*BOOK, "asset_id", "units",
                           _months(F.col("book") + 1, held_until).alias("period"))
    gains = (held.join(closes, ["asset_id", "period"]).groupBy(*BOOK, "t")
             .agg(F.sum(F.col("units") * (F.col("close") - F.col("prev_close"))).alias("gain")))
    calendar = F.broadcast(days.select("t", "day", "period", "month_end"))
    so_far = Window.partitionBy(*BOOK).orderBy("t")
    growth = materialize(
        books.select(*BOOK, "next_book", _months(F.col("book") + 1, held_until).alias("period"))
        .join(calendar, "period").join(gains, [*BOOK, "t"], "left")
        .select(*BOOK, "day", (F.col("month_end") & F.col("period").eqNullSafe(F.col("next_book")))
                .alias("sold"), "next_book",
                (1 + F.sum(F.coalesce("gain", F.lit(0.0))).over(so_far)).alias("growth")))

    # what each purchase starts from: the growth of the book before and its drifted weights
    sold = growth.where("sold").select("portfolio_id", "book", "next_book", "growth")
    drifted = (holdings.join(sold.drop("next_book"), BOOK)
               .withColumn("period", F.col("next_book")).join(month_closes, ["asset_id", "period"])
               .select("portfolio_id", F.col("period").alias("book"), "asset_id",
                       (-F.try_divide(F.col("units") * F.col("close"), F.col("growth")))
                       .alias("weight")))
    traded = (holdings.select(*BOOK, "asset_id", "weight").unionByName(drifted)
              .groupBy(*BOOK, "asset_id").agg(F.sum("weight").alias("change"))
              .groupBy(*BOOK).agg((F.sum(F.abs("change")) / 2).alias("turnover")))
    before = sold.select("portfolio_id", F.col("next_book").alias("book"), "growth")
    left_over = 1 - cost_rate * F.col("turnover")
    start = F.exp(F.sum(F.log(F.abs(F.col("growth") * left_over))).over(in_order))
    bought = materialize(
        books.join(traded, BOOK, "left").join(before, BOOK, "left").na.fill(0.0, ["turnover"])
        .na.fill(1.0, ["growth"])
        .select(*BOOK, F.col("bought").alias("day"), "turnover", start.alias("start"),
                F.least("growth", left_over).alias("health")))

    values = (growth.where("not sold").join(bought.select(*BOOK, "start"), BOOK)
              .select("portfolio_id", "day", (F.col("start") * F.col("growth")).alias("value"),
                      F.lit(0.0).alias("turnover"), F.col("growth").alias("health"))
              .unionByName(bought.select("portfolio_id", "day", F.col("start").alias("value"),
                                         "turnover", "health")))
    alive = F.min("health").over(Window.partitionBy("portfolio_id").orderBy("day")) > 0
    return values.select("portfolio_id", "day", *[
        F.when(alive, F.col(c)).otherwise(0.0).alias(c) for c in ("value", "turnover")])


def past_moves(spark: SparkSession, root: str, window: int) -> tuple[DataFrame, DataFrame]:
    """Target holdings, and their returns on the `window` trading days up to the end of the book's month.

    Both have ``portfolio_id, book, asset_id, weight``; the second adds ``period, t, ret`` for every such day
    that brought the asset a new price.  Books with fewer days behind them are left out; one dated in
    a month without a trading day looks back from the last day before it.

    An asset's returns travel to the books as one row per month, and become one row per day only where all
    of a book's returns of that month have met: what is grouped by ``portfolio_id, book, period`` and more is
    not moved again.
    """
    days = trading_days(spark, root)
    targets = materialize(target_holdings(spark, root))
    newest = F.lit(targets.agg(F.max("period")).first()[0]).cast("long")
    in_order = Window.partitionBy("index_code").orderBy("t")
    ends = days.select("index_code", "period", "t", "month_end",
                       F.lag("period", window - 1).over(in_order).alias("first")).where("month_end")
    until = F.greatest("period", F.coalesce(F.lead("period").over(in_order) - 1, newest))
    spans = ends.withColumn("until", until).where(F.col("t") > window).select(
        _months(F.col("period"), F.col("until")).alias("period"), F.col("t").alias("last_t"), "first")
    holdings = materialize(targets.join(F.broadcast(spans), "period")
                           .withColumnRenamed("period", "book"))  # one span per month
    ret = simple_return(F.col("close"), F.col("prev_close")).alias("ret")
    returns = (trading_day_closes(spark, root, days).where("prev_close is not null")
               .groupBy("asset_id", "period").agg(F.collect_list(F.struct("t", ret)).alias("days"))
               .select("asset_id", "period", F.col("days.t").alias("ts"), F.col("days.ret").alias("rets")))
    held = [*BOOK, "asset_id", "weight"]
    moves = (holdings.withColumn("period", _months(F.col("first"), F.col("book")))
             .join(returns, ["asset_id", "period"])
             .select(*held, "period", "last_t", "ts", "rets").repartition(*BOOK, "period")
             .select(*held, "period", "last_t", F.inline(F.arrays_zip("ts", "rets")).alias("t", "ret"))
             .where((F.col("t") > F.col("last_t") - window) & (F.col("t") <= F.col("last_t")))
             .drop("last_t"))
    return holdings.select(*held), moves


def portfolio_value_at_risk(spark: SparkSession, root: str, window: int = 260,
                            worst: int = 13) -> DataFrame:
    """``portfolio_id, period, var_95, es_95``: one-day losses of each book in past markets.

    The book's weights are applied to each of the `window` trading days up to the end of its
    month.  The value at risk is the loss on the `worst`-th worst day, the expected shortfall
    the mean loss of the days up to it.  Books with fewer days behind them have no row.
    """
    holdings, moves = past_moves(spark, root, window)
    replayed = (moves.groupBy(*BOOK, "period", "t").agg(F.sum(F.col("weight") * F.col("ret")).alias("ret"))
                .groupBy(*BOOK).agg(F.collect_list("ret").alias("moved")))  # `window` at most
    moved = F.coalesce("moved", F.array().cast("array<double>"))
    still = F.array_repeat(F.lit(0.0), F.lit(window) - F.size(moved))
    lowest = F.slice(F.sort_array(F.concat(moved, still)), 1, worst)
    total = F.aggregate("lowest", F.lit(0.0), lambda a, b: a + b)
    return (holdings.select(*BOOK).distinct().join(replayed, BOOK, "left")
            .withColumn("lowest", lowest)
            .select("portfolio_id", F.col("book").alias("period"),
                    (-F.element_at("lowest", worst)).alias("var_95"),
                    (-total / worst).alias("es_95")))


def portfolio_risk_contributions(spark: SparkSession, root: str, window: int = 260) -> DataFrame:
    """``portfolio_id, period, asset_id, weight, volatility, contribution, share`` of every holding.

    A holding contributes its weight times the covariance of its daily return with the book's,
    over the book's volatility; a negative contribution lowers the risk.  The contributions of a book add
    up to its volatility, the shares to 1.  Both are null if the book's return does not vary.
    """
    holdings, moves = past_moves(spark, root, window)
    weighted = F.col("weight") * F.col("ret")
    that_day = Window.partitionBy(*BOOK, "period", "t")  # one book's holdings
    holding = [*BOOK, "asset_id"]
    sums = (moves.withColumn("book_ret", F.sum(weighted).over(that_day)).groupBy(*holding)
            .agg(F.sum("ret").alias("r"), F.sum(F.col("ret") * F.col("ret")).alias("rr"),
                 F.sum(F.col("ret") * F.col("book_ret")).alias("rb")))
    # days without a new price add nothing to these sums
    book = Window.partitionBy(*BOOK)
    total = F.sum(F.col("weight") * F.col("r")).over(book)
    spread = lambda products, a, b: (products - a * b / window) / (window - 1)
    known = (holdings.join(sums, holding, "left").na.fill(0.0, ["r", "rr", "rb"])
             .withColumn("with_book", spread(F.col("rb"), F.col("r"), total)))
    variance = F.sum(F.col("weight") * F.col("with_book")).over(book)
    # anything smaller is left over from rounding
    risk = F.when(variance > 1e-20, F.sqrt(variance))
    return (known.withColumn("risk", risk)
            .withColumn("contribution", F.col("weight") * F.col("with_book") / F.col("risk"))
            .select("portfolio_id", F.col("book").alias("period"), "asset_id", "weight",
                    F.sqrt(F.greatest(spread(F.col("rr"), F.col("r"), F.col("r")), F.lit(0.0)))
                    .alias("volatility"),
                    "contribution", (F.col("contribution") / F.col("risk")).alias("share")))
