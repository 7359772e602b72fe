"""What target books have gained, from the prices known at every day's end.

The feed is read as a stream.  Every batch leaves each asset's last print per day of receipt in an
append-only table.  The last of several last prints is the last of all, so it does not matter how
prints fall into batches, in what order files arrive, or whether a batch is written again
after a stop: nothing is lost or counted twice, and the stream keeps no state of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorfold.functions.time import date_month_period, utc_date
from factorfold.operators.pit import point_in_time_join
from factorfold.session import checkpoint_root, materialize
from factorfold.sources.clean import latest_books
from factorfold.sources.tables import read_table, table_path
from factorfold.streaming.bars import read_trade_stream

PRICE_SCHEMA = "asset_id long, day date, last struct<ts: timestamp, seq: long, price: double>"
BOOK = ["portfolio_id", "as_of"]


def last_received(trades: DataFrame) -> DataFrame:
    """``asset_id, day, last``: the last valid print (by ts, seq, price) received on each UTC day."""
    return (trades.where((F.col("price") > 0) & (F.col("qty") > 0))
            .groupBy("asset_id", utc_date("recv_ts").alias("day"))
            .agg(F.max(F.struct("ts", "seq", "price")).alias("last")))


def collect_prices(spark: SparkSession, source: str, folder: str,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream all trades at `source` that are new since the last call into a price table below `folder`.

    Returns ``asset_id, day, last`` over all calls.
    """
    prices = f"{folder}/prices"

    def add(batch: DataFrame, _: int) -> None:
        last_received(batch).write.mode("append").parquet(prices)

    spark.createDataFrame([], PRICE_SCHEMA).write.mode("append").parquet(prices)
    (read_trade_stream(spark, source, max_bytes_per_trigger=max_bytes_per_trigger).writeStream
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
     .foreachBatch(add).start().awaitTermination())
    return (spark.read.schema(PRICE_SCHEMA).parquet(prices)
            .groupBy("asset_id", "day").agg(F.max("last").alias("last")))


def book_gains(books: DataFrame, received: DataFrame) -> DataFrame:
    """Gain of each book since its date, for every day until the portfolio's next book.

    `books` has portfolio_id, as_of, asset_id and weight; `received` is the result of
    :func:`collect_prices`.  Only days that bring an asset a new price are joined to its holdings, and
    they meet on (asset, month), so an asset that all books hold is spread out.
    Returns ``portfolio_id, day, as_of, gain, n_priced``; the last book's days end with the feed.
    """
    by_day = Window.partitionBy("asset_id").orderBy("day")
    known = received.select("asset_id", "day", F.max("last").over(by_day)["price"].alias("price"))
    prices = materialize(known.withColumn("before", F.lag("price").over(by_day)))
    ended = F.lit(prices.agg(F.max("day")).first()[0]).cast("date")

    books = materialize(books)
    held = books.select("asset_id", "as_of").distinct()
    bought = point_in_time_join(held, prices.select("asset_id", F.col("day").alias("known_on"), "price"),
                                "asset_id", "as_of", "known_on", ["price"], strict=False)
    in_order = Window.partitionBy("portfolio_id").orderBy("as_of")
    spans = materialize(books.select(*BOOK).distinct().withColumn(
        "until", F.coalesce(F.lead("as_of").over(in_order), ended)))
    priced = materialize(
        books.join(bought.where("price is not null"), ["asset_id", "as_of"]).join(spans, BOOK)
        .select(*BOOK, "until", "asset_id", (F.col("weight") / F.col("price")).alias("units")))

    first, last = date_month_period("as_of"), date_month_period("until")
    moves = (priced.where("until > as_of").withColumn("period", F.explode(F.sequence(first, last)))
             .join(prices.where("before is not null").withColumn("period", date_month_period("day")),
                   ["asset_id", "period"])
             .where("day > as_of and day <= until").groupBy(*BOOK, "day")
             .agg(F.sum(F.col("units") * (F.col("price") - F.col("before"))).alias("move")))
    counts = priced.groupBy(*BOOK).agg(F.count(F.lit(1)).alias("n_priced"))
    days = spans.where("until > as_of").select(
        *BOOK, F.explode(F.sequence(F.date_add("as_of", 1), F.col("until"))).alias("day"))
    so_far = Window.partitionBy(*BOOK).orderBy("day")
    return (days.join(moves, [*BOOK, "day"], "left").join(counts, BOOK, "left")
            .select("portfolio_id", "day", "as_of",
                    F.coalesce(F.sum("move").over(so_far), F.lit(0.0)).alias("gain"),
                    F.coalesce("n_priced", F.lit(0).cast("long")).alias("n_priced")))


def live_book_values(spark: SparkSession, root: str, run_id: str | None = None,
                     batch_bytes: int = 16 << 30) -> DataFrame:
    """Gain of each target book since its rebalance, at every day's end, from the prints received by then.

    Under the same `run_id` a run reads only trades that are new since the last one.
    """
    folder = f"{checkpoint_root(spark)}/live_book_values/{run_id or uuid.uuid4().hex}"
    received = collect_prices(spark, table_path(root, "trades"), folder, batch_bytes)
    return book_gains(latest_books(read_table(spark, root, "target_weights")), received)
