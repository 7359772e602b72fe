"""How prices move around the delivery of a vendor signal, from two streams that are joined.

Signals arrive in the order of ``sent_at``, prints in that of ``recv_ts``.  A delivery is final once both
streams have passed the hour after it.  Each batch joins the deliveries that became final with the prints
around them, writes one row for each, and keeps only what a row still to come can meet: about an
hour of each stream, more where one feed runs ahead of the other (see
:mod:`factorfold.streaming.settled`).  What is left when the feeds end is final too.

Signals and prints meet on (asset, hour), which spreads the busiest asset over many tasks.  Prints far
from any delivery are left out before copies are looked for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.functions.numeric import simple_return
from factorfold.session import checkpoint_root
from factorfold.sources.tables import read_table, table_path
from factorfold.streaming.bars import finish, on_time_prints, read_table_stream, start_with_counts
from factorfold.streaming.settled import PrintsDropped, Settling, last_held, lay_out

DELIVERY = ["asset_id", "as_of", "signal", "sent_at"]
REACTION_SCHEMA = ("asset_id long, as_of date, signal string, sent_at timestamp, value double, "
                   "move double, n_trades long")
LATENESS = "10 minutes"
HOUR = "INTERVAL 1 HOUR"


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def both_feeds(signals: DataFrame, trades: DataFrame) -> DataFrame:
    """Deliveries and counted prints in one table or stream; ``ts`` is null for deliveries."""
    sent = signals.select("asset_id", "as_of", F.lower(F.trim("signal")).alias("signal"), "sent_at", "value")
    prints = on_time_prints(trades, LATENESS).select("asset_id", "trade_id", "ts", "seq", "price")
    return sent.unionByName(prints, allowMissingColumns=True)


def reactions(rows: DataFrame) -> DataFrame:
    """One row per delivery in `rows` (see :func:`both_feeds`) with a print in the hour before and after it.

    A delivery repeated with another value keeps the greatest one.
    """
    hour = _hour(F.col("sent_at"))
    sent = (rows.where("ts is null").groupBy(*DELIVERY).agg(F.max("value").alias("value"))
            .withColumn("hour", F.explode(F.array(hour - 1, hour, hour + 1))))
    prints = (rows.where("ts is not null")
              .select("asset_id", _hour(F.col("ts")).alias("hour"), "trade_id", "ts", "seq", "price")
              .join(sent.select("asset_id", "hour").distinct(), ["asset_id", "hour"], "left_semi")
              .dropDuplicates(["trade_id", "ts"]))
    tick, after = F.struct("ts", "seq", "price"), F.col("ts") >= F.col("sent_at")
    return (sent.join(prints, ["asset_id", "hour"])
            .where((F.col("ts") >= F.col("sent_at") - F.expr(HOUR)) & (F.col("ts") < F.col("sent_at") + F.expr(HOUR)))
            .groupBy(*DELIVERY, "value")
            .agg(F.max(F.when(~after, tick)).alias("before"), F.max(F.when(after, tick)).alias("after"),
                 F.count_if(after).alias("n_trades"))
            .where("before is not null and after is not null")
            .select(*DELIVERY, "value",
                    simple_return(F.col("after.price"), F.col("before.price")).alias("move"), "n_trades"))


def stream_reactions(signals: DataFrame, trades: DataFrame, folder: str) -> DataFrame:
    """Stream all that `signals` and `trades` hold now; parts and checkpoint go below `folder`.

    Under the folder of an interrupted run the streams go on where it stopped.  Raises PrintsDropped if rows
    came behind a watermark, since the result would lack them; the folder is of no use then.
    """
    spark, parts, held = signals.sparkSession, f"{folder}/parts", f"{folder}/held"
    rows = both_feeds(signals, trades)
    seen = F.max("ts") - F.expr(f"INTERVAL {LATENESS} 1 millisecond") - F.expr(HOUR)
    sent, printed = F.col("sent_at"), F.col("ts")
    final = Settling(
        # nothing is final before both feeds have begun
        due=F.when(seen.isNotNull() & F.max("sent_at").isNotNull(), F.least(seen, F.max("sent_at"))),
        late=lambda due: (sent < due) | (printed < due + F.expr(HOUR)),
        held=lambda due: (sent >= due) | (printed >= due - F.expr(HOUR)),
        results=lambda rows, due: reactions(rows.where((sent < due) | (printed < due + F.expr(HOUR)))))
    lay_out(spark, parts, REACTION_SCHEMA)
    lay_out(spark, held, rows.schema)
    finish(start_with_counts(spark, rows.writeStream.foreachBatch(final.into(parts, held))
                             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)))
    written = spark.read.schema(REACTION_SCHEMA).parquet(parts).drop("batch")
    return written.unionByName(reactions(last_held(spark, held, rows.schema)))


def signal_reactions(spark: SparkSession, root: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """Price move from the hour before each signal's delivery to the hour after it.

    If the files of a feed do not lie in the order of delivery, all is computed in batch instead.
    """
    folder = f"{checkpoint_root(spark)}/signal_reactions/{uuid.uuid4().hex}"
    feeds = [read_table_stream(spark, name, table_path(root, name), max_bytes_per_trigger=batch_bytes)
             for name in ("signals", "trades")]
    try:
        return stream_reactions(*feeds, folder)
    except PrintsDropped:
        return reactions(both_feeds(read_table(spark, root, "signals"), read_table(spark, root, "trades")))
