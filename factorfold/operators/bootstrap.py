"""Whether the best of many records is more than luck, by redrawing blocks of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorfold.session import materialize

BLOCK = 6


def block_draws(calendars: DataFrame, by: str, draws: int, block: int = BLOCK) -> DataFrame:
    """``by, draw, start, cut``: where the blocks of each redrawn calendar start.

    `calendars` has `by` and its number of ``months``.  Starts come from a hash, so every run draws
    the same.  The last block is cut if blocks do not fill the months evenly.
    """
    placed = (calendars.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
              .withColumn("block", F.explode(F.sequence(F.lit(1), F.ceil(F.col("months") / block).cast("int")))))
    return placed.select(by, "draw", F.pmod(F.xxhash64(by, "draw", "block"), "months").alias("start"),
                         (F.col("block") * block > F.col("months")).alias("cut"))


def best_record_test(rows: DataFrame, by: str, who: str, draws: int = 1000, block: int = BLOCK,
                     least: int = 24) -> DataFrame:
    """Per group, the record with the greatest t-statistic and how likely luck alone reaches it.

    `rows` has `by`, `who`, ``period`` and an active return ``e``; records of at least `least` months that
    vary take part.  All of a group's records are redrawn with the same months, in blocks that wrap around the
    group's calendar, which keeps what they have in common (White, 2000).  Sums over every
    possible block are made once, so a redraw adds up blocks instead of months.

    Output: `by`, ``n_funds, best, best_t, p_value``.
    """
    rows = materialize(rows.select(by, who, "period", "e"))
    stats = materialize(
        rows.groupBy(by, who).agg(F.count("e").alias("n"), F.avg("e").alias("mean"), F.stddev_samp("e").alias("s"))
        .where((F.col("n") >= least) & (F.col("s") > 1e-9))
        .withColumn("scale", F.sqrt("n") / F.col("s")).withColumn("t", F.col("mean") * F.col("scale")))
    best = stats.groupBy(by).agg(F.count(F.lit(1)).alias("n_funds"),
                                 F.max(F.struct("t", (-F.col(who)).alias("id"))).alias("best"))
    calendars = materialize(rows.groupBy(by).agg(
        F.min("period").alias("first"), (F.max("period") - F.min("period") + 1).alias("months")))

    # a month lies in the blocks that start up to `block` - 1 months before it
    spread = (rows.join(stats.select(by, who), [by, who]).join(calendars, by)
              .select(by, who, "e", "months", (F.col("period") - F.col("first")).alias("at"),
                      F.explode(F.sequence(F.lit(0), F.lit(block - 1))).alias("back")))
    in_cut = F.col("back") < F.col("months") % block
    blocks = spread.groupBy(by, who, F.pmod(F.col("at") - F.col("back"), "months").alias("start")).agg(
        F.struct(F.sum("e").alias("e"), F.count("e").alias("n")).alias("whole"),
        F.struct(F.sum(F.when(in_cut, F.col("e"))).alias("e"), F.count(F.when(in_cut, F.col("e"))).alias("n"))
        .alias("part"))
    # as many rows as draws, months and groups make, however many records there are
    drawn = F.broadcast(block_draws(calendars, by, draws, block))
    used = F.when(F.col("cut"), F.col("part")).otherwise(F.col("whole"))
    redrawn = (blocks.join(drawn, [by, "start"]).select(by, who, "draw", used.alias("used"))
               .groupBy(by, who, "draw").agg(F.sum("used.e").alias("e"), F.sum("used.n").alias("n_drawn"))
               .where("n_drawn > 0").join(stats.select(by, who, "mean", "scale"), [by, who])
               .groupBy(by, "draw")
               .agg(F.max((F.col("e") / F.col("n_drawn") - F.col("mean")) * F.col("scale")).alias("t")))
    reached = redrawn.join(best, by).groupBy(by).agg(F.count_if(F.col("t") >= F.col("best.t")).alias("reached"))
    return best.join(reached, by, "left").select(
        by, "n_funds", (-F.col("best.id")).alias("best"), F.col("best.t").alias("best_t"),
        (F.coalesce("reached", F.lit(0)) / draws).alias("p_value"))
