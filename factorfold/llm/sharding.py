"""Shards of near-equal size by sampled splitters.

A sample of keys, drawn in proportion to record size, gives quantile boundaries
that cut the key space into many fine ranges.  Each range is then measured
exactly, one that is still too large is cut further by a second key, and
consecutive ranges fill the shards.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorfold.session import materialize

SAMPLE = 32_768
RANGES = 4096


def splitters(rows: DataFrame, key: str, size: str, sample: int = SAMPLE,
              ranges: int = RANGES) -> list[int]:
    """At most `ranges - 1` boundaries that cut `key` into ranges of similar total `size`.

    A row is drawn when -ln(u) / size, where u is uniform, is below a bar that lets about
    `sample` rows through, so large rows are drawn more often and no task or driver
    gathers more than the sample.  u comes from a hash of the row, so the same rows
    always give the same boundaries.
    """
    total = rows.agg(F.sum(F.col(size).cast("double"))).first()[0]
    if not total:
        return []
    u = (F.pmod(F.xxhash64(key, "id", F.lit("draw")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    drawn = (rows.filter((F.col(size) > 0) & F.col(key).isNotNull())
             .select(key, (-F.log(u) / F.col(size)).alias("_race"))
             .filter(F.col("_race") < sample / total).distinct().collect())
    keys = sorted(r[0] for r in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)} if keys else ())


def assign_shards(rows: DataFrame, shards: int = 16, sample: int = SAMPLE,
                  ranges: int = RANGES) -> DataFrame:
    """`rows` (id, key, size, and any others) with `shard` and `slot`, by near-equal total size.

    key is a long on which records are range-partitioned, so equal keys lie
    together; only a range over twice its share, such as one key with a large part of all
    rows, is subdivided by a hash of id.  slot numbers a shard's rows from 0
    without gaps.  Rows with a null key form a range of their own.
    """
    cuts = np.array(splitters(rows, "key", "size", sample, ranges), np.int64)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        place = np.searchsorted(cuts, keys.fillna(0).to_numpy(np.int64), side="right")
        return pd.Series(place.astype(np.int32))

    ranged = materialize(rows.withColumn(
        "_range", F.when(F.col("key").isNull(), -1).otherwise(range_of("key"))))
    total = F.sum("size").over(Window.partitionBy())
    measured = ranged.groupBy("_range").agg(F.sum("size").alias("size"))
    # one row per range, so both tables are bounded by `ranges`
    parts = measured.select("_range", F.greatest(F.lit(1), F.ceil(
        F.col("size") * (ranges / 2) / F.greatest(total, F.lit(1)))).alias("_parts"))
    fine = materialize(ranged.join(F.broadcast(parts), "_range").withColumn(
        "_part", F.pmod(F.xxhash64("id"), F.col("_parts"))).drop("_parts"))

    sizes = (fine.groupBy("_range", "_part").agg(F.sum("size"), F.count("*"))
             .orderBy("_range", "_part").collect())
    whole, placed, filled = sum(r[2] for r in sizes), [], [0] * shards
    for r, before in zip(sizes, accumulate((r[2] for r in sizes), initial=0)):
        shard = min(shards - 1, int((before + r[2] / 2) * shards // max(whole, 1)))
        placed.append((r[0], r[1], shard, filled[shard]))
        filled[shard] += r[3]
    where = rows.sparkSession.createDataFrame(
        placed, "_range int, _part long, shard int, _before long")
    nth = F.row_number().over(Window.partitionBy("_range", "_part").orderBy("key", "id"))
    return (fine.withColumn("_nth", nth).join(F.broadcast(where), ["_range", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_nth") - 1)
            .drop("_range", "_part", "_nth", "_before"))
