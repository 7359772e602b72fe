"""Exact ranks within groups without putting a whole group in one task.

A window ``row_number() over (partition by period order by value)`` sorts
each month's cross-section inside a single task: with only a few hundred
months, a large universe leaves most of the cluster idle and one task
per month spilling.  :func:`group_rank` computes the same rank with a
global range-partitioned sort instead:

1. ``repartitionByRange`` on ``(group, order...)`` spreads every group
   over as many partitions as its size calls for, and
   ``sortWithinPartitions`` orders each one;
2. each row's position inside its partition comes from
   ``monotonically_increasing_id`` (partition index in the high bits);
3. a small table with one row per (partition, group) gives how many rows
   of the group lie in earlier partitions, and the group size;
4. joining that table back turns local positions into ranks.

The sorted, numbered rows are read twice (for the offsets and for the
join), so they are materialized once in the checkpoint folder; the input
lineage is never evaluated twice.  The small table has at most
``partitions + groups`` rows.  The sort keys ``group + order`` must be
unique per row (end the order with an id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorfold.session import materialize

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
               rank: str = "rank", size: str = "group_size",
               num_partitions: int | None = None, part_name: str | None = None) -> DataFrame:
    """Adds `rank` (1-based position within `group` by `order`) and `size`.

    `order` lists sort expressions (use ``F.col(c).desc()`` for descending);
    together with `group` they must identify a row.  `num_partitions`
    sets the range partition count; by default the session's shuffle
    partition count is used and adaptive execution may coalesce it.
    `part_name` adds a further column with the number of the row's partition: keyed on
    it and `group`, later joins spread a large group as the sort did.
    """
    group = list(group)
    order = [_as_col(c) for c in order]
    keys = [F.col(g) for g in group] + order
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *keys)
    else:
        ranged = df.repartitionByRange(*keys)
    ordered = (ranged.sortWithinPartitions(*keys)
               .withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    pos = F.col("_row_id").bitwiseAND(F.lit(_POSITION_MASK))
    ordered = materialize(ordered.select("*", part.alias("_part"), pos.alias("_pos")))

    pieces = (ordered.groupBy("_part", *group)
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    by_part = Window.partitionBy(*group).orderBy("_part")
    offsets = pieces.select(
        "_part", *group, "_first",
        F.coalesce(F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*group)).alias(size))

    # null-safe on the group columns, so rows whose group is null keep their rank
    rows, offs = ordered.alias("rows"), offsets.alias("offs")
    match = F.col("rows._part") == F.col("offs._part")
    for g in group:
        match = match & F.col(f"rows.{g}").eqNullSafe(F.col(f"offs.{g}"))
    ranked = rows.join(offs, match)
    return ranked.select(
        *[F.col(f"rows.{c}") for c in df.columns],
        (F.col("offs._before") + F.col("rows._pos") - F.col("offs._first") + 1)
        .cast("long").alias(rank),
        F.col(f"offs.{size}").cast("long").alias(size),
        *([F.col("rows._part").alias(part_name)] if part_name else []))


def rank_correlation(df: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """`group` and ``ic``: the correlation of the ranks of `x` and `y` within each group.

    Equal values share their mean rank.  ``ic`` is null for fewer than two rows, or if all values of
    either column are equal.  The rows move once, to where their group is sorted by each column in turn; this
    suits many groups, such as the cross-sections of many months.
    """
    def mean_rank(column: str) -> Column:
        ahead = F.rank().over(Window.partitionBy(*group).orderBy(column))
        return ahead + (F.count(F.lit(1)).over(Window.partitionBy(*group, column)) - 1) / 2

    ranked = (df.select(*group, x, y).repartition(*group).withColumn("_x", mean_rank(x))
              .withColumn("_y", mean_rank(y)))
    spread = F.stddev_pop("_x") * F.stddev_pop("_y")
    return ranked.groupBy(*group).agg(F.when(spread > 0, F.covar_pop("_x", "_y") / spread).alias("ic"))


def ntile_bucket(rank: Column | str, size: Column | str, n: int) -> Column:
    """Bucket 1..min(n, size) of a 1-based `rank` among `size` rows.

    Buckets differ in size by at most one and earlier buckets take the
    extra rows, which is what ``ntile(n)`` assigns, so
    ``group_rank`` + ``ntile_bucket`` equals a per-group ``ntile`` window.
    """
    r0 = _as_col(rank) - 1
    size = _as_col(size)
    k = F.least(F.lit(n).cast("long"), size)
    base = F.floor(size / k).cast("long")
    extra = size - base * k
    big = extra * (base + 1)
    bucket = F.when(r0 < big, F.floor(r0 / (base + 1)) + 1).otherwise(
        extra + F.floor((r0 - big) / base) + 1)
    return bucket.cast("int")


def ntile_bucket_size(bucket: Column | str, size: Column | str, n: int) -> Column:
    """Number of rows :func:`ntile_bucket` places in `bucket` out of `size`."""
    bucket = _as_col(bucket)
    size = _as_col(size)
    k = F.least(F.lit(n).cast("long"), size)
    base = F.floor(size / k).cast("long")
    extra = size - base * k
    return F.when(bucket <= extra, base + 1).otherwise(base).cast("long")
