"""Point-in-time (as-of) joins without look-ahead.

Spark has no as-of join operator, and an inequality join compares every
row with every fact of its key.  :func:`point_in_time_join` instead
stacks rows and facts of the same key in one time-ordered window and
carries the latest fact forward with ``last(..., ignorenulls)``.  Each
window partition holds one key's history, which grows with the calendar,
not with the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def point_in_time_join(left: DataFrame, facts: DataFrame, by: str, left_time: str,
                       fact_time: str, fact_columns: Sequence[str],
                       tie_break: Sequence[str] = (), tolerance: str | None = None,
                       strict: bool = True) -> DataFrame:
    """Attach to each row of `left` the latest fact of the same `by` known at its time.

    A fact qualifies if its `fact_time` is before the row's `left_time`
    (at or before it when `strict` is false) and, with `tolerance` (a
    Spark interval string such as ``"365 days"``), no further back than
    that.  Among facts with the same `fact_time` the greatest
    `tie_break` values win.  Null values of the chosen fact stay null:
    the fact is carried whole, never filled from older ones.  Rows with
    no qualifying fact get nulls.

    Output: `left`'s columns plus `fact_columns` and `fact_time`.
    """
    fact_columns = list(fact_columns)
    carried = [fact_time, *fact_columns]
    left_cols = left.columns
    # Rows sort after facts of the same instant when those facts count
    # (strict: a fact must be earlier, so rows sort first at a tie).
    row_rank, fact_rank = (0, 1) if strict else (1, 0)
    fact_struct = F.struct(*[F.col(c) for c in carried])
    left_part = left.select(
        F.col(by).alias("_by"), F.col(left_time).alias("_t"), F.lit(row_rank).alias("_kind"),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(f"_tb{i}")
          for i, c in enumerate(tie_break)],
        F.struct(*[F.col(c) for c in left_cols]).alias("_row"),
        F.lit(None).cast(facts.select(fact_struct.alias("s")).schema["s"].dataType)
        .alias("_fact"))
    fact_part = facts.select(
        F.col(by).alias("_by"), F.col(fact_time).alias("_t"), F.lit(fact_rank).alias("_kind"),
        *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tie_break)],
        F.lit(None).cast(left.select(F.struct(*left_cols).alias("s")).schema["s"].dataType)
        .alias("_row"),
        fact_struct.alias("_fact"))
    order: list[Column] = [F.col("_t"), F.col("_kind")]
    order += [F.col(f"_tb{i}").asc_nulls_first() for i in range(len(tie_break))]
    upto = (Window.partitionBy("_by").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stacked = left_part.unionByName(fact_part).select(
        "_t", "_kind", "_row", F.last("_fact", ignorenulls=True).over(upto).alias("_fact"))
    rows = stacked.where(F.col("_kind") == row_rank)
    fact = F.col("_fact")
    if tolerance is not None:
        fresh = F.col(f"_fact.{fact_time}") >= F.col("_t") - F.expr(f"INTERVAL {tolerance}")
        fact = F.when(fresh, fact)
    rows = rows.select("_row", fact.alias("_fact"))
    return rows.select(*[F.col(f"_row.{c}").alias(c) for c in left_cols],
                       *[F.col(f"_fact.{c}").alias(c) for c in fact_columns],
                       F.col(f"_fact.{fact_time}").alias(fact_time))
