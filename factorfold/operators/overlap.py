"""Pairs of sets that share most of their members, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorfold.session import materialize


def overlapping_sets(members: DataFrame, within: Sequence[str], owner: str, member: str,
                     overlap: float) -> DataFrame:
    """Pairs of owners within a group whose sets overlap by `overlap` (0 to 1) or more.

    The overlap is the number of shared members by the number of all members of either set.
    Members are put in one order for a group, the rarest first.  Two sets that overlap enough then have a
    member in common among the first ones of each (Chaudhuri et al., 2006), and only such pairs are counted.
    `members` has a row per owner and member.

    Output: `within`, ``a, b`` (owners, a < b), ``n_shared`` and ``overlap``.
    """
    within = list(within)
    sets = materialize(members.select(
        *within, F.col(owner).alias("a"), F.col(member).alias("member")).distinct())
    holders = sets.groupBy(*within, "member").agg(F.count(F.lit(1)).alias("holders"))
    by_set = Window.partitionBy(*within, "a")
    ranked = materialize(sets.join(holders, [*within, "member"]).select(
        *within, "a", "member", F.count(F.lit(1)).over(by_set).alias("n"),
        F.row_number().over(by_set.orderBy("holders", "member")).alias("place")))
    # rounding errors may lengthen a prefix, never shorten it
    first = ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * overlap - 1e-9) + 1)
    other = first.select(*within, "member", F.col("a").alias("b"), F.col("n").alias("n_b"))
    pairs = (first.join(other, [*within, "member"])
             .where((F.col("a") < F.col("b")) & (F.least("n", "n_b") >= F.greatest("n", "n_b") * overlap - 1e-9))
             .select(*within, "a", "b", "n", "n_b").distinct())
    sets = ranked.select(*within, "a", "member")
    shared = (pairs.join(sets, [*within, "a"])
              .join(sets.withColumnRenamed("a", "b"), [*within, "b", "member"])
              .groupBy(*within, "a", "b", "n", "n_b").agg(F.count(F.lit(1)).alias("n_shared")))
    share = F.col("n_shared") / (F.col("n") + F.col("n_b") - F.col("n_shared"))
    return shared.select(*within, "a", "b", "n_shared", share.alias("overlap")).where(F.col("overlap") >= overlap)
