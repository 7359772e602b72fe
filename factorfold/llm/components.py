"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorfold.session import materialize


def _mark(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a step changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of `links` (long columns a, b).

    Returns node, component; nodes linked only to themselves are left out.
    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows (Kiveris et
    al., 2014).  Neighbours meet in aggregates and joins, never in one list, so a
    node with any number of links is no single task's burden.
    """
    now = materialize(links.filter("a != b")
                      .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct())
    mark = _mark(now)
    while mark[0]:
        both = now.union(now.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("low")))
        wide = materialize(both.join(least, "a").filter("b > a")
                           .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
                           .distinct())
        least = materialize(wide.groupBy("a").agg(F.min("b").alias("low")))
        now = materialize(wide.join(least, "a").select(F.col("b").alias("a"), F.col("low"))
                          .filter("a != low").union(least).toDF("a", "b").distinct())
        before, mark = mark, _mark(now)
        if mark == before:
            break
    roots = now.select("b").distinct()
    return now.union(roots.select("b", "b")).toDF("node", "component")
