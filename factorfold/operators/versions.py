"""Which value of a figure was valid when, from publications that later ones restate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_versions(facts: DataFrame, by: Sequence[str], figures: Sequence[str], time: str,
                   source: str) -> DataFrame:
    """Validity intervals of each of `figures` per `by`: successive equal values are one version.

    Of publications at the same `time` only that with the greatest `source` id counts; rows
    that repeat one are copies.  Null is a value like any other here.  A version holds from
    ``valid_from`` up to but not including ``valid_to`` (null for the latest).

    Output: `by`, ``figure, valid_from, valid_to``, `source` of the version's first publication,
    ``value`` and ``change`` from the version before (null if either value is).
    """
    known = facts.groupBy(*by, time).agg(F.max(F.struct(source, *figures)).alias("_fact"))
    each = F.explode(F.array(*[
        F.struct(F.lit(f).alias("figure"), F.col(f"_fact.{f}").alias("value")) for f in figures]))
    stacked = known.select(*by, F.col(time).alias("valid_from"), F.col(f"_fact.{source}").alias(source),
                           each.alias("_figure")).select("*", "_figure.figure", "_figure.value")
    in_order = Window.partitionBy(*by, "figure").orderBy("valid_from")
    before = F.lag(F.struct("value")).over(in_order)
    starts = stacked.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("value").eqNullSafe(F.col("_before.value")))
    return starts.select(*by, "figure", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                         source, "value", (F.col("value") - F.col("_before.value")).alias("change"))


def valid_at(versions: DataFrame, instant: Column) -> DataFrame:
    """The versions that were valid at `instant`: what was known then, without look-ahead."""
    return versions.where((F.col("valid_from") <= instant)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))
