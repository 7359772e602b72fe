"""Exact duplicates by deterministic block naming.

Each text, without its white space, is cut into blocks of a fixed number of
characters.  Distinct blocks are sorted and numbered, so a block's name is an
integer that stands for exactly its characters.  Adjacent names are then paired,
distinct pairs are sorted and numbered again, and so on until one name is left
for each document: two documents have the same name if, and only if, their texts
are the same.  No identity rests on a hash being free of collisions.

A 64-bit digest only carries names back to their blocks, so that texts cross
the network once, already combined within each task.  If two different blocks
ever share a digest, the blocks themselves are the join key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorfold.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_CHARS = 16_384


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Integer names of distinct rows: their partition and their place in its sorted order."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _blocks(docs: DataFrame, block_chars: int, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    bare = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.length(text).alias("chars"),
                       F.translate(text, WHITE_SPACE, "").alias("bare"))
    cut = F.when(F.length("bare") <= block_chars, F.array("bare")).otherwise(
        F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    parts = bare.select("row", "doc_id", "chars", F.sha2("bare", 256).alias("sha256"),
                        cut.alias("parts"))
    rows = parts.select("row", "doc_id", "chars", "sha256", F.size("parts").alias("blocks"),
                        F.posexplode("parts").alias("place", "block"))
    return rows.withColumn("digest", digest(F.col("block")))


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS,
               digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with the name of its text.

    Returns row (a number of the input row), doc_id, chars (code points of the
    original text), sha256 (of the text without white space), blocks and name.
    Texts are equal without white space exactly when (blocks, name) are equal.
    A null text counts as empty; rows that repeat are named each for itself.
    """
    rows = _blocks(docs.select("doc_id", "text"), block_chars, digest)
    names = _numbered(rows.select("digest", "block").distinct(), ["digest", "block"])
    short = materialize(names.select("digest", "name"))
    if short.groupBy("digest").count().filter("count > 1").isEmpty():
        items, names, by = materialize(rows.drop("block")), short, ["digest"]
    else:
        items, names, by = materialize(rows), materialize(names), ["digest", "block"]
    named = materialize(items.join(names, by).drop(*by))

    level = named.filter("blocks > 1").select("row", "place", "name")
    for _ in range(math.ceil(math.log2(named.agg(F.max("blocks")).first()[0] or 1))):
        left = F.when(F.col("place") % 2 == 0, F.col("name"))
        right = F.when(F.col("place") % 2 == 1, F.col("name"))
        pairs = materialize(
            level.groupBy("row", F.floor(F.col("place") / 2).alias("place"))
            .agg(F.max(left).alias("left"), F.coalesce(F.max(right), F.lit(-1)).alias("right")))
        names = materialize(_numbered(pairs.select("left", "right").distinct(),
                                      ["left", "right"]))
        level = pairs.join(names, ["left", "right"]).select("row", "place", "name")
    whole = named.filter("place = 0")
    return (whole.filter("blocks = 1").drop("place")
            .unionByName(whole.filter("blocks > 1").drop("place", "name")
                         .join(level.select("row", "name"), "row")))


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS,
                     digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which document of each group of equal texts stays, for every row of `docs`.

    Texts are equal when they are identical without spaces, tabs and line ends.
    The one with the most characters in its original text stays, then the one
    with the smallest doc_id; of rows that repeat a doc_id as well, one stays.
    Null texts count as empty and are equal to one another.  Returns doc_id, keep_id,
    group_size, kept, text_sha256; an empty table gives an empty result.
    """
    named = materialize(name_texts(docs, block_chars, digest))
    # bitwise NOT turns the order round without overflowing, so the smallest id is the greatest
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("id"),
                          F.bitwise_not("row").alias("row")))
    groups = materialize(
        named.groupBy("blocks", "name").agg(best.alias("best"), F.count("*").alias("size"))
        .filter("size > 1")
        .select("blocks", "name", "size", F.bitwise_not("best.id").alias("best_id"),
                F.bitwise_not("best.row").alias("best_row")))
    alone = F.col("size").isNull()
    return named.join(groups, ["blocks", "name"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("best_row"))).alias("kept"),
        F.col("sha256").alias("text_sha256"))
