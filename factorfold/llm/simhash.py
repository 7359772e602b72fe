"""Near duplicates by SimHash, linked by exact comparison of all fingerprints within reach.

Fingerprints are compared in tiles with exclusive-or and bit counts.  A tile pair
is skipped when its population counts differ by more than the radius, since each
differing bit changes the count by one at most.  To keep the number of tiles in
proportion to the input, only fingerprints that agree in one of `radius + 1`
segments of their bits meet: `radius` differing bits cannot touch every segment,
so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorfold.llm.components import connected_components
from factorfold.session import materialize

HASH_SEED = 42
TILE = 1024
UNIT = 8192


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number; 0 without words.

    Only A-Z are lower-cased and only ASCII white space separates words.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:max(1, len(parts) - words + 1)]
    ends = ends[min(words, len(parts)) - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = b"".join([digest(line[i:j], HASH_SEED) for i, j in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row of `docs`."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the classes of each pair (i, j); `label` holds each item's smallest fellow."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def link_tiles(prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the place of the first one it is linked to, if over others.

    `prints` are unsigned and in order of their population count.
    """
    label, counts = np.arange(len(prints)), np.bitwise_count(prints).astype(np.int64)
    for i in range(0, len(prints), tile):
        left = prints[i:i + tile]
        for j in range(i, len(prints), tile):
            if counts[j] - counts[i:i + tile][-1] > radius:
                break
            close = np.bitwise_count(left[:, None] ^ prints[None, j:j + tile]) <= radius
            a, b = np.nonzero(close)
            if i != j or len(a) > len(left):  # on the diagonal each row meets itself
                join_labels(label, a + i, b + j)
    return label


def _link_units(radius: int):
    """Links within each unit; units arrive whole and in order, but batches may cut them."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(unit: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            cuts = np.flatnonzero(np.diff(unit)) + 1
            out = [prints[:0]] * 2
            for one in np.split(prints, cuts) if len(prints) else []:
                if len(one) > 1:
                    label = link_tiles(one.view(np.uint64), radius)
                    other = np.flatnonzero(label != np.arange(len(one)))
                    if len(other):
                        out += [one[other], one[label[other]]]
            return pd.DataFrame({"a": np.concatenate(out[::2]), "b": np.concatenate(out[1::2])})

        unit, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            unit = np.concatenate([unit, batch["unit"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
            last = np.searchsorted(unit, unit[-1]) if len(unit) else 0
            yield found(unit[:last], prints[:last])
            unit, prints = unit[last:], prints[last:]
        yield found(unit, prints)

    return links


def link_fingerprints(prints: DataFrame, radius: int, unit_rows: int = UNIT) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints `print` within `radius` bits.

    Enough links are returned to connect whatever is close, at most one for
    each fingerprint and comparison unit, not every close pair.  The bits are cut into two segments
    more than can differ everywhere, so close fingerprints agree in two segments at least.  A
    cell, the fingerprints with one value of one pair of segments, that exceeds `unit_rows` is cut into
    slices that meet two at a time, so that its work spreads over many tasks.
    """
    bounds = [64 * k // (radius + 2) for k in range(radius + 3)]
    segments = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(bounds, bounds[1:])]
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    pairs = F.array(*[F.xxhash64(F.col("print").bitwiseAND(F.lit(signed(a | b)).cast("long")), F.lit(k))
                      for k, (a, b) in enumerate(combinations(segments, 2))])
    members = prints.select("print", F.explode(pairs).alias("cell"))
    cells = materialize(members.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
                        .select("cell", F.ceil(F.col("n") / unit_rows).alias("cuts")))
    cut = F.pmod(F.xxhash64("print"), F.col("cuts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))
    units = (members.join(cells, "cell").select("print", "cell", cut.alias("cut"),
                                                other.alias("other"))
             .select("print", F.xxhash64("cell", F.least("cut", "other"),
                                         F.greatest("cut", "other")).alias("unit")))
    return (units.repartition("unit").sortWithinPartitions("unit", F.bit_count("print"))
            .mapInPandas(_link_units(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link up, for every row of `docs`.

    A link is `radius` differing bits or fewer; groups are everything reachable
    over links.  Returns doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group.  Texts without words, null ones included,
    have fingerprint zero and are linked like any other; repeated rows stay.
    """
    rows = materialize(fingerprints(docs, words))
    prints = materialize(rows.groupBy(F.col("fingerprint").alias("print"))
                         .agg(F.min("doc_id").alias("first_id")))
    found = connected_components(link_fingerprints(prints.select("print"), radius))
    classes = materialize(prints.join(found, prints["print"] == found["node"], "left")
                          .select("print", "first_id",
                                  F.coalesce("component", "print").alias("component")))
    firsts = materialize(classes.groupBy("component").agg(F.min("first_id").alias("component_id")))
    groups = materialize(classes.join(firsts, "component").select("print", "component_id"))
    return rows.join(groups, rows["fingerprint"] == groups["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
