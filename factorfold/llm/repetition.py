"""Stretches of text that repeat with a period, such as a phrase written over and over.

Suffixes of a document that share many words are sorted, and their classes united in order of
decreasing common length (Kruskal's algorithm, with union-find over ordered sets of positions).
Where two positions become neighbours in a class and lie no further apart than what they have
in common, a run with that period passes through them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorfold.llm.common import slices

#: A run has at least so many words, and repeats its period at least so many times.
SHORTEST, TIMES = 24, 3
#: Bytes of text that are worked on at once; a longer text is worked on by itself.
SLICE = 2_000_000
SPACE = re.compile(rb"[ \t-\r]")
RUNS = "array<struct<start: long, length: long, period: long>>"


def _words(data: bytes) -> Iterator[bytes]:
    """Words between ASCII white space, of which only a part is in memory at once."""
    start = 0
    while (cut := SPACE.search(data, start + SLICE)) is not None:
        yield from data[start:cut.start()].split()
        start = cut.start()
    yield from (data[start:] if start else data).split()


def suffix_order(words: np.ndarray, least: int) -> np.ndarray:
    """Places of `words` whose next words also stand elsewhere, in order of their suffixes.

    So many next words count as the greatest power of two up to `least`.  Every round doubles
    the number of words that places are told apart by (Manber and Myers, 1993), and leaves out
    those that are alone.
    """
    active, known, repeated = np.arange(len(words)), 1, None
    rank, following = np.zeros(len(words), np.int64), words
    while len(active):
        order = np.lexsort((following, rank[active]))
        active, following = active[order], following[order]
        before, place = rank[active], np.arange(len(active))
        fresh = np.diff(before, prepend=-1) != 0
        split = fresh | (np.diff(following, prepend=-1) != 0)
        first = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[active] = before + np.maximum.accumulate(np.where(split, place, 0)) - first
        alone = split & np.append(split[1:], True)
        active = active[~alone]
        if 2 * known > least and repeated is None:
            repeated = active
        following = rank[active + known]
        known *= 2
    repeated = active if repeated is None else repeated
    return repeated[np.argsort(rank[repeated])]


def common_lengths(words: memoryview, order: np.ndarray, least: int) -> np.ndarray:
    """How many words each suffix of `order` shares with the one before it.

    Taken by place in the text, the next suffix shares at most one word less (Kasai et al., 2001),
    as long as that is `least` or more: what shares less may be missing from `order`.
    """
    shared = np.zeros(len(order), np.int64)
    by_place = np.argsort(order)
    length, last = 0, -2
    for at, i, j in zip(by_place.tolist(), order[by_place].tolist(), order[by_place - 1].tolist()):
        length = length - 1 if i == last + 1 and length > least else 0
        if at:
            while words[i + length] == words[j + length]:
                length += 1
            shared[at] = length
        else:
            length = 0
        last = i
    return shared


def find_runs(words: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in `words`, by start and period.

    A word that stands only once must come first and after every text in `words`.
    """
    least = shortest - shortest // times  # what the first two periods' starts have in common
    order = suffix_order(words, least)
    text = memoryview(words)
    shared = common_lengths(text, order, least)
    parent = dict(zip(order.tolist(), order.tolist()))
    places = {i: [i] for i in parent}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found: dict[tuple[int, int], int] = {}
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    for length, i, j in zip(shared[edges].tolist(), order[edges - 1].tolist(), order[edges].tolist()):
        i, j = root(i), root(j)
        if len(places[i]) < len(places[j]):
            i, j = j, i
        parent[j], many, few = i, places[i], places.pop(j)
        if len(few) == 1:
            many.insert(bisect_left(many, few[0]), few[0])
        else:
            many += few
            many.sort()  # two ordered stretches, merged in one pass
        before = None
        for n, place in enumerate(few):
            at = bisect_left(many, place)
            after = few[n + 1] if n + 1 < len(few) else None
            for near in many[at - 1:at] + many[at + 1:at + 2] if at else many[1:2]:
                if near != before and near != after:
                    start, period = min(near, place), abs(near - place)
                    if (period <= length and period + length >= max(shortest, times * period)
                            and text[start - 1] != text[start - 1 + period]):
                        key = start, period + length
                        found[key] = min(period, found.get(key, period))
            before = place
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """Runs in the text of every row of `docs` (doc_id, text), and the text without its repeats.

    A run is a longest stretch of words, numbered from 0, in which words one period apart are
    equal; its period is the smallest such.  Of each run only the first period is kept in
    `collapsed`, where single spaces part the words.  A null text has no words.
    Returns doc_id, runs (start, length, period; by start, then period) and collapsed.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for i, j in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), SLICE):
                numbers, parts, spelled = count(1), [np.zeros(1, np.int64)], [b""]
                for data in texts[i:j]:
                    known = defaultdict(numbers.__next__)  # no text shares a number with another
                    parts.append(np.fromiter(map(known.__getitem__, _words(data.as_py() or b"")), np.int64))
                    spelled += known
                    parts.append(np.array([next(numbers)]))
                    spelled.append(b"")
                words = np.concatenate(parts)
                starts = np.cumsum([*map(len, parts)])[:-1:2]
                runs, collapsed = [[] for _ in range(i, j)], []
                dropped = np.zeros(len(words) + 1, np.int64)
                for start, length, period in find_runs(words, shortest, times):
                    doc = int(np.searchsorted(starts, start, "right")) - 1
                    runs[doc].append({"start": start - int(starts[doc]), "length": length, "period": period})
                    dropped[[start + period, start + length]] += 1, -1
                kept = np.cumsum(dropped) == 0
                for start, part in zip(starts.tolist(), parts[1::2]):
                    left = part[kept[start:start + len(part)]]
                    collapsed.append(b" ".join(map(spelled.__getitem__, left.tolist())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j],
                     pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id long, runs {RUNS}, collapsed string")


def _more_often(best: Column, run: Column) -> Column:
    """The run that repeats its period more often; the earlier one of equals."""
    better = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.when(better, run).otherwise(best)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of runs in each document, the one that repeats most often, and checksums.

    Returns doc_id, n_runs, start, length, period, exponent_milli (thousandths of length by
    period), runs_sha256 (of a line ``start,length,period`` for every run) and collapsed_sha256.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", none, _more_often).alias("most"),
        F.sha2(F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
        .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
