"""Crowded sets, percentiles from summaries, and book values from a feed that stops and resumes.

Sets, prices and moves are drawn at random or made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import uuid
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorfold.operators.overlap import overlapping_sets
from factorfold.operators.sketches import daily_summaries, intraday_moves, span_percentiles
from factorfold.plans import price_move_percentiles
from factorfold.plans.reference import KEYS, sql_text
from factorfold.sources.clean import counted_prints
from factorfold.sources.tables import read_table
from factorfold.streaming import live_book_values
from tests.compare import assert_same, duckdb_frame


@pytest.mark.parametrize("overlap", [0.3, 0.5, 0.8, 1.0])
def test_every_overlapping_pair_is_found(spark, overlap):
    draw = random.Random(4)
    sets = {}
    for group in range(3):
        for owner in range(40):
            base = set(draw.sample(range(30), draw.randint(1, 12)))
            if owner % 3 and owner:  # close to an earlier set
                base = set(sets[group, owner - 1]) ^ set(draw.sample(range(30), draw.randint(0, 2))) or base
            sets[group, owner] = base
    rows = [(g, o, m) for (g, o), members in sets.items() for m in members]
    found = overlapping_sets(spark.createDataFrame(rows + rows[:9], "g long, o long, m long"),
                             ["g"], "o", "m", overlap).collect()
    want = {}
    for (g, a), (h, b) in combinations(sorted(sets), 2):
        shared, either = len(sets[g, a] & sets[h, b]), len(sets[g, a] | sets[h, b])
        if g == h and shared / either >= overlap:
            want[g, a, b] = (shared, shared / either)
    assert want and {(r.g, r.a, r.b): (r.n_shared, r.overlap) for r in found} == want


def _rank_error(values: list[float], found: float, rank: float) -> float:
    """How far `rank` lies outside the share of sorted `values` below, and up to, `found`."""
    low, high = bisect_left(values, found) / len(values), bisect_right(values, found) / len(values)
    return max(low - rank, rank - high, 0.0)


RANKS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def test_percentiles_of_months_lie_within_the_error_bound(spark, tables_root):
    root = str(tables_root / "sf0.01")
    moves = defaultdict(list)
    for r in intraday_moves(counted_prints(read_table(spark, root, "trades"))).collect():
        moves[r.day].append(r.move)
    found = price_move_percentiles(spark, root).collect()
    ends = {(d.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1) for d in moves}
    assert {(r.span_end, r.span_days) for r in found} == {(e, n) for e in ends for n in (30, 90, 365)}
    for r in found:
        since = r.span_end - dt.timedelta(days=r.span_days)
        values = sorted(m for d, day in moves.items() if since < d <= r.span_end for m in day)
        assert r.n_moves == len(values)
        assert max(_rank_error(values, r[name], rank) for name, rank in RANKS.items()) <= 0.01
        assert sorted(r[3:]) == list(r[3:])


def test_summaries_of_many_values_merge_within_half_a_percent(spark):
    rows = spark.range(400_000).select(
        F.date_add(F.lit("2021-03-01").cast("date"), F.col("id").cast("int") % 40).alias("day"),
        F.pow(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40), F.lit(3)).alias("value"))
    spans = spark.createDataFrame([(dt.date(2021, 3, 31), 30), (dt.date(2021, 1, 1), 30)],
                                  "span_end date, span_days int")
    row, = span_percentiles(daily_summaries(rows, "day", "value"), spans, list(RANKS.values())).collect()
    assert row.n == 300_000
    assert all(abs(v ** (1 / 3) - rank) < 0.005 for v, rank in zip(row["values"], RANKS.values()))


def test_book_values_do_not_depend_on_stops_or_the_order_of_files(spark, tables_root):
    root, source = Path(tempfile.mkdtemp(prefix="live-books-")), tables_root / "sf0.01"
    feed = root / "trades.parquet"
    feed.mkdir()
    os.symlink(source / "target_weights.parquet", root / "target_weights.parquet")
    trades, run = pq.read_table(source / "trades.parquet"), uuid.uuid4().hex
    step = -(-trades.num_rows // 3)
    for part in (2, 0, 1):  # each run finds one more file, the newest prints first
        pq.write_table(trades.slice(part * step, step), feed / f"part-{part}.parquet")
        result = live_book_values(spark, str(root), run_id=run)
    want = duckdb_frame(sql_text("live_book_values"), source)
    assert_same(result.toPandas(), want, KEYS["live_book_values"])


def test_a_batch_that_is_written_twice_changes_nothing(spark, tables_root, monkeypatch):
    from factorfold.streaming import books

    once = books.last_received
    monkeypatch.setattr(books, "last_received", lambda batch: once(batch).unionAll(once(batch)))
    root = str(tables_root / "sf0.001")
    want = duckdb_frame(sql_text("live_book_values"), root)
    assert_same(live_book_values(spark, root).toPandas(), want, KEYS["live_book_values"])
