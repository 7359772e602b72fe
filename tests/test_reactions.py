"""Joined signal and print streams: many small batches, a stop between them, files out of order."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorfold.plans.reference import KEYS, sql_text
from factorfold.streaming import PrintsDropped, read_table_stream, stream_reactions
from tests.compare import assert_same, duckdb_frame


def _pieces(source: Path, folder: Path, order: list[int]) -> None:
    """Write a table's rows as files that are picked up in the given order of its parts."""
    folder.mkdir(parents=True, exist_ok=True)
    table = pq.read_table(source)
    step = -(-table.num_rows // 4)
    for i in order:
        pq.write_table(table.slice(i * step, step), folder / f"{len(list(folder.iterdir()))}.parquet")


def _run(spark, feeds: Path):
    streams = [read_table_stream(spark, name, str(feeds / name), max_files_per_trigger=1)
               for name in ("signals", "trades")]
    return stream_reactions(*streams, str(feeds / "job"))


def test_streams_in_many_batches_resume_and_match_the_reference(spark, tables_root):
    root, feeds = tables_root / "sf0.01", Path(tempfile.mkdtemp(prefix="reactions-"))
    # signals run ahead of the prints first
    for signals, trades in (([0, 1, 2], [0]), ([3], [1, 2, 3])):
        _pieces(root / "signals.parquet", feeds / "signals", signals)
        _pieces(root / "trades.parquet", feeds / "trades", trades)
        found = _run(spark, feeds).toPandas()
    assert len(list((feeds / "job" / "parts").iterdir())) >= 6
    assert_same(found, duckdb_frame(sql_text("signal_reactions"), root), KEYS["signal_reactions"])


def test_files_out_of_order_are_reported(spark, tables_root):
    root, feeds = tables_root / "sf0.001", Path(tempfile.mkdtemp(prefix="reactions-"))
    for name in ("signals", "trades"):
        _pieces(root / f"{name}.parquet", feeds / name, [3, 0, 1, 2])
    with pytest.raises(PrintsDropped):
        _run(spark, feeds)


def test_only_rows_that_later_ones_can_meet_are_held(spark):
    # made-up feeds for the test: a print a minute and a delivery an hour, over ten hours
    def time(step):
        return F.timestamp_seconds(F.lit(1_600_000_000) + step * F.col("id"))

    trades = spark.range(600).select(
        F.col("id").alias("trade_id"), F.lit(1).cast("long").alias("asset_id"), time(60).alias("ts"),
        F.col("id").alias("seq"), (10.0 + F.col("id")).alias("price"), F.lit(1.0).alias("qty"),
        time(60).alias("recv_ts"))
    signals = spark.range(10).select(
        F.lit(1).cast("long").alias("asset_id"), F.to_date(F.lit("2020-09-13")).alias("as_of"),
        F.lit("value").alias("signal"), F.lit(0.5).alias("value"), time(3600).alias("sent_at"))
    feeds = Path(tempfile.mkdtemp(prefix="reactions-held-"))
    trades.coalesce(1).write.parquet(str(feeds / "trades"))
    signals.coalesce(1).write.parquet(str(feeds / "signals"))
    found = {r.sent_at.timestamp(): (r.n_trades, r.move) for r in _run(spark, feeds).collect()}
    # the first delivery has no print before it
    assert found == {1_600_000_000 + 3600 * i: (60, pytest.approx((69 + 60 * i) / (9 + 60 * i) - 1))
                     for i in range(1, 10)}
    assert spark.read.parquet(str(feeds / "job" / "held")).count() < 200
