"""The streaming bar job: restarts, exactly-once output and agreement with batch."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorfold.plans.reference import KEYS, sql_text
from factorfold.streaming import bars
from factorfold.streaming import (
    BarJob,
    PrintsDropped,
    final_bars,
    finish,
    start_bar_stream,
    streaming_bars_5min,
)
from tests.compare import assert_same, duckdb_frame


def _feed_in_chunks(source: Path, folder: Path, n_chunks: int) -> list[Path]:
    """Split a trades file, in its receipt order, into consecutive chunk files."""
    table = pq.read_table(source)
    step = -(-table.num_rows // n_chunks)
    paths = []
    for i in range(n_chunks):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_resumes_without_loss_or_double_counting(spark, tables_root):
    source = tables_root / "sf0.01" / "trades.parquet"
    scratch = Path(tempfile.mkdtemp(prefix="bars-stream-"))
    staged, feed = scratch / "staged", scratch / "feed"
    staged.mkdir()
    feed.mkdir()
    chunks = _feed_in_chunks(source, staged, 4)
    job = BarJob(output=str(scratch / "bars"), checkpoint=str(scratch / "checkpoint"))

    written_before = 0
    for i, chunk in enumerate(chunks):
        chunk.rename(feed / chunk.name)
        # each run is a fresh query on the same checkpoint, as after a stop
        query = start_bar_stream(spark, str(feed), job, max_files_per_trigger=1)
        query.awaitTermination()
        written = spark.read.parquet(job.output)
        n = written.count()
        assert n >= written_before
        assert written.select("asset_id", "window_start").distinct().count() == n
        if i == 0:
            first_run = {tuple(r) for r in written.collect()}
        written_before = n
    assert first_run <= {tuple(r) for r in spark.read.parquet(job.output).collect()}

    result = final_bars(spark, str(feed), job).toPandas()
    want = duckdb_frame(sql_text("streaming_bars_5min"), tables_root / "sf0.01")
    assert_same(result, want, KEYS["streaming_bars_5min"])


def test_late_prints_are_excluded_whatever_batch_they_arrive_in(spark):
    # made-up prints for the test: one on time, one received 11 minutes late
    rows = [(1, 5, "2021-06-01 10:00:00", 1, 10.0, 1.0, "2021-06-01 10:00:01"),
            (2, 5, "2021-06-01 10:01:00", 2, 11.0, 1.0, "2021-06-01 10:12:00"),
            (2, 5, "2021-06-01 10:01:00", 2, 11.0, 1.0, "2021-06-01 10:12:00")]
    df = spark.createDataFrame(rows, "trade_id long, asset_id long, ts string, seq long, "
                                     "price double, qty double, recv_ts string").select(
        "trade_id", "asset_id", F.to_timestamp("ts").alias("ts"), "seq", "price", "qty",
        F.to_timestamp("recv_ts").alias("recv_ts"),
        F.lit(None).cast("decimal(18,2)").alias("notional"), F.lit(None).cast("string").alias("venue"),
        F.lit(None).cast("string").alias("cond"))
    scratch = Path(tempfile.mkdtemp(prefix="bars-late-"))
    df.coalesce(1).write.parquet(str(scratch / "feed"))
    job = BarJob(output=str(scratch / "bars"), checkpoint=str(scratch / "checkpoint"))
    start_bar_stream(spark, str(scratch / "feed"), job).awaitTermination()
    bars = final_bars(spark, str(scratch / "feed"), job).collect()
    assert len(bars) == 1
    assert (bars[0].n_trades, bars[0].open, bars[0].close) == (1, 10.0, 10.0)


def test_state_partitions_are_fixed_in_the_checkpoint(spark, tables_root):
    scratch = Path(tempfile.mkdtemp(prefix="bars-partitions-"))
    job = BarJob(output=str(scratch / "bars"), checkpoint=str(scratch / "checkpoint"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = start_bar_stream(spark, str(tables_root / "sf0.001" / "trades.parquet"), job,
                             state_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = (scratch / "checkpoint" / "offsets" / "0").read_text()
    assert '"spark.sql.shuffle.partitions":"3"' in offsets


def test_continuous_trigger_matches_batch_after_the_feed_ends(spark, tables_root):
    # a feed split into batches must arrive in receipt order, as the sf tables do
    source = tables_root / "sf0.01" / "trades.parquet"
    scratch = Path(tempfile.mkdtemp(prefix="bars-continuous-"))
    feed = scratch / "feed"
    feed.mkdir()
    chunks = _feed_in_chunks(source, scratch, 3)
    job = BarJob(output=str(scratch / "bars"), checkpoint=str(scratch / "checkpoint"))
    query = start_bar_stream(spark, str(feed), job, available_now=False,
                             processing_time="1 second", state_partitions=4)
    try:
        for chunk in chunks:
            chunk.rename(feed / chunk.name)
            query.processAllAvailable()
    finally:
        query.stop()
    result = final_bars(spark, str(feed), job).toPandas()
    want = duckdb_frame(sql_text("streaming_bars_5min"), tables_root / "sf0.01")
    assert_same(result, want, KEYS["streaming_bars_5min"])


def test_stream_accepts_a_streaming_dataframe(spark, tables_root):
    from factorfold.streaming import read_trade_stream

    scratch = Path(tempfile.mkdtemp(prefix="bars-frame-"))
    job = BarJob(output=str(scratch / "bars"), checkpoint=str(scratch / "checkpoint"))
    source = str(tables_root / "sf0.001" / "trades.parquet")
    start_bar_stream(spark, read_trade_stream(spark, source), job,
                     state_partitions=2).awaitTermination()
    result = final_bars(spark, source, job).toPandas()
    want = duckdb_frame(sql_text("streaming_bars_5min"), tables_root / "sf0.001")
    assert_same(result, want, KEYS["streaming_bars_5min"])


def test_flush_reads_only_the_end_of_the_feed(spark, tables_root):
    scratch = Path(tempfile.mkdtemp(prefix="bars-flush-"))
    job = BarJob(output=str(scratch / "bars"), checkpoint=str(scratch / "checkpoint"))
    source = str(tables_root / "sf0.001" / "trades.parquet")
    start_bar_stream(spark, source, job, state_partitions=2).awaitTermination()
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "4000")
    try:
        plan = final_bars(spark, source, job)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "GreaterThan(ts," in plan


def _folder_feed(source: Path, order: list[int]) -> Path:
    """A tables folder whose trades are files, modified in `order` of their receipt."""
    root = Path(tempfile.mkdtemp(prefix="bars-files-"))
    (root / "trades.parquet").mkdir()
    for i, path in enumerate(_feed_in_chunks(source, root / "trades.parquet", len(order))):
        os.utime(path, (1_600_000_000 + 60 * order[i],) * 2)
    return root


@pytest.mark.parametrize("folder, order", [("sf0.01", [0, 1, 2, 3]), ("sf0.01", [3, 2, 1, 0]),
                                           ("odd", [0, 1, 2, 3])])
def test_bars_are_whole_in_whatever_order_files_arrive(spark, tables_root, folder, order):
    root = _folder_feed(tables_root / folder / "trades.parquet", order)
    result = streaming_bars_5min(spark, str(root), batch_bytes=1, state_partitions=2).toPandas()
    want = duckdb_frame(sql_text("streaming_bars_5min"), tables_root / folder)
    assert_same(result, want, KEYS["streaming_bars_5min"])


def test_prints_behind_the_watermark_raise_an_error(spark, tables_root):
    root = _folder_feed(tables_root / "sf0.01" / "trades.parquet", [3, 2, 1, 0])
    job = BarJob(output=str(root / "bars"), checkpoint=str(root / "checkpoint"))
    with pytest.raises(PrintsDropped, match="prints came behind the watermark"):
        finish(start_bar_stream(spark, str(root / "trades.parquet"), job, state_partitions=2,
                                max_files_per_trigger=1))


def test_a_named_run_resumes_where_it_stopped(spark, tables_root):
    root = _folder_feed(tables_root / "sf0.01" / "trades.parquet", [0, 1, 2])
    last = root / "trades.parquet" / "part-002.parquet"
    last.rename(root / "later.parquet")
    run = uuid.uuid4().hex
    streaming_bars_5min(spark, str(root), run_id=run, batch_bytes=1, state_partitions=2)
    (root / "later.parquet").rename(last)
    result = streaming_bars_5min(spark, str(root), run_id=run, state_partitions=2).toPandas()
    want = duckdb_frame(sql_text("streaming_bars_5min"), tables_root / "sf0.01")
    assert_same(result, want, KEYS["streaming_bars_5min"])


def test_a_named_run_stays_whole_after_prints_were_dropped(spark, tables_root):
    root, run = _folder_feed(tables_root / "sf0.01" / "trades.parquet", [3, 2, 1, 0]), uuid.uuid4().hex
    streaming_bars_5min(spark, str(root), run_id=run, batch_bytes=1, state_partitions=2)
    result = streaming_bars_5min(spark, str(root), run_id=run, state_partitions=2).toPandas()
    want = duckdb_frame(sql_text("streaming_bars_5min"), tables_root / "sf0.01")
    assert_same(result, want, KEYS["streaming_bars_5min"])


class Stopped(Exception):
    """Raised by the tests in the middle of a run, as if its process had ended there."""


@pytest.mark.parametrize("when", ["after the note", "before the note"])
def test_a_run_stopped_between_two_batches_streams_on(spark, tables_root, monkeypatch, when):
    root, run = _folder_feed(tables_root / "sf0.01" / "trades.parquet", [0, 1, 2, 3]), uuid.uuid4().hex
    note, wait = bars._note_drops, bars.follow
    running = []

    def stop(spark, drops, attempt, batches):
        if batches[0][0] < 0 or when == "after the note":
            note(spark, drops, attempt, batches)
        if batches[0][0] >= 0:
            running[0].stop()
            raise Stopped

    def follow(query, handler):
        running.append(query)
        wait(query, handler, seconds=1)

    with monkeypatch.context() as patch:
        patch.setattr(bars, "_note_drops", stop)
        patch.setattr(bars, "follow", follow)
        with pytest.raises(Stopped):
            streaming_bars_5min(spark, str(root), run_id=run, batch_bytes=1, state_partitions=2)

    started = []
    with monkeypatch.context() as patch:
        start = bars.start_bar_stream
        patch.setattr(bars, "start_bar_stream",
                      lambda *args, **kwargs: started.append(args[2]) or start(*args, **kwargs))
        result = streaming_bars_5min(spark, str(root), run_id=run, batch_bytes=1, state_partitions=2).toPandas()
        streaming_bars_5min(spark, str(root), run_id=run, state_partitions=2)
    # both later runs stream, and the second one resumes the first
    assert len(started) == 2 and started[0] == started[1]
    assert spark.read.parquet(started[0].output).count() > 0
    want = duckdb_frame(sql_text("streaming_bars_5min"), tables_root / "sf0.01")
    assert_same(result, want, KEYS["streaming_bars_5min"])


def test_only_prints_of_open_windows_are_held_between_batches(spark):
    # made-up prints for the test: one a minute over five hours
    minute = F.timestamp_seconds(F.lit(1_600_000_000) + 60 * F.col("id"))
    feed = spark.range(300).select(
        F.col("id").alias("trade_id"), (F.col("id") % 3).alias("asset_id"), minute.alias("ts"),
        F.col("id").alias("seq"), F.lit(10.0).alias("price"), F.lit(1.0).alias("qty"), minute.alias("recv_ts"))
    scratch = Path(tempfile.mkdtemp(prefix="bars-held-"))
    feed.coalesce(1).write.parquet(str(scratch / "feed"))
    job = BarJob(output=str(scratch / "bars"), checkpoint=str(scratch / "checkpoint"))
    query = start_bar_stream(spark, str(scratch / "feed"), job, state_partitions=2)
    finish(query)
    assert not any(batch["stateOperators"] for batch in query.recentProgress)
    assert 10 <= spark.read.parquet(f"{job.checkpoint}/held").count() <= 15
    bars_of_minutes = final_bars(spark, str(scratch / "feed"), job)
    assert bars_of_minutes.agg(F.sum("n_trades")).first()[0] == 300
