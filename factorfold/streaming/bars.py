"""Event-time price bars from a live trade feed with Structured Streaming.

The feed is read with the declared ``trades`` schema (streaming sources
cannot infer one) and goes through three steps:

1. **lateness rule** - a print received more than `lateness` after its
   exchange time is dropped by an explicit row filter on ``recv_ts``, so
   what counts never depends on how rows happen to fall into batches;
2. **de-duplication** - copies share ``trade_id`` and ``ts``, and so fall into
   one window;
3. **windowed aggregation** - fixed event-time windows per asset, written
   once the watermark passes their end, so each bar is written exactly once
   to an append-only Parquet table.

Each batch computes the windows it closes in full and keeps only the prints of
windows still open (see :mod:`factorfold.streaming.settled`).  The checkpoint
folder records source offsets and these prints, so a stopped job resumes where
it left off without losing or double-counting prints.

Watermark delay.  The feed arrives in receipt order and a print is never
received before its exchange time.  Every print already seen was received
no later than the current one, so the largest event time seen is at most
``recv_ts <= ts + lateness``.  With a delay of `lateness` plus one
millisecond the watermark therefore stays strictly below the ``ts`` of any
print that passes the lateness rule: the watermark only decides when a
window is final, never which prints count.

Files picked up out of receipt order can break that: their prints would be
missing from windows already written.  The stream then stops, and
:func:`finish` raises :class:`PrintsDropped`.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorfold.operators.bars import bar_aggregates
from factorfold.session import checkpoint_root, materialize
from factorfold.sources.tables import SCHEMAS
from factorfold.streaming.settled import PrintsDropped, Settling, lay_out

#: How many of a query's latest batches keep their counts.
KEPT_PROGRESS = "spark.sql.streaming.numRecentProgressUpdates"


def read_table_stream(spark: SparkSession, table: str, path: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of a `table`'s rows from Parquet files at `path` (a folder, or one file).

    A batch takes no more files or bytes than given, but one file at least.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if path.rstrip("/").endswith(".parquet"):
        # A single file: the file source lists folders, so read the file
        # through a one-file pattern below its parent folder.
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def read_trade_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of trades, as :func:`read_table_stream` reads it."""
    return read_table_stream(spark, "trades", path, max_files_per_trigger, max_bytes_per_trigger)


def on_time_prints(trades: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Valid prints received no more than `lateness` after their exchange time."""
    return (trades.select("trade_id", "asset_id", "ts", "seq", "price", "qty", "recv_ts")
            .where((F.col("price") > 0) & (F.col("qty") > 0)
                   & (F.col("recv_ts") <= F.col("ts") + F.expr(f"INTERVAL {lateness}"))))


def windowed_bars(prints: DataFrame, duration: str = "5 minutes",
                  lateness: str = "10 minutes") -> DataFrame:
    """Bars per asset over fixed `duration` windows of ``ts`` (batch or stream).

    Windows start at whole multiples of `duration` since the epoch.
    Output: ``asset_id, window_start, window_end, open, high, low, close,
    volume, notional, vwap, n_trades``.
    """
    delay = f"{lateness} 1 millisecond"
    unique = (prints.withWatermark("ts", delay)
              .dropDuplicates(["trade_id", "ts"]))
    bars = unique.groupBy("asset_id", F.window("ts", duration).alias("w")).agg(*bar_aggregates())
    return bars.select(
        "asset_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "open", "high", "low", "close", "volume", "notional",
        (F.col("notional") / F.col("volume")).alias("vwap"),
        F.col("n_trades").cast("long").alias("n_trades"))


@dataclass(frozen=True)
class BarJob:
    """Locations of one streaming bar job: its append-only table and checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, spark: SparkSession, name: str, run_id: str | None = None) -> "BarJob":
        """A job folder below the session's shared checkpoint root."""
        base = f"{checkpoint_root(spark)}/{name}/{run_id or uuid.uuid4().hex}"
        return cls(output=f"{base}/bars", checkpoint=f"{base}/checkpoint")


def start_bar_stream(spark: SparkSession, source: str | DataFrame, job: BarJob,
                     duration: str = "5 minutes",
                     lateness: str = "10 minutes", available_now: bool = True,
                     processing_time: str | None = None,
                     max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Start the bar stream from `source` into `job.output`.

    `source` is a folder (or file) of Parquet trades, or any streaming
    DataFrame with the ``trades`` columns, such as message-bus records
    parsed with ``from_json`` against ``SCHEMAS["trades"]``.  With `available_now` the query processes everything present and stops
    (run it on a schedule); otherwise it runs continuously, triggering
    every `processing_time` if given.

    `state_partitions` fixes how many partitions de-duplicate and
    aggregate a batch.  Spark takes it from ``spark.sql.shuffle.partitions``
    when the query first starts and keeps it in the checkpoint for the
    query's life; None leaves the session's setting in force.

    Each batch's bars lie in a folder of their own below `job.output`.
    """
    if isinstance(source, DataFrame):
        stream = source
    else:
        stream = read_trade_stream(spark, source, max_files_per_trigger,
                                   max_bytes_per_trigger)
    prints, held = on_time_prints(stream, lateness).drop("recv_ts"), f"{job.checkpoint}/held"
    watermark = F.max("ts") - F.expr(f"INTERVAL {lateness} 1 millisecond")
    closing = Settling(
        due=watermark,
        late=lambda due: F.window("ts", duration)["end"] <= due,
        held=lambda due: F.window("ts", duration)["end"] > due,
        results=lambda rows, due: windowed_bars(
            rows.where(F.window("ts", duration)["end"] <= due), duration, lateness))
    lay_out(spark, job.output, BAR_SCHEMA)
    lay_out(spark, held, prints.schema)
    writer = (prints.writeStream.foreachBatch(closing.into(job.output, held))
              .option("checkpointLocation", job.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return start_with_counts(spark, writer)
    return start_with_counts(spark, writer, {"spark.sql.shuffle.partitions": str(state_partitions)})


def start_with_counts(spark: SparkSession, writer: DataStreamWriter,
                      conf: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query that keeps the counts of all its batches, and `conf`, which the session does not keep."""
    conf = {KEPT_PROGRESS: str(1_000_000), **(conf or {})}
    previous = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def follow(query: StreamingQuery, note: Callable[[list[tuple[int, int]]], None],
           seconds: int = 5) -> None:
    """Wait until `query` ends; hand (batch, prints dropped) of its batches to `note` as they finish."""
    noted, ended = 0, False
    while not ended:
        try:
            ended = query.awaitTermination(seconds)
        finally:  # also if the query failed or the wait was interrupted
            batches = query.recentProgress[noted:]
            if batches:
                note([(b["batchId"], sum(state["numRowsDroppedByWatermark"] for state in b["stateOperators"]))
                      for b in batches])
            noted += len(batches)


def finish(query: StreamingQuery, note: Callable[[list[tuple[int, int]]], None] | None = None) -> None:
    """Wait until `query` ends, and raise PrintsDropped if any of its batches dropped prints.

    `note` gets the number of every batch with its dropped prints, soon after it finished.
    """
    dropped = []

    def count(batches: list[tuple[int, int]]) -> None:
        dropped.extend(n for _, n in batches)
        if note:
            note(batches)

    out_of_order = "prints came behind the watermark: the feed's files were not picked up in receipt order"
    try:
        follow(query, count)
    except StreamingQueryException as error:
        if PrintsDropped.__name__ in str(error):
            raise PrintsDropped(out_of_order) from error
        raise
    if sum(dropped):
        raise PrintsDropped(f"{sum(dropped)} {out_of_order}")


BAR_SCHEMA = ("asset_id long, window_start timestamp, window_end timestamp, open double, "
              "high double, low double, close double, volume double, notional double, "
              "vwap double, n_trades long")
#: Where the runs of :func:`streaming_bars_5min` lie below the checkpoint root.
RUNS = "five_minute_bars"
#: How many prints each batch of a job dropped; `attempt` counts the job's starts from scratch.
DROP_SCHEMA = "attempt int, batch long, dropped long"


def final_bars(spark: SparkSession, source: str, job: BarJob, duration: str = "5 minutes",
               lateness: str = "10 minutes") -> DataFrame:
    """All bars once the feed has ended: written bars plus the still-open windows.

    The stream holds back windows the watermark has not passed.  When
    the input is known to be complete those windows are final too, and
    they are computed in batch here.  The written table holds every
    window ending at or before the watermark and none after it, so the
    windows still open are exactly those ending after the latest written
    window end (all of them if nothing has been written yet).
    """
    written = spark.read.schema(BAR_SCHEMA).parquet(job.output).drop("batch")
    last_end = written.agg(F.max("window_end")).first()[0]
    trades = spark.read.schema(SCHEMAS["trades"]).parquet(source)
    prints = on_time_prints(trades, lateness)
    if last_end is not None:
        # A window ending after last_end starts after last_end - duration, so
        # its prints pass the plain time bound, which Parquet statistics use
        # to skip the history; the window test then keeps exactly those windows.
        since = F.lit(last_end) - F.expr(f"INTERVAL {duration}")
        prints = prints.where((F.col("ts") > since)
                              & (F.window("ts", duration)["end"] > F.lit(last_end)))
    return written.unionByName(windowed_bars(prints, duration, lateness))


def _note_drops(spark: SparkSession, drops: str, attempt: int, batches: list[tuple[int, int]]) -> None:
    (spark.createDataFrame([(attempt, *b) for b in batches], DROP_SCHEMA).coalesce(1)
     .write.mode("append").parquet(drops))


def _finished_batches(spark: SparkSession, job: BarJob) -> DataFrame:
    """``batch``: the latest finished batches that the checkpoint of `job` names, none before its first run."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*")
    try:
        found = files.load(f"{job.checkpoint}/commits")
    except AnalysisException:
        return spark.range(0).toDF("batch")
    return found.select(F.element_at(F.split("path", "/"), -1).cast("long").alias("batch"))


def streaming_bars_5min(spark: SparkSession, root: str, run_id: str | None = None,
                        batch_bytes: int = 16 << 30, state_partitions: int | None = None) -> DataFrame:
    """Five-minute bars computed by the streaming job over ``root/trades.parquet``.

    Runs the stream to the end of the available input in batches of at most
    `batch_bytes`, then returns the written bars together with the windows still
    open at the end of the feed.  Under the same `run_id` a run goes on where the last
    one ended or was stopped; without one, every run has a job folder of its own below
    the session's checkpoint root.

    If files did not lie in receipt order, the written bars would miss prints.  The job folder keeps a
    note of that, and all bars are computed in batch, then and in later runs.
    If a run was stopped right between a batch and its note, the stream starts again from the first file.
    """
    source, run = f"{root.rstrip('/')}/trades.parquet", run_id or uuid.uuid4().hex
    drops = f"{checkpoint_root(spark)}/{RUNS}/{run}/drops"
    _note_drops(spark, drops, 0, [(-1, 0)])
    noted = materialize(spark.read.schema(DROP_SCHEMA).parquet(drops))
    attempt, dropped = noted.agg(F.max("attempt"), F.sum("dropped")).first()
    job = BarJob.under(spark, RUNS, f"{run}/{attempt}")
    known = noted.where(F.col("attempt") == attempt)
    if not _finished_batches(spark, job).join(known, "batch", "left_anti").isEmpty():
        attempt += 1
        _note_drops(spark, drops, attempt, [(-1, 0)])
        job = BarJob.under(spark, RUNS, f"{run}/{attempt}")
    if not dropped:
        try:
            finish(start_bar_stream(spark, source, job, max_bytes_per_trigger=batch_bytes,
                                    state_partitions=state_partitions),
                   lambda batches: _note_drops(spark, drops, attempt, batches))
            return final_bars(spark, source, job)
        except PrintsDropped:
            _note_drops(spark, drops, attempt, [(-1, 1)])
    trades = spark.read.schema(SCHEMAS["trades"]).parquet(source)
    return windowed_bars(on_time_prints(trades))
