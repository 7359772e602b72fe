"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the library relies on: UTC wall clock for any
# displayed timestamp, adaptive execution to coalesce small shuffle
# partitions, split skewed join partitions and turn small joins into
# broadcasts at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the DataFrame reading them is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (de-duplication keys, open bars) in RocksDB off the
    # JVM heap, with incremental changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "factorfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, from `spark.checkpoint.dir`.

    Without the setting, a folder given to ``SparkContext.setCheckpointDir`` serves.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh temporary
    folder, which is then recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "such as an HDFS or object-store folder")
    root = tempfile.mkdtemp(prefix="factorfold-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any storage Spark can write to; callers pass only what they wrote themselves."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder; return a DataFrame reading it.

    Used where a plan consumes the same intermediate result twice (for
    example a join of rows with totals computed from those rows): without
    it Spark would evaluate the whole lineage, down to the Parquet scans
    and their shuffles, once per consumer.  The checkpoint also cuts the
    lineage, so a lost executor costs a re-read rather than a recompute.
    Intermediate results passed here are mostly panel-sized.  Jobs that hand totals or
    prices from one slice of the prints to the next store the prints' few needed columns.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
