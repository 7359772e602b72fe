"""Batches of a stream that write what no later row can change, and hold the rest back.

Each batch is joined and aggregated as a whole, so its cost is that of a batch job: rows are combined
before they are shuffled, and spill to disk where memory is short.  From one batch to the next only the
rows are kept that later ones can still meet, in a table of the job's own.

Results and held rows lie in one folder per batch.  A batch that runs again after a stop reads what the one
before it held and replaces its own folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Before any event, in microseconds since 1970.
BEFORE_ALL = -62_000_000_000_000_000


class PrintsDropped(RuntimeError):
    """Rows came behind the watermark and are missing from the written results."""


@dataclass(frozen=True)
class Settling:
    """When the rows of a stream are final, and what comes of them.

    `due` aggregates rows to the time before which all results are final.  For such a time `late` tells
    the new rows that should have come earlier, `held` the rows that later ones can still meet, and
    `results` turns rows into the results before it.
    """

    due: Column
    late: Callable[[Column], Column]
    held: Callable[[Column], Column]
    results: Callable[[DataFrame, Column], DataFrame]

    def _due(self, rows: DataFrame) -> Column:
        found = rows.agg(F.unix_micros(self.due)).first()[0]
        return F.timestamp_micros(F.lit(BEFORE_ALL if found is None else found))

    def into(self, output: str, kept: str) -> Callable[[DataFrame, int], None]:
        """A function for ``foreachBatch`` that adds results to `output` and holds rows in `kept`."""
        def settle(batch: DataFrame, number: int) -> None:
            before = batch.sparkSession.read.schema(batch.schema).parquet(f"{kept}/batch={number - 1}")
            late = batch.where(self.late(self._due(before))).count()
            if late:
                raise PrintsDropped(f"{late} rows")
            rows = before.unionByName(batch)
            due = self._due(rows)
            self.results(rows, due).write.mode("overwrite").parquet(f"{output}/batch={number}")
            rows.where(self.held(due)).write.mode("overwrite").parquet(f"{kept}/batch={number}")

        return settle


def lay_out(spark: SparkSession, folder: str, schema: str | StructType) -> None:
    """Make `folder` a table without rows, if it has none yet, which the first batch starts from."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/batch=-1")


def last_held(spark: SparkSession, kept: str, schema: StructType) -> DataFrame:
    """The rows that the latest batch held back; the newest rows are always among them."""
    rows = spark.read.schema(schema).parquet(kept)
    latest = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == F.lit(latest)).drop("batch")
