"""Command-line runner: compute one job over a tables folder and write the result.

    python -m factorfold list
    python -m factorfold run momentum_quintile_returns --tables s3://bucket/tables \\
        --output s3://bucket/results/momentum_quintile_returns

The result is written with Spark's writer (Parquet by default), so the
job runs on the cluster and nothing is collected to the driver.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import factorfold.plans as plans
from factorfold.session import build_session
from factorfold.streaming import live_book_values, streaming_bars_5min


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    table = {name: getattr(plans, name) for name in plans.__all__}
    table |= {"live_book_values": live_book_values, "streaming_bars_5min": streaming_bars_5min}
    return dict(sorted(table.items()))


def run(spark: SparkSession, job: str, tables: str, output: str, fmt: str = "parquet",
        mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Compute `job` over `tables` and write it to `output`."""
    writer = jobs()[job](spark, tables).write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="factorfold", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    go = sub.add_parser("run", help="run one job and write its result")
    go.add_argument("job", choices=sorted(jobs()))
    go.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    go.add_argument("--output", required=True, help="where to write the result")
    go.add_argument("--format", default="parquet")
    go.add_argument("--mode", default="errorifexists",
                    help="overwrite or append to an existing output; by default it is an error")
    go.add_argument("--partition-by", nargs="*", default=[])
    go.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(jobs()))
        return
    spark = build_session(args.master, app_name=f"factorfold-{args.job}")
    try:
        run(spark, args.job, args.tables, args.output, args.format, args.mode, args.partition_by)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
