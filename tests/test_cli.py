"""The command-line runner writes a job's full result."""

from __future__ import annotations

import tempfile
from pathlib import Path

import factorfold.plans as plans
from factorfold.cli import jobs, run


def test_every_job_is_listed():
    assert set(plans.__all__) < set(jobs())
    assert "streaming_bars_5min" in jobs()


def test_run_writes_the_whole_result(spark, tables_root):
    out = Path(tempfile.mkdtemp(prefix="cli-")) / "fund_drawdowns"
    root = str(tables_root / "odd")
    run(spark, "fund_drawdowns", root, str(out), partition_by=["fund_id"])
    written = spark.read.parquet(str(out))
    expected = plans.fund_drawdowns(spark, root)
    assert written.count() == expected.count()
    assert written.select("fund_id", "month").distinct().count() == expected.count()
