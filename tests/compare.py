"""Compare a Spark result with a DuckDB result row by row on a key."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd

from factorfold.plans.reference import TABLES


def duckdb_frame(sql: str, root: Path | str, tables: Sequence[str] = TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Plain Python value: None for missing, naive UTC datetimes, datetimes for dates."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, pd.Timestamp):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_by_key(df: pd.DataFrame, key: Sequence[str]) -> dict:
    out = {}
    for rec in df.to_dict("records"):
        rec = {k: _norm(v) for k, v in rec.items()}
        k = tuple(rec[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = rec
    return out


def assert_same(spark_df: pd.DataFrame, ref_df: pd.DataFrame, key: Sequence[str],
                rel: float = 1e-9, abs_: float = 1e-9, max_report: int = 5) -> None:
    assert list(spark_df.columns) == list(ref_df.columns), (
        f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}")
    got = rows_by_key(spark_df, key)
    want = rows_by_key(ref_df, key)
    missing = sorted(set(want) - set(got), key=str)[:max_report]
    extra = sorted(set(got) - set(want), key=str)[:max_report]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    bad = []
    for k, row in want.items():
        for col, v in row.items():
            if not _close(got[k][col], v, rel, abs_):
                bad.append((k, col, got[k][col], v))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:max_report]}"
