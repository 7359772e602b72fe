"""Distributed ranks and quantiles against direct computations."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from factorfold.operators.ranking import group_rank, ntile_bucket, ntile_bucket_size
from factorfold.operators.scores import group_quantiles


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice([1, 2, 3, 3, 3, 3, 4])          # one hot group
        v = rng.choice([None, 0.5, 1.0, 1.0, rng.random(), -rng.random() * 10])
        rows.append((g, i, v))
    rows.append((5, 10_000, 2.0))                      # a group of one
    return rows


def test_group_rank_equals_row_number(spark):
    df = spark.createDataFrame(_rows(1, 500), "g long, id long, v double").where("v is not null")
    ranked = group_rank(df, ["g"], ["v", "id"], num_partitions=7)
    w = Window.partitionBy("g").orderBy("v", "id")
    expected = df.select("g", "id", F.row_number().over(w).alias("rank"),
                         F.count(F.lit(1)).over(Window.partitionBy("g")).alias("group_size"))
    got = {tuple(r) for r in ranked.select("g", "id", "rank", "group_size").collect()}
    want = {tuple(r) for r in expected.collect()}
    assert got == want


def test_group_rank_descending_order(spark):
    df = spark.createDataFrame([(1, 1, 3.0), (1, 2, 3.0), (1, 3, 5.0)], "g long, id long, v double")
    ranked = group_rank(df, ["g"], [F.col("v").desc(), F.col("id")], num_partitions=3)
    assert {(r.id, r["rank"]) for r in ranked.collect()} == {(3, 1), (1, 2), (2, 3)}


def test_ntile_bucket_equals_ntile(spark):
    rows = [(size, r) for size in range(1, 23) for r in range(1, size + 1)]
    df = spark.createDataFrame(rows, "size long, r long")
    w = Window.partitionBy("size").orderBy("r")
    check = df.select("size", "r", F.ntile(5).over(w).alias("want"),
                      ntile_bucket("r", "size", 5).alias("got"))
    assert check.where("want != got").count() == 0
    sizes = check.groupBy("size", "got").agg(F.count(F.lit(1)).alias("n")).select(
        "n", ntile_bucket_size("got", "size", 5).alias("computed"))
    assert sizes.where("n != computed").count() == 0


def test_equal_signals_split_by_id(spark):
    # five equal values, two buckets: ids decide, the first bucket takes the extra one
    df = spark.createDataFrame([(i, 1.0) for i in range(1, 6)], "id long, v double")
    ranked = group_rank(df.withColumn("g", F.lit(0)), ["g"], ["v", "id"])
    got = ranked.select("id", ntile_bucket("rank", "group_size", 2).alias("b")).collect()
    assert sorted((r.id, r.b) for r in got) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2)]


def test_group_quantiles_match_numpy(spark):
    rows = _rows(7, 800)
    df = spark.createDataFrame(rows, "g long, id long, v double")
    got = {r.g: (r.n, r.q_0, r.q_1)
           for r in group_quantiles(df, "v", ["g"], "id", [0.01, 0.99]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([r[2] for r in rows if r[0] == g and r[2] is not None])
        if len(vals) == 0:
            assert g not in got
            continue
        n, lo, hi = got[g]
        assert n == len(vals)
        assert np.isclose(lo, np.quantile(vals, 0.01), rtol=1e-12, atol=1e-12)
        assert np.isclose(hi, np.quantile(vals, 0.99), rtol=1e-12, atol=1e-12)


def test_group_rank_keeps_rows_of_a_null_group(spark):
    df = spark.createDataFrame([(None, 1, 2.0), (None, 2, 1.0), (1, 3, 1.0)],
                               "g long, id long, v double")
    got = {(r.id, r["rank"], r.group_size) for r in group_rank(df, ["g"], ["v", "id"]).collect()}
    assert got == {(2, 1, 2), (1, 2, 2), (3, 1, 1)}


def test_ntile_bucket_large_groups(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(5000):
        size = rng.randint(1, 10**9)
        pairs.append((size, rng.randint(1, size)))

    def bucket(size: int, r: int, n: int = 5) -> int:
        k = min(n, size)
        base, extra = divmod(size, k)
        big = extra * (base + 1)
        r0 = r - 1
        return r0 // (base + 1) + 1 if r0 < big else extra + (r0 - big) // base + 1

    df = spark.createDataFrame(pairs, "size long, r long")
    got = df.select("size", "r", ntile_bucket("r", "size", 5).alias("b")).collect()
    assert all(row.b == bucket(row.size, row.r) for row in got)
