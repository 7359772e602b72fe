"""Tokenizer, packing and sharding: exact round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorfold.llm.bpe import Codec, decode, encode
from factorfold.llm.packing import piece_lengths
from factorfold.llm.sharding import assign_shards
from factorfold.llm.vocabulary import vocabulary_file
from tests.llm import plain


@pytest.fixture(scope="module")
def known():
    return plain.tokenizer()


def test_random_bytes_and_repeats_merge_as_the_library_merges_them(known):
    draw = np.random.default_rng(5)
    texts = ["".join(map(chr, draw.integers(32, 1200, n))) for n in draw.integers(0, 60, 200)]
    texts += [c * n for c in "ae =-\n" for n in range(1, 40)] + ["ab" * 900 + "c"]
    ids, counts = Codec(vocabulary_file()).encode(texts)
    got = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]


def test_piece_lengths_add_up():
    assert piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]
    assert piece_lengths(1) == [1]


def test_shards_are_even_whole_and_gapless_although_one_key_is_hot(spark):
    rows = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(
            F.xxhash64("id")).alias("key"),
        (F.col("id") % 100 + 1).alias("size"), F.lit("kept").alias("other"))
    found = assign_shards(rows, 16).toPandas()
    assert sorted(found["id"]) == list(range(30_000)) and (found["other"] == "kept").all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.05 * sizes.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
