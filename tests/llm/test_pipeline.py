"""The pipeline's stages, one by one, on odd rows and from end to end."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

import corpus_pipeline as pipeline


def test_masking_updates_the_character_count(spark, tables_root):
    # an invented credential
    docs = spark.createDataFrame([(1, "token: abcdef123", "en", "x", 16), (2, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = pipeline.mask_secrets(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, "[SECRET]", "en", "x", 8), (2, None, None, None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_run_gives_sequences_of_kept_documents(spark, tables_root, folder):
    found = pipeline.run(spark, str(tables_root / folder)).toPandas()
    assert len(found) and found["sequence_id"].is_unique
    assert (found["token_ids"].map(len) == 4 * found["length"]).all()
    assert (found.groupby("doc_id")["length"].sum() == found.groupby("doc_id")["doc_tokens"].first()).all()


def test_one_of_near_copies_stays_although_they_share_an_id(spark):
    """Made-up texts: two near copies under one id, one more under another, and a different text."""
    words = [f"word{i}" for i in range(400)]
    near = [" ".join(words), " ".join([*words[:-1], "end"]), " ".join(["start", *words[1:]])]
    rows = [(1, near[0]), (1, near[1]), (2, near[2]), (1, "something else " + " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    kept = [r.text for r in pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 2 and rows[3][1] in kept


def test_a_run_leaves_only_its_sequences_in_a_folder_for_each_length(spark, tables_root):
    found = pipeline.run(spark, str(tables_root / "sf0.001"))
    folder = Path(found.inputFiles()[0].removeprefix("file://")).parents[1]
    assert [f.name for f in folder.parent.iterdir() if f.is_dir()] == ["packing"]
    assert {f.name for f in folder.iterdir() if f.is_dir()} == {
        f"length={r.length}" for r in found.select("length").distinct().collect()}
    assert found.schema["length"].dataType.typeName() == "long"
