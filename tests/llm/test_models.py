"""Trained models: accuracy on documents they have not seen, and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import functions as F

from factorfold.llm import licences as notices
from factorfold.llm.jobs import document_languages, document_quality
from factorfold.llm.language import BUCKETS, LanguageModel, language, trigrams
from factorfold.llm.language import train as train_languages
from factorfold.llm.neighbours import Tree, nearest
from factorfold.llm.quality import forward_backward
from tests.llm import plain

#: Short words of two made-up languages.
NORTH, SOUTH = "grim skol thorn vask drel hund".split(), "amoa lilua eiona ousa aela ioma".split()


def _prose(draw, words, n=40) -> str:
    return " ".join(draw.choices(words, k=n))


def test_marginals_match_the_sum_over_all_labellings():
    odds, stay = np.array([0.3, -1.2, 2.0, 0.1]), 0.7
    before, after = forward_backward(odds, np.array([4]), stay)
    labels = np.array(np.meshgrid(*[[0, 1]] * 4)).reshape(4, -1).T
    weight = np.exp(labels @ odds + stay * (labels[:, 1:] == labels[:, :-1]).sum(axis=1))
    want = [np.log(weight[labels[:, i] == 1].sum() / weight[labels[:, i] == 0].sum())
            for i in range(4)]
    np.testing.assert_allclose(odds + before + after, want)


def test_quality_tells_held_out_documents_apart(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    found = document_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    right = found["predicted"] == found["quality"]
    assert right[found["quality"] == 1].mean() > 0.95 and right[found["quality"] == 0].mean() > 0.8


def test_languages_of_held_out_documents(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).filter("held_out").join(docs, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.95


def test_shares_of_a_mixed_text_follow_its_parts(spark):
    draw = random.Random(1)
    rows = [(_prose(draw, NORTH), "n") for _ in range(20)] + [
        (_prose(draw, SOUTH), "s") for _ in range(20)] + [(None, "n"), ("grim", None)]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = _prose(draw, NORTH, 75) + " " + _prose(draw, SOUTH, 25)
    shares = model.shares([_prose(draw, NORTH), mixed, ""])
    np.testing.assert_allclose(shares, [[1, 0], [0.75, 0.25], [0, 0]], atol=0.03)


@pytest.fixture(scope="module")
def licence_rows(spark):
    draw = random.Random(2)
    texts = [_prose(draw, SOUTH + NORTH + ["the", "of", "and", "is", "this", "use", "software"])
             for _ in range(60)]
    texts[0] += "\nReleased under the terms of the MIT License (MIT)."
    texts[1] += "\nLicensed under the Apache License, Version 2.0 (the \"License\")"
    texts[2] += ("\nThis program is free software; you can redistribute it and/or modify it under "
                 "the terms of the GNU General Public License as published")
    return spark.createDataFrame([*enumerate([*texts, None, ""])], "doc_id long, text string")


def test_licence_notices_are_found_and_named(licence_rows):
    model = notices.train(licence_rows)
    found = {(r.doc_id, r.place): r.family for r in notices.licences(licence_rows, model).collect()}
    assert found == {(0, 1): "MIT", (1, 1): "Apache-2.0", (2, 1): "GPL"}
    assert notices.licences(licence_rows.filter("doc_id < 0"), model).isEmpty()


def test_all_paragraphs_without_a_licence_are_learned_from(spark):
    texts = [f"the harbour of town {i}" for i in range(3000)] + [
        "use this software\n\nand the other", "the software is free\n\nReleased under the MIT License", None, ""]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    known = notices._background(rows).agg(F.sum("n"), F.count("*"), F.count_distinct("half")).first()
    assert known[0] == 3003 and known[1] < 100 and known[2] == 2


def test_licence_weights_have_no_gaps(spark, licence_rows):
    """A table with gaps is kept as a sparse matrix, which each paragraph would search from end to end."""
    model = notices._fit(["MIT", "GPL"], notices._background(licence_rows)).stages[-1]
    assert isinstance(model.coefficientMatrix, DenseMatrix)
    assert 0 < model.numFeatures < notices.FEATURES


def test_notices_without_a_word_of_licensing_are_no_background(spark, licence_rows):
    notice = "Unauthorized copying of this file is strictly prohibited"
    wrapped = "This program is free software: you can redistribute it and/or modify"
    rows = licence_rows.union(spark.createDataFrame(
        [(100, notice), (101, wrapped)], "doc_id long, text string"))
    found = {(r.doc_id, r.place): r.family
             for r in notices.licences(rows, notices.train(rows)).collect()}
    assert found == {(0, 1): "MIT", (1, 1): "Apache-2.0", (2, 1): "GPL",
                     (100, 0): "proprietary", (101, 0): "unknown"}


def test_notices_across_lines_are_found_once_and_named(spark, licence_rows):
    headers = {
        "MIT": """# Copyright (c) 2020 The Authors
#
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:""",
        "BSD": """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
        "GPL": """
// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version."""}
    rows = spark.createDataFrame([*enumerate(headers.values())], "doc_id long, text string")
    found = notices.licences(rows, notices.train(licence_rows)).filter("place > 0").collect()
    assert sorted((r.doc_id, r.place, r.family) for r in found) == [
        (0, 2, "MIT"), (1, 1, "BSD"), (2, 1, "GPL")]


def test_pairs_of_words_are_those_that_stand_side_by_side(spark):
    text = "under the roof, released under the MIT License"
    row = spark.createDataFrame([(text,)], "text string").select(
        notices.words("text").alias("words")).select(notices._grams("words").alias("grams")).first()
    assert {g for g in row.grams if " " in g} == {
        "under the", "released under", "the mit", "mit license"}


def test_long_texts_have_the_same_shares_in_little_memory():
    """Made-up words of two languages, three of one for each of the other."""
    draw = random.Random(9)
    table = np.full((BUCKETS, 2), 0.5)
    for language, words in enumerate((NORTH, SOUTH)):
        np.add.at(table[:, language], trigrams([_prose(draw, words, 500)])[0], 1)
    model = LanguageModel(("north", "south"), np.log(table / table.sum(axis=0)).astype(np.float32))
    text = _prose(draw, NORTH * 3 + SOUTH, 5000).title() + " 12, Grim-skol \u00e9."
    np.testing.assert_allclose(model.shares_of_long(text), model.shares([text]), atol=1e-3)
    assert not model.shares_of_long("12 34 " * 9).any()

    long = text * 600  # 20 MB
    tracemalloc.start()
    shares = model.shares_of_long(long)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(shares, model.shares([text]), atol=1e-2)
    assert len(long) > 15_000_000 and peak < 100_000_000


def test_nearest_vectors_match_comparing_all(spark):
    draw = np.random.default_rng(4)
    table = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, size=(3000, 1))
    table[1500:1600] = table[0]  # ties: the smaller id is nearer
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24),
           (5020, []), (7, table[7].tolist())]
    rows = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(table)], *odd],
                                 "vec_id long, vector array<double>")
    found = nearest(rows, F.col("vec_id") % 20 == 0, k=20, tree_rows=500, query_rows=60,
                    pilot_rows=200).toPandas().sort_values(["query_id", "rank"])
    want = plain.nearest_rows(dict(enumerate(table)), list(range(0, 3000, 20)), 20)
    assert found.groupby("query_id").size().to_dict() == {q: 20 for q in want}
    hits = 0
    for query, part in found.groupby("query_id"):
        assert part["rank"].tolist() == list(range(1, 21)) and query not in set(part["vec_id"])
        hits += len(set(part["vec_id"]) & {i for i, _ in want[query]})
    assert hits >= 0.95 * 20 * len(want)
    assert found[found["query_id"] == 0]["vec_id"].tolist() == [i for i, _ in want[0]]


@pytest.mark.parametrize("floor", [-np.inf, 6.0, 14.0])
def test_a_tree_compares_each_leaf_once_and_ranks_equal_vectors_by_id(monkeypatch, floor):
    draw = np.random.default_rng(8)
    table = draw.normal(size=(700, 12))
    table[draw.permutation(700)[:90]] = table[5]  # equal vectors have equal scores wherever they lie
    ids = np.arange(700) // 2  # every id comes twice
    tree, compared, products = Tree(ids, table), [], Tree._products

    def counted(self, queries, near):
        compared.append(near.sum())
        return products(self, queries, near)

    monkeypatch.setattr(Tree, "_products", counted)
    monkeypatch.setattr("factorfold.llm.neighbours.CERTAINTY", 1.0)  # leave out no leaf that may hold a hit
    found, scores = tree.search(ids[:60], table[:60], np.full(60, floor), 10)
    assert len(compared) == 1 and compared[0] <= 60 * len(tree.leaves)
    for own, query, near, score in zip(ids[:60], table[:60], found, scores):
        every = sorted((-(vector * query).sum(), i) for i, vector in zip(ids.tolist(), table) if i != own)
        want = [(i, -s) for s, i in every if -s >= floor][:10]
        assert sorted(zip(near[near >= 0].tolist(), score[near >= 0].tolist())) == sorted(want)


def test_single_precision_vectors_move_as_they_are_and_score_in_double(spark):
    table = np.random.default_rng(3).normal(size=(300, 8)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, vector array<float>")
    ask = F.col("vec_id") % 50 == 0
    found = nearest(rows, ask, k=5, tree_rows=100, pilot_rows=100)
    assert "array<double>" not in found._jdf.queryExecution().optimizedPlan().toString()
    wide = nearest(rows.withColumn("vector", F.col("vector").cast("array<double>")), ask, k=5, tree_rows=100,
                   pilot_rows=100)
    assert sorted(found.collect()) == sorted(wide.collect())


def test_nearest_with_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in nearest(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert nearest(rows.filter("vec_id < 0"), F.col("vec_id") == 0).isEmpty()
