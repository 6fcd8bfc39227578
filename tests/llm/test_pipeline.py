"""Each stage of the corpus pipeline on documents with one planted case of each kind."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    return ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]


@pytest.fixture
def folder(spark, tmp_path, words):
    items = [("item", " ".join(words[:30]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def plain(words, seed, n=200):
    return " ".join(random.Random(seed).choices(words[100:], k=n))


def run(spark, docs_of, folder, stage, rows):
    docs = docs_of(rows).withColumn("lang", F.when(F.col("doc_id") < 100, F.col("lang")))
    kept = STAGES[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted(r.doc_id for r in kept.collect())


def test_language(spark, docs_of, folder, words):
    rows = [(i, plain(words, i)) for i in range(60)] + [(100, None), (101, ""), (102, "12 !!"), (103, "\u0436\u0437\u0438 \u0449\u044b " * 50), (5, plain(words, 5))]
    assert run(spark, docs_of, folder, "language", rows) == sorted([*range(60), 5])


def test_exact_duplicates(spark, docs_of, folder, words):
    a, b = plain(words, 1), plain(words, 2)
    rows = [(1, a), (2, a.upper()), (3, b), (4, a + " "), (5, None), (6, ""), (7, a)]
    assert run(spark, docs_of, folder, "exact_duplicates", rows) == [3, 4, 6, 7]


def test_near_duplicates(spark, docs_of, folder, words):
    long = plain(words, 1, 5000)
    rows = [(1, long), (2, long + " end"), (3, plain(words, 3)), (4, plain(words, 4))]
    assert run(spark, docs_of, folder, "near_duplicates", rows) == [1, 3, 4]


def test_decontamination(spark, docs_of, folder, words):
    rows = [(1, plain(words, 1) + " " + " ".join(words[5:16]).upper() + " " + plain(words, 2)), (2, plain(words, 3) + " ".join(words[:9])), (3, None)]
    assert run(spark, docs_of, folder, "decontamination", rows) == [2, 3]


def test_all_stages(spark, docs_of, folder, words):
    rows = [(i, plain(words, i)) for i in range(100)]
    rows += [(200, rows[3][1]), (201, rows[4][1] + " " + " ".join(words[:30])), (202, None)]
    docs_of(rows).write.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in kept} == {200, *range(100)} - {3}
    assert 140 <= len(kept) <= 160  # the mix takes half as much again


def test_no_documents(spark, docs_of, folder):
    docs_of([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
