"""Held-out accuracy, normalised probabilities and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.llm import language_id
from marketpulse.llm.language_id import LanguageModels, character_grams, letter_table


def test_probabilities_sum_to_one():
    texts, letters = ["abra cadabra", "banana band", "cab dab"], letter_table()
    grams = np.concatenate([g for _, _, g in character_grams(texts, letters)])
    keys, counts = np.unique(grams, return_counts=True)
    models = LanguageModels(["x"], np.zeros(len(keys), int), keys, counts.astype(float))
    alphabet = np.array([0, *map(ord, "abrcdn")], np.uint64)
    for context in (0, ord("a"), ord("b") << 16 | ord("r"), ord("z")):
        p = np.exp(models.log_probabilities(np.uint64(context) << np.uint64(16) | alphabet))[:, 0]
        unseen = np.exp(models.log_probabilities(np.array([np.uint64(context) << np.uint64(16) | np.uint64(ord("q"))])))[0, 0]
        assert p.sum() + unseen == pytest.approx(1, abs=1e-5)


def test_scores_do_not_depend_on_neighbours():
    letters = letter_table()
    keys, counts = np.unique(np.concatenate([g for _, _, g in character_grams(["some words to learn from"], letters)]), return_counts=True)
    models = LanguageModels(["x"], np.zeros(len(keys), int), keys, counts.astype(float))
    texts = ["words", "a", None, "to some", "!!", "x"]
    alone = np.concatenate([models.cross_entropies([t]) for t in texts])
    np.testing.assert_allclose(models.cross_entropies(texts), alone, rtol=1e-5)


def test_held_out_accuracy(spark, sf001):
    got = language_id.document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    row = got.join(docs, "doc_id").where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.avg(F.col("accepted").cast("int")).alias("accepted")).first()
    assert row["right"] > 0.95 and row["accepted"] > 0.98


def test_language_with_a_single_document(spark, sf001, docs_of):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    dutch = "De kinderen spelen vandaag buiten in de tuin omdat het eindelijk mooi weer is geworden."
    foreign = ["Wczoraj wieczorem poszliśmy do kina, żeby obejrzeć nowy film o podróżach.", "Lapset leikkivät pihalla koko päivän ja tulivat illalla väsyneinä kotiin.",
               "Çocuklar bütün gün bahçede oynadı ve akşam yorgun argın eve döndüler.", "Вчера вечером мы пошли в кино смотреть новый фильм о путешествиях.",
               "xqzv kjwpf gqhx zzvbn wqkx jfpqz vxkcw qpzjh bvxq kzwjf"]
    one = spark.createDataFrame([(-1, dutch, "nl")], "doc_id long, text string, lang string")
    models = language_id.learn(docs.unionByName(one))
    assert "nl" in models.languages and np.isfinite(models.limits).all()
    got = {r.doc_id: r.accepted for r in language_id.scored(docs_of(list(enumerate([dutch, *foreign]))), models).collect()}
    assert got == {0: True} | dict.fromkeys(range(1, 6), False)


def test_odd_texts(spark, docs_of):
    docs = docs_of([(i, "the words of a text") for i in range(20)] + [(30, None), (31, ""), (32, "12 %% 3"), (None, "the text"), (33, "of text " * 200_000)])
    got = {r.doc_id: r for r in language_id.scored(docs, language_id.learn(docs)).collect()}
    assert [got[i].lang_pred for i in (30, 31, 32, None, 33)] == ["und", "und", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 25
    assert language_id.learn(docs.limit(0)) is None and language_id.scored(docs_of([]), None).collect() == []
    assert {r.doc_id for r in language_id.drop_unknown_languages(docs).collect()} >= {*range(20), None, 33}


def test_letters_beyond_the_basic_plane():
    letters = letter_table()
    keys, counts = np.unique(np.concatenate([g for _, _, g in character_grams(["some words"], letters)]), return_counts=True)
    models = LanguageModels(["x"], np.zeros(len(keys), int), keys, counts.astype(float))
    assert list(np.isnan(models.cross_entropies(["\U00020000", "\U00010000", "\U0001f600"])[:, 0])) == [False, False, True]
