"""The string kernel against listing all subsequences, and held-out toxic texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketpulse.llm import toxicity
from marketpulse.llm.toxicity import DECAY, SPAN, ToxicityModel, kernel_vectors, norms


def plain_kernel(a, b):
    def weights(word):
        out = Counter()
        for i, j, k in combinations(range(len(word)), 3):
            if k - i < SPAN:
                out[word[i], word[j], word[k]] += DECAY ** (k - i + 1)
        return out

    x, y = weights(a), weights(b)
    return sum(n * y[u] for u, n in x.items()) / norms(np.array([len(a)]))[0] / norms(np.array([len(b)]))[0]


def test_kernel():
    rng = random.Random(1)
    words = [bytes([31, *(rng.randint(1, 3) for _ in range(rng.randint(0, 9)))]) for _ in range(30)]
    got = kernel_vectors(words)
    got = got @ got.T
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            assert got[i, j] == pytest.approx(plain_kernel(a, b), abs=1e-4)


def made_up_texts(n, seed):
    """Invented words; a third of the texts hold one of two mild insults, made up for this test to be found."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ra", "te", "mo", "li", "su", "ne", "ka"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.randint(3, 80))], int(i % 3 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["dunderhead", "nitwit"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_and_disguised_insults():
    rows = made_up_texts(600, 2)
    model = ToxicityModel([r[1] for r in rows], np.array([r[2] for r in rows]))
    test = made_up_texts(300, 3)
    found = model.scores([r[1] for r in test]) >= toxicity.TOXIC_SCORE
    assert (found == np.array([r[2] for r in test], bool)).mean() > 0.98
    assert (model.scores(["rate n i t w i t moli", "ka nit-wit", "DUNDERHEAD!", "dunderxhead su", "ne dun.der.head"]) >= toxicity.TOXIC_SCORE).all()
    alone = [model.scores([r[1]])[0] for r in test[:20]]
    np.testing.assert_allclose(model.scores([r[1] for r in test[:20]]), alone, rtol=1e-4)


def test_tables(spark, docs_of):
    rows = made_up_texts(90, 4)
    docs = docs_of([(i, t) for i, t, _ in rows] + [(100, None), (101, ""), (102, "12 .."), (None, "x"), (103, "mo ra " * 300_000)])
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(100, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    got = toxicity.scored(docs, toxicity.learn(docs, labels)).collect()
    assert len(got) == 95 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert [r.predicted for r in got if r.doc_id in (100, 101, 102, 103)] == [0] * 4
    assert toxicity.learn(docs, labels.limit(0)) is None
    assert {r.score for r in toxicity.scored(docs, None).collect()} == {0.0} and toxicity.scored(docs_of([]), None).collect() == []
