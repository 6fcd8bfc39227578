"""Near-duplicate groups against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from marketpulse.llm import simhash


def plain_fingerprint(text):
    words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", text or "")]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """prints: (doc_id, fingerprint) pairs."""
    left, out = dict(prints), {}
    while left:
        todo = [min(left)]
        first = todo[0]
        value = {first: left.pop(first)}
        while todo:
            now = value[todo.pop()]
            for i in [i for i, v in left.items() if bin(v ^ now).count("1") <= 3]:
                value[i] = left.pop(i)
                todo.append(i)
        out |= {i: first for i in value}
    return out


def made_up_texts(seed, n):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(["x", "É", "y"])
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(rng.choice(["Alpha", "beta", "gamma", "DELTA", "é"]) + str(rng.randrange(60))
                                  for _ in range(rng.choice([4, 40, 400]))))
    return texts


def test_components_equal_brute_force(docs_of):
    texts = made_up_texts(1, 300) + [None, "", " \t\n", "one", "One", "one two", "a" * 200_000, "w " * 100_000]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_of(rows)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows if i != len(rows) - 1]
    assert {i: got[i].fingerprint for i, _ in prints} == {i: f"{v:016x}" for i, v in prints}
    prints.append((len(rows) - 1, int(got[len(rows) - 1].fingerprint, 16)))
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


@pytest.mark.parametrize("clouds, sample", [(0, 100_000), (3, 100_000), (3, 100)])
def test_trees_lose_no_link(spark, monkeypatch, clouds, sample):
    monkeypatch.setattr(simhash, "TREE_SAMPLE", sample)  # a small sample gives large shards, which are split again
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**64, 3000, np.uint64)
    flips = lambda a, k: a ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (k, len(a))).astype(np.uint64), axis=0)
    points = np.unique(np.concatenate([points, flips(points[:500], 1), flips(points[500:900], 3),
                                       *(flips(np.repeat(points[i:i + 1], 700), 4) for i in range(clouds))]))
    df = spark.createDataFrame([(int(x),) for x in points.view(np.int64)], "fp long")
    roots = {r.node: r.root for r in simhash.component_roots(simhash.near_links(df, 3, shard_size=60)).collect()}
    close = np.bitwise_count(points[:, None] ^ points[None]) <= 3
    group = np.arange(len(points))
    while True:
        least = np.where(close, group[None], len(points)).min(axis=1)
        if (least == group).all():
            break
        group = least
    want = {}
    for i, g in enumerate(group):
        want.setdefault(g, set()).add(int(points.view(np.int64)[i]))
    found = {}
    for node, root in roots.items():
        found.setdefault(root, set()).add(node)
    assert sorted(map(sorted, found.values())) == sorted(sorted(v) for v in want.values() if len(v) > 1)


def test_empty_table_and_odd_rows(docs_of):
    assert simhash.near_duplicates(docs_of([])).collect() == []
    got = simhash.near_duplicates(docs_of([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (9, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (5, 5), (5, 5), (9, 9)]
    kept = simhash.drop_near_duplicates(docs_of([(1, "a b c d"), (2, "A b c d"), (3, "other words are here")]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert "fp" in kept.columns
