"""Targets against step-by-step sharing, and what the mix takes against its targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketpulse.llm.mixing import mixed, mixture


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full, left = {}, set(), 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        share = left / sum(weight[s] for s in rest) if rest else 0
        over = [s for s in rest if share * weight[s] > 2 * sizes[s]]
        if not over:
            return target | {s: share * weight[s] for s in rest}
        for s in over:
            full.add(s)
            target[s] = 2 * sizes[s]
            left -= target[s]


def test_mix(spark):
    rng = random.Random(6)
    rows = [(i, "w " * min(3000, int(rng.paretovariate(1) * 20)), rng.choice(["b", "b", "b", "b", "a", "é", "Z", None, "c"])) for i in range(6000)]
    rows += [(6001, None, "empty"), (6002, " \n", "empty"), (None, "a b", "a"), (5, "a b", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, got = plain_targets(sizes), mixture(docs).collect()
    assert len(got) == len(rows)
    source_of = {i: s for i, _, s in rows if i not in (5, None)}
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        if r.doc_id in source_of:
            s = source_of[r.doc_id]
            assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
            taken[s] = taken.get(s, 0) + r.taken
    for s, n in taken.items():
        assert abs(n - want[s]) <= 0.02 * want[s] + 3010
    assert sorted(map(str, got)) == sorted(map(str, mixture(docs.repartition(7)).collect()))


def test_columns_of_any_name_stay(docs_of):
    names = ["copy", "copies", "mixed_id", "document", "mix_copy", "size"]
    docs = docs_of([(i, "a b c") for i in range(100)]).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    got = mixed(docs).collect()
    assert 149 <= len(got) <= 151 and all(r[name] == f"{name}{r.doc_id}" for r in got for name in names)


def test_copies_and_empty_table(docs_of):
    docs = docs_of([(i, "a b c") for i in range(100)])
    assert 149 <= mixed(docs).count() <= 151 and mixed(docs).columns == docs.columns
    assert mixture(docs_of([])).collect() == []
