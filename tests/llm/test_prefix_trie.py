"""The trie against a plain one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from marketpulse.llm import prefix_trie as module
from marketpulse.llm.prefix_trie import node_digests, prefix_trie


def plain_nodes(turns, conversations=()):
    found = {c: [] for c in conversations}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        found.setdefault(c, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c, said in found.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
        ends.setdefault(tuple(said), []).append(c)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        below = children.get(p, [])
        leaves[p] = sum(leaves[c] for c in below) or 1
        saved[p] = sum(saved[c] for c in below) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("at_once", [7, 100_000])
def test_nodes(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "ROWS_AT_ONCE", at_once)
    monkeypatch.setattr(module, "IDS_AT_ONCE", at_once)
    rng = random.Random(4)
    turns = [(c, None if t == 0 and c % 3 else t, rng.choice(("user", "assistant", None, "")), rng.choice(("é", "yes", None, "")))
             for c in range(-20, 200) for t in range(rng.randint(0, 6))]
    turns += [(1000 + c, t, "user", f"hello {t}") for c in range(300) for t in range(3)]  # a large group of equal conversations
    turns += [(5000, t, "user", "again") for t in range(400)] + [(5001, t, "user", "again") for t in range(300)]  # long ones
    turns += [(6000, 1, "user", "twice"), (6000, 1, "user", "twice")]
    schema = "conv_id long, turn long, role string, text string, depth int"
    df = spark.createDataFrame([(*t, 1) for t in [*turns, (None, 1, "user", "nobody's")]], schema).repartition(5)
    ids = list(range(-20, 205))
    with_ids = node_digests(prefix_trie(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"))).collect()
    assert len(with_ids) == len(set(with_ids))
    assert {tuple(r) for r in with_ids} == plain_nodes(turns, ids)
    assert {tuple(r) for r in node_digests(prefix_trie(df)).collect()} == plain_nodes(turns)


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert node_digests(prefix_trie(none)).collect() == []
    ids = spark.createDataFrame([(3,), (2,)], "conv_id long")
    assert {tuple(r) for r in node_digests(prefix_trie(none, ids)).collect()} == plain_nodes([], [2, 3])
