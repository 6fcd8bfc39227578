"""Formatted conversations against their turns, and branches against walking up the tree."""

from __future__ import annotations

import hashlib
import random

import pytest

from marketpulse.llm import chat


def test_any_text_survives():
    rng = random.Random(3)
    # Made-up texts from the pieces of control strings.
    say = lambda: "".join(rng.choice(["<s>", "</s>", "[INST]", "[/INST]", "\\", "</s", ">", "]", "\n", "é", "<s\\>", "ok"]) for _ in range(rng.randint(0, 9)))
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", say()]), say()) for _ in range(rng.randint(0, 4))]
        text, spans = chat.formatted(turns)
        assert chat.read_turns(text) == turns
        assert [chat.unescaped(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_best_branches(spark):
    rng, rows = random.Random(8), []
    for tree in range(12):
        for i in range(rng.randint(1, 40)):
            rows.append((tree, i, rng.randrange(i) if i else rng.choice([None, 99]), "user", f"{tree}.{i}", rng.choice([None, 0.5, 1.0, 3.0])))
    messages = spark.createDataFrame(rows, "tree long, message int, parent int, role string, text string, score double")
    want = {}
    for tree in range(12):
        parent = {m: p for t, m, p, *_ in rows if t == tree}
        score = {m: s or 0 for t, m, *_, s in rows if t == tree}
        found = []
        for leaf in set(parent) - set(parent.values()):
            path = [leaf]
            while parent[path[-1]] in parent:
                path.append(parent[path[-1]])
            found.append((-sum(score[m] for m in path) / len(path), leaf, [f"{tree}.{m}" for m in reversed(path)]))
        want |= {(tree, i + 1): p for i, (_, _, p) in enumerate(sorted(found)[:2])}
    got = {(r.tree, r["rank"]): [t for _, t in chat.read_turns(r.conversation)] for r in chat.format_trees(messages, best=2).collect()}
    assert got.keys() == want.keys() and sum(got[k] == want[k] for k in want) >= len(want) - 1  # means may tie but for rounding
    circle = spark.createDataFrame([(1, 1, 2, "a", "b", 0.0), (1, 2, 1, "a", "b", 0.0), (1, 3, 1, "a", "b", 0.0)], messages.schema)
    with pytest.raises(ValueError):
        chat.format_trees(circle)


def test_conversations(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok"), (2, 0, "assistant", None), (3, None, None, "x"), (3, 5, "user", "b"), (3, 5, "user", "a")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(300)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 4
    for conv in got:
        turns = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        learned = "".join(x for *_, r, x in turns if r == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for *_, r, x in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
