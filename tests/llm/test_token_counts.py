"""The automaton against building the longest pieces one by one."""

from __future__ import annotations

import os
import random

from marketpulse.llm.token_counts import WORD_START, LongestMatch, read_pieces, token_counts


def plain_count(word, pieces):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        n += 1 if size else len(word[0].encode())
        word = word[max(1, size):]
    return n


def test_counts_equal_greedy_matching():
    rng = random.Random(2)
    for _ in range(200):
        pieces = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(12)}
        automaton = LongestMatch(list(pieces))
        for _ in range(50):
            word = "".join(rng.choice("abéc") for _ in range(rng.randint(0, 15)))
            assert automaton.count(word) == plain_count(word, pieces), (word, pieces)


def test_table(docs_of):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = set(read_pieces(path))
    texts = ["Hello there,  world!\n", None, "", "  ", "\U0001f600 naïve " + "x" * 5000, "the " * 30_000, "the " * 30_000]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(docs_of(list(enumerate(texts))), path).collect()}
    assert got == {i: (len((t or "").split()), sum(plain_count(WORD_START + w, pieces) for w in (t or "").split()))
                   for i, t in enumerate(texts)}
    assert token_counts(docs_of([]), path).collect() == []
