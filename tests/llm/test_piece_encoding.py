"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from marketpulse.llm.piece_encoding import Encoder, Vocabulary, decode, encoded, read_vocabulary, round_trip_digests

#: Made-up texts with odd characters, spaces and lengths.
TEXTS = ["Hello there,  world!\n", None, "", " ", "   ", "\U0001f600 naïve " + "x" * 5000, "a▁b ▁", "<0x0A> <s></s><unk>", "\t\r\n\0 é́",
         " " * 40 + "the" + " " * 17, "the " * 30_000, "the " * 30_000, "漢字かな交じり文 текст", "aaaaaaaaaaaaaaaa" * 50, "1234567890 3.14"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_equal_the_librarys(path, library):
    encoder, rng = Encoder(read_vocabulary(path)), random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = [t or "" for t in TEXTS]
    texts += ["".join(rng.choice("etaoins  rhld\nE.é0") for _ in range(rng.randint(0, 60))) for _ in range(20_000)]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(20_000)]
    for text, ids in zip(texts, library.encode(texts)):
        assert encoder.encode(text) == ids, text


def test_texts_equal_the_librarys(path, library):
    vocabulary, rng = read_vocabulary(path), random.Random(6)
    for _ in range(20_000):
        ids = [rng.choice((rng.randrange(259), rng.randrange(259, 32000))) for _ in range(rng.randint(0, 9))]
        assert decode(vocabulary, np.array(ids, int)) == library.decode(ids), ids


def test_small_vocabularies_equal_merging():
    rng = random.Random(7)
    for _ in range(300):
        pieces = list("ab")
        while len(pieces) < 12:  # each piece joins two earlier ones, as in training
            pieces.append(rng.choice(pieces) + rng.choice(pieces))
        pieces = list(dict.fromkeys(pieces))
        encoder = Encoder(Vocabulary({p: i for i, p in enumerate(pieces)}, {p: -i for i, p in enumerate(pieces)}, [], []))
        for _ in range(30):
            text = "".join(rng.choice("aabc") for _ in range(rng.randint(0, 20)))
            assert encoder.pieces(text) == encoder.merged(text), (text, pieces)


def test_table(docs_of, path, library):
    docs, vocabulary = docs_of([*enumerate(TEXTS), (0, TEXTS[0])]), read_vocabulary(path)
    ids = library.encode([t or "" for t in TEXTS])
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((r.doc_id, r.ids) for r in encoded(docs, vocabulary).collect()) == sorted([*enumerate(ids), (0, ids[0])])
    got = {tuple(r) for r in round_trip_digests(docs, vocabulary).collect()}
    assert got == {(i, len(x), sha(",".join(map(str, x))), sha(library.decode(x))) for i, x in enumerate(ids)}
    assert round_trip_digests(docs_of([]), vocabulary).collect() == []
