"""Exact encoding of texts into the pieces of a merge-type (BPE) vocabulary, and back.

Such a vocabulary defines a text's pieces by merging neighbours, best merge first.  The same
pieces are found from left to right: an Aho-Corasick automaton gives the longest piece at each
place, and a piece may follow another only if merging the two's joined text gives these two again.
Where nothing fits, the search takes the last piece back and remembers the place as a failure,
so the work grows with the text's length, however long a word is.
"""

from __future__ import annotations

import hashlib
import os
import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import short_batches
from marketpulse.sources.tables import read_table

#: Stands for a space in pieces.
SPACE = "▁"
#: What an id that stands for no text is decoded to.
UNKNOWN = " ⁇ "
#: Spaces with the characters after them.  No piece goes on behind these.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words, and pairs of pieces, that a task remembers; words only up to the length.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 40


class Vocabulary(NamedTuple):
    """What encoding and decoding need of a vocabulary, in plain containers that any worker can read."""

    #: Ids and merge scores of the text pieces.
    ids: dict[str, int]
    scores: dict[str, float]
    #: The ids of the bytes 0 to 255, for characters that are no piece.
    byte_ids: list[int]
    #: The text of each id; bytes and control pieces have none.
    texts: list[str]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a merge-type sentencepiece model file with byte pieces, whose spaces only start words.

    The file must leave texts as they are but for a space put before them.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    texts = [""] * n
    for i in plain:
        texts[i] = names[i].replace(SPACE, " ")
    texts[model.unk_id()] = UNKNOWN
    found = Vocabulary({names[i]: i for i in plain}, {names[i]: model.get_score(i) for i in plain},
                       [i for i in range(n) if model.is_byte(i)], texts)
    if len(found.byte_ids) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in found.ids):
        raise ValueError(f"{path} has no piece for each byte, or pieces that span words")
    return found


class Encoder:
    """Finds the pieces of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.fits, self.known = vocabulary, {}, {}
        self.automaton = ahocorasick.Automaton()
        # Some pieces are never the result of merging their own text, and so never occur.
        pieces = {p for p in vocabulary.ids if len(p) == 1 or self.merged(p) == [p]}
        for piece in pieces:
            self.automaton.add_word(piece, piece)
        if pieces:
            self.automaton.make_automaton()
        #: The next shorter piece with which each piece starts, or its first character.
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 1, -1) if p[:k] in pieces), p[0]) for p in pieces if len(p) > 1}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the definition: the best merge first, of equal ones the leftmost."""
        parts, scores = list(text), self.vocabulary.scores
        while True:
            best, place = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return parts
            parts[place:place + 2] = [parts[place] + parts[place + 1]]

    def fit(self, left: str, right: str) -> bool:
        """Whether merging keeps the border between two pieces."""
        pair = left, right
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[pair] = self.merged(left + right) == [left, right]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, spaces already marked; a character that is no piece stands for itself."""
        longest = list(text)
        if len(self.automaton):
            for end, piece in self.automaton.iter(text):
                longest[end + 1 - len(piece)] = piece
        failed, found, at = bytearray(len(text) + 1), [], 0
        piece = longest[0] if text else ""
        while at < len(text):
            end = at + len(piece)
            if not failed[end] and (not found or self.fit(found[-1], piece)):
                found.append(piece)
                at = end
                piece = longest[at] if at < len(text) else ""
            elif len(piece) > 1:
                piece = self.shorter[piece]
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
        return found

    def word_ids(self, word: str) -> list[int]:
        ids, by_byte = self.vocabulary.ids, self.vocabulary.byte_ids
        found = []
        for piece in self.pieces(word):
            if piece in ids:
                found.append(ids[piece])
            else:
                found += [by_byte[b] for b in piece.encode()]
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of a text's pieces."""
        out, known = [], self.known
        for match in WORD.finditer(SPACE + text.replace(" ", SPACE) if text else ""):
            word = match[0]
            ids = known.get(word)
            if ids is None:
                ids = self.word_ids(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
            out += ids
        return out


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of ids.  Bytes that are no UTF-8 become U+FFFD each; the space put before a text is taken away."""
    texts, byte_of = vocabulary.texts, {k: i for i, k in enumerate(vocabulary.byte_ids)}
    is_byte = np.zeros(len(texts) + 1, bool)
    is_byte[vocabulary.byte_ids] = True
    cuts = np.flatnonzero(np.diff(is_byte[ids], prepend=False, append=False)).tolist()
    parts, at, ids = [], 0, ids.tolist()
    for start, stop in zip(cuts[::2], cuts[1::2]):
        parts += map(texts.__getitem__, ids[at:start])
        parts.append(re.sub("[\udc80-\udcff]", "�", bytes(map(byte_of.__getitem__, ids[start:stop])).decode("utf-8", "surrogateescape")))
        at = stop
    parts += map(texts.__getitem__, ids[at:])
    text, first = "".join(parts), next((i for i in ids if texts[i] or i in byte_of), None)
    return text[1:] if first is not None and texts[first].startswith(" ") and texts[first] != UNKNOWN else text


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The piece ids of every text: one row per row of ``docs`` with ``doc_id`` and ``ids``.

    Null and empty texts have no pieces.  Other columns are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tuple(vocabulary))  # a vocabulary file has a fixed size, whatever the corpus

    def of_batches(batches):
        encoder = Encoder(Vocabulary(*shared.value))
        for batch in batches:
            found = [np.array(encoder.encode(text or ""), np.int32) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    short_batches(spark)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encodes every text, decodes the ids again, and describes both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas) and ``decoded_sha256``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches):
        known = Vocabulary(*shared.value)
        names = [str(i) for i in range(len(known.texts))]
        for batch in batches:
            values, ends = batch.column(1).flatten().to_numpy(), np.cumsum([0, *batch.column(1).value_lengths().to_pylist()])
            texts = [values[a:b] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends), pa.int64()), pa.array([digest(",".join(map(names.__getitem__, t.tolist()))) for t in texts], pa.string()),
                 pa.array([digest(decode(known, t)) for t in texts], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded(docs, vocabulary).mapInArrow(read, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in the public 32k-piece vocabulary in ``TOKENIZER_DIR``, decoded again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip_digests(read_table(spark, data_dir, "documents"), read_vocabulary(path))
