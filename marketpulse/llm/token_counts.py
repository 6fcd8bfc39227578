"""Token counts by an automaton that finds longest matches in linear time.

The vocabulary's trie gets a failure link for each node and the number of pieces
that following it completes.  One pass over a word's characters then counts its
greedy longest-match pieces without building them.
"""

from __future__ import annotations

import os
import pickle

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.storage import shipped
from marketpulse.session import short_batches
from marketpulse.sources.tables import read_table

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
#: Words of at most so many characters are remembered, and at most so many of them.
REMEMBERED_LENGTH = 40
REMEMBERED_WORDS = 500_000
#: Characters are below this number, so a node and a character fit one key.
CHARACTERS = 0x110000


def read_pieces(path: str) -> list[str]:
    """The text pieces of a sentencepiece model file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class LongestMatch:
    """Counts greedy longest-match pieces.

    A character that is no piece counts as one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: list[str]):
        self.child: dict[int, int] = {}
        self.fail, self.popped, ends = [0], [0], [0]
        order = []
        for piece in sorted(set(pieces), key=len):
            node = 0
            for depth, char in enumerate(piece):
                key = node * CHARACTERS + ord(char)
                if key not in self.child:
                    self.child[key] = len(self.fail)
                    self.fail.append(0)
                    self.popped.append(0)
                    # A first character is always matched, if need be by its bytes.
                    ends.append(0 if depth else len(char.encode("utf-8")))
                    order.append((depth, node, char))
                node = self.child[key]
            ends[node] = 1
        for depth, parent, char in sorted(order, key=lambda x: x[0]):
            node = self.child[parent * CHARACTERS + ord(char)]
            if ends[node]:
                self.popped[node] = ends[node]  # the whole string is a piece; the next match starts afresh
            else:
                at, popped = self.fail[parent], self.popped[parent]
                while (key := at * CHARACTERS + ord(char)) not in self.child and at:
                    at, popped = self.fail[at], popped + self.popped[at]
                if key in self.child:
                    self.fail[node], self.popped[node] = self.child[key], popped
                else:
                    self.popped[node] = popped + len(char.encode("utf-8"))

    def count(self, word: str) -> int:
        child, node, n = self.child, 0, 0
        for char in word:
            while (key := node * CHARACTERS + ord(char)) not in child and node:
                n, node = n + self.popped[node], self.fail[node]
            if key in child:
                node = child[key]
            else:
                n += len(char.encode("utf-8"))
        while node:
            n, node = n + self.popped[node], self.fail[node]
        return n


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy word-piece tokens of every text.

    ``vocabulary`` is the path of a sentencepiece model file on the machine that plans the job.
    White space parts words, and a word starts with the vocabulary's word mark.  Returns one row
    per row of ``docs``: ``doc_id``, ``n_chars``, ``n_words`` and ``n_tokens``; all are 0 for
    null, empty and blank texts (``n_chars`` counts blanks).  Other columns are not read.
    """
    spark = docs.sparkSession
    # A vocabulary file has a fixed size, whatever the corpus.
    automaton = shipped(spark, LongestMatch(read_pieces(vocabulary)))

    def of_batches(batches):
        count, known = pickle.loads(automaton.value).count, {}
        for batch in batches:
            chars, words, tokens = [], [], []
            for text in batch.column(1).to_pylist():
                found, total = (text or "").split(), 0
                for word in found:
                    n = known.get(word)
                    if n is None:
                        n = count(WORD_START + word)
                        if len(word) <= REMEMBERED_LENGTH:
                            known[word] = n
                    total += n
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                chars.append(len(text or ""))
                words.append(len(found))
                tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (chars, words, tokens))],
                                             ["doc_id", "n_chars", "n_words", "n_tokens"])

    short_batches(spark)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, n_chars long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the public 32k-piece vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
