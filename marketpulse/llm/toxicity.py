"""Toxic texts by a subsequence string kernel and a support vector machine.

The kernel compares two words by the three-letter subsequences they share, and a
subsequence counts less the more letters lie in between, so an insult with inserted or
missing letters is still near to the insult.  Landmark words (Nystroem's method) turn
the kernel into a linear machine, whose weights fold into one weight for each
subsequence: a text is scored in one pass over its letters.
"""

from __future__ import annotations

import pickle
import unicodedata
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.language_id import is_held_out
from marketpulse.llm.storage import shipped, sized, stored
from marketpulse.llm.text_arrays import code_points, drawn
from marketpulse.session import short_batches
from marketpulse.sources.tables import read_table

#: Labelled documents of each label from which the machine is learned.
DOCUMENTS_PER_LABEL = 1500
LANDMARKS = 400
#: A subsequence of three letters spans at most so many letters, and each letter of its span counts so much.
SPAN = 5
DECAY = 0.6
#: Rounds of choosing each toxic document's most telling word and learning again.
ROUNDS = 6
#: Letters are 1 to 30; 31 stands before a word, so that beginnings differ from middles.
LETTERS = 32
START = 31
TOXIC_SCORE = 0.7
#: Last letter first: distances of the two earlier letters of a subsequence.
GAPS = [(near, far) for near, far in combinations(range(1, SPAN), 2)]


def letter_codes() -> np.ndarray:
    """1 to 26 for Latin letters without their accents, 27 to 30 for other letters, 0 for no letter."""
    codes = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        if (char := chr(i)).isalpha():
            base = unicodedata.normalize("NFD", char)[0].lower() if i < 0x2000 else char
            codes[i] = ord(base) - 96 if "a" <= base <= "z" else 27 + i % 4
    return codes


def blank_table() -> np.ndarray:
    return np.fromiter((chr(i).isspace() for i in range(0x110000)), bool, 0x110000)


def spelled(texts: list[str | None], codes: np.ndarray, blanks: np.ndarray):
    """Yields the letters of all words, where each word starts, and the index of its text.

    Every word begins with ``START``, and every text has a word, if need be an empty one.  Signs and digits
    inside a word are dropped.  Single letters that follow each other are one word, so an insult whose letters
    are set apart comes together again.
    """
    for owners, starts, points in code_points(texts):
        letters = np.where(blanks[points], np.uint8(START), codes[points])
        text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(points))))
        keep = letters > 0
        for least, most in ((0, 0), (1, 1)):  # first empty words go, then breaks between single letters
            letters, text = letters[keep], text[keep]
            at = np.flatnonzero(letters == START)
            lengths = np.diff(np.append(at, len(letters))) - 1
            gone = (text[at[1:]] == text[at[:-1]]) & (lengths[1:] == most) & ((lengths[:-1] == most) | (least == 0))
            keep = np.ones(len(letters), bool)
            keep[at[1:][gone]] = False
        letters, text = letters[keep], text[keep]
        at = np.flatnonzero(letters == START)
        yield letters, at, owners[text[at]]


def subsequences(letters: np.ndarray, starts: np.ndarray):
    """For each pair of gaps: the last letters' places, the subsequences' numbers, and their weight."""
    letters = letters.astype(np.int32)
    within = np.arange(len(letters)) - np.repeat(starts, np.diff(np.append(starts, len(letters))))
    for near, far in GAPS:
        last = np.flatnonzero(within >= far)
        yield last, (letters[last - far] * LETTERS + letters[last - near]) * LETTERS + letters[last], DECAY ** (far + 1)


def norms(lengths: np.ndarray) -> np.ndarray:
    """By which a word's kernel values are divided; it depends on the word's length alone."""
    return np.sqrt(DECAY ** 6 + sum(np.maximum(0, lengths - far) * DECAY ** (2 * far + 2) for _, far in GAPS))


def word_scores(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of each word's subsequence weights over its norm."""
    total = np.zeros(len(letters), np.float32)
    for last, numbers, weight in subsequences(letters, starts):
        total[last] += weight * weights[numbers]
    return np.add.reduceat(total, starts) / norms(np.diff(np.append(starts, len(letters))))


def kernel_vectors(words: list[bytes]) -> np.ndarray:
    """The words in the space of all subsequences, so that their products are kernel values."""
    letters, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    owner, out = np.repeat(np.arange(len(words)), lengths), np.zeros((len(words), LETTERS ** 3), np.float32)
    for last, numbers, weight in subsequences(letters, starts):
        np.add.at(out, (owner[last], numbers), weight)
    return out / norms(lengths)[:, None]


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the constant.

    Both labels weigh the same in total.  Newton steps solve it exactly.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    share = cost * len(y) / 2 / np.where(y > 0, (y > 0).sum(), (y < 0).sum())
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * share[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + np.eye(len(w)), part.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class ToxicityModel:
    """One weight for each subsequence, and the document score at which texts count as toxic."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.codes, self.blanks = letter_codes(), blank_table()
        groups = list(spelled(texts, self.codes, self.blanks))
        # The first weights compare how often subsequences occur in toxic and in other texts.
        counts = np.ones((2, LETTERS ** 3))
        for letters, starts, owners in groups:
            label = np.repeat(toxic[owners], np.diff(np.append(starts, len(letters))))
            for last, numbers, _ in subsequences(letters, starts):
                for side in (0, 1):
                    counts[side] += np.bincount(numbers[label[last] == side], minlength=LETTERS ** 3)
        share = counts / counts.sum(axis=1, keepdims=True)
        self.weights, self.constant = np.log(share[1] / share[0]).astype(np.float32), 0.0
        random = np.random.default_rng(5)
        for _ in range(ROUNDS):
            telling = self._telling_words(groups, len(texts))
            bad = [w for w, is_toxic in zip(telling, toxic) if is_toxic and len(w) > 3]
            good = [w for w, is_toxic in zip(telling, toxic) if not is_toxic and len(w) > 1]
            for letters, starts, owners in groups:  # ordinary words besides the most suspicious ones
                clean = np.flatnonzero(toxic[owners] == 0)
                ends = np.append(starts, len(letters))
                good += [letters[ends[i]:ends[i + 1]].tobytes() for i in random.choice(clean, min(len(clean), 200), replace=False)]
            if not bad or not good:
                break
            self._learn(sorted(bad), sorted(good), random)
        highest = self.highest(texts)
        order = np.sort(highest)
        cuts = (order[1:] + order[:-1]) / 2
        right = [(highest[toxic == 1] > c).mean() - 2 * (highest[toxic == 0] > c).mean() for c in cuts]
        best = np.flatnonzero(np.isclose(right, max(right)))
        self.cut = cuts[best].mean() if len(best) else 0.0
        self.spread = max(1e-3, highest.std() / 4)

    def _telling_words(self, groups, n: int) -> list[bytes]:
        best, words = np.full(n, -np.inf), [b""] * n
        for letters, starts, owners in groups:
            scores, ends = word_scores(letters, starts, self.weights), np.append(starts, len(letters))
            first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            tops = np.maximum.reduceat(scores, first)
            for i in np.flatnonzero(scores == np.repeat(tops, np.diff(np.append(first, len(owners))))):
                if scores[i] > best[owners[i]]:
                    best[owners[i]], words[owners[i]] = scores[i], letters[ends[i]:ends[i + 1]].tobytes()
        return words

    def _learn(self, bad: list[bytes], good: list[bytes], random) -> None:
        pick = lambda words: list(random.choice(np.array(sorted(set(words)), object), min(len(set(words)), LANDMARKS // 2), replace=False))
        landmarks = kernel_vectors(pick(bad) + pick(good))
        values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
        strong = values > 1e-4 * values[-1]
        whiten = vectors[:, strong] / np.sqrt(values[strong])
        words = bad + good
        x = np.vstack([kernel_vectors(words[i:i + 500]) @ landmarks.T for i in range(0, len(words), 500)]) @ whiten
        w = fit_machine(x.astype(np.float64), np.repeat([1.0, -1.0], [len(bad), len(good)]))
        self.weights, self.constant = ((whiten @ w[:-1]) @ landmarks).astype(np.float32), float(w[-1])

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """The score of each text's most toxic word."""
        out = np.full(len(texts), -np.inf)
        for letters, starts, owners in spelled(texts, self.codes, self.blanks):
            np.maximum.at(out, owners, word_scores(letters, starts, self.weights) + self.constant)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1; ``TOXIC_SCORE`` at the best cut between the labels."""
        shifted = (self.highest(texts) - self.cut) / self.spread + np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL, seed: int = 13) -> ToxicityModel | None:
    """A model of ``labels`` (``doc_id``, ``toxic``) over the texts of ``docs``; None unless both labels occur.

    It is learned from at most ``per_label`` documents of each label.  The words of a sentence carry its document's
    label; which of them makes a toxic document toxic is found while learning.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    with_text = docs.select(F.col("doc_id").cast("long")).where("text is not null")
    chosen = stored(drawn(known.join(with_text, "doc_id", "left_semi"), "label", per_label, seed).dropDuplicates(["doc_id"]), "labelled")
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null").join(
        sized(chosen), "doc_id").select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"])
    if found["label"].nunique() < 2:
        return None
    return ToxicityModel(list(found["text"]), found["label"].to_numpy())


def scored(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` for every row of ``docs``.

    Null, empty and wordless texts score as a text with one empty word.  Without a model every score is 0.
    """
    sent = shipped(docs.sparkSession, model)

    def of_batches(batches):
        model = pickle.loads(sent.value)
        for batch in batches:
            found = np.zeros(len(batch)) if model is None else model.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= TOXIC_SCORE).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    short_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of_batches, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return scored(docs, learn(docs, labels.where(~is_held_out(3, 1)))).select(
        "doc_id", is_held_out(3, 1).alias("held_out"), "score", "predicted")
