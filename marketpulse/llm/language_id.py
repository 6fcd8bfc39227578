"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of character 4-grams.  The models
share sorted arrays of n-grams, with one column for each language, so one search
scores a character in all languages.  The language with the lowest cross-entropy for
each character wins, and a text that fits no language as well as its own texts do is
rejected.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.storage import shipped, sized, stored
from marketpulse.llm.text_arrays import code_points, drawn
from marketpulse.session import short_batches
from marketpulse.sources.tables import read_table

ORDER = 4
#: Documents of each language from which its model is learned.
DOCUMENTS_PER_LANGUAGE = 1000
#: A text is rejected if its cross-entropy is this many times the highest of its language's own texts.
TOLERANCE = 1.25
#: A language with fewer texts kept apart has too few to set a limit of its own.
LEAST_APART = 5
#: Turns differences of cross-entropy (nats for each character) into a probability.
SHARPNESS = 10.0
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def character_grams(texts: list[str | None], letters: np.ndarray):
    """Yields the texts' indexes, the start of each, and its 4-grams packed in 64 bits.

    A letter takes 16 bits.  All between two words is one blank, 0, and so is all before a text.
    """
    for owners, starts, codes in code_points(texts):
        signs = np.where(letters[codes], np.maximum(codes & 0xFFFF, 1), 0).astype(np.uint64)
        keep = np.ones(len(signs), bool)
        keep[1:] = (signs[1:] != 0) | (signs[:-1] != 0)
        keep[starts] = True
        place = np.cumsum(keep) - 1
        signs, starts = signs[keep], place[starts]
        within = np.arange(len(signs)) - np.repeat(starts, np.diff(np.append(starts, len(signs))))
        grams = signs.copy()
        for back in range(1, ORDER):
            grams[back:] |= np.where(within[back:] >= back, signs[:-back], 0).astype(np.uint64) << np.uint64(16 * back)
        yield owners, starts, grams


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages over shared sorted arrays."""

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        """``grams`` are packed 4-grams with their ``counts`` in the texts of ``languages[language]``."""
        self.languages, self.letters = languages, letter_table()
        self.limits = np.full(len(languages), np.inf)
        tables = {}
        for order in range(ORDER, 0, -1):
            keys, at = np.unique(grams, return_inverse=True)
            table = np.zeros((len(keys), len(languages)))
            np.add.at(table, (at, language), counts)
            tables[order] = keys, table
            # A shorter n-gram counts the different characters before it.
            row, language = np.nonzero(table)
            grams, counts = keys[row] & np.uint64((1 << 16 * (order - 1)) - 1), np.ones(len(row))
        self.keys, self.logs, self.contexts, self.backoffs = {}, {}, {}, {}
        self.base = np.full(len(languages), -np.log(len(tables[1][0]) + 1))
        for order in range(1, ORDER + 1):
            keys, table = tables[order]
            once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)
            contexts, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, at, table)
            np.add.at(kinds, at, table > 0)
            seen = np.maximum(total, 1)
            backoff = np.where(total > 0, discount * kinds / seen, 1.0)
            lower = np.exp(self.log_probabilities(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
            self.keys[order], self.contexts[order], self.backoffs[order] = keys, contexts, np.log(backoff).astype(np.float32)
            self.logs[order] = np.log(np.maximum(table - discount, 0) / seen[at] + backoff[at] * lower).astype(np.float32)

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of each n-gram's last character after the others: a row for each n-gram, a column for each language."""
        if order == 0:
            return np.broadcast_to(self.base, (len(grams), len(self.languages)))
        at = np.minimum(np.searchsorted(self.keys[order], grams), len(self.keys[order]) - 1)
        found, new = self.logs[order][at], np.flatnonzero(self.keys[order][at] != grams)
        if len(new):
            context = grams[new] >> np.uint64(16)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            backoff = np.where((self.contexts[order][at] == context)[:, None], self.backoffs[order][at], 0)
            found[new] = backoff + self.log_probabilities(grams[new] & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        return found

    def cross_entropies(self, texts: list[str | None]) -> np.ndarray:
        """In nats for each character; a row for each text, NaN if it has no letter."""
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        letters = np.zeros(len(texts), bool)
        for owners, starts, grams in character_grams(texts, self.letters):
            np.add.at(total, owners, np.add.reduceat(self.log_probabilities(grams), starts, axis=0, dtype=np.float64))
            np.add.at(length, owners, np.diff(np.append(starts, len(grams))))
            np.logical_or.at(letters, owners, np.maximum.reduceat(grams & np.uint64(0xFFFF), starts) > 0)
        return np.where(letters[:, None], -total / np.maximum(length, 1)[:, None], np.nan)


def learn(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, seed: int = 11) -> LanguageModels | None:
    """Models of the languages in ``docs`` (``doc_id``, ``text``, ``lang``); None without a labelled text.

    They are learned from at most ``per_language`` documents of each language, so their size is bounded.
    Spark counts the n-grams.  About every fifth of these documents is kept apart to set the limits of rejection,
    but none of a language with fewer than five.  A language with too few kept apart gets the middle limit of the
    others: the model of a few texts gives unseen letters so much probability that it would take in foreign texts.
    """
    labelled = docs.select(F.col("doc_id").cast("long"), "lang").where("lang is not null")
    chosen = sized(stored(drawn(labelled, "lang", per_language, seed).select("doc_id", F.col("lang").alias("language")).dropDuplicates(["doc_id"]),
                          "labelled-documents"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(chosen, "doc_id")
    few = [row["language"] for row in chosen.groupBy("language").count().where("count < 5").collect()]
    apart = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)) == 0) & ~F.col("language").isin(few)

    def count(batches):
        letters = letter_table()
        for batch in batches:
            names = np.array(batch.column(0).to_pylist())
            for name in set(names):
                of_name = batch.column(1).filter(pa.array(names == name)).to_pylist()
                for _, _, grams in character_grams(of_name, letters):
                    keys, counts = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                                     ["language", "gram", "n"])

    short_batches(docs.sparkSession)
    found = (texts.where(~apart).select("language", "text").mapInArrow(count, "language string, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(found):
        return None
    languages = sorted(set(found["language"]))
    models = LanguageModels(languages, found["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(),
                            found["gram"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.float64))
    right = scored(texts.where(apart), models, "language").where("language = lang_pred").groupBy("language").agg(
        F.max("cross_entropy").alias("highest"), F.count("*").alias("n")).collect()
    own = {row["language"]: row["highest"] * TOLERANCE for row in right if row["n"] >= LEAST_APART}
    # Without any text to go by, a text must at least be likelier than letters drawn evenly.
    shared = np.median(list(own.values())) if own else max((row["highest"] * TOLERANCE for row in right), default=-models.base[0])
    models.limits = np.array([own.get(language, shared) for language in languages])
    return models


def scored(docs: DataFrame, models: LanguageModels | None, *more: str) -> DataFrame:
    """The language of every text.

    Returns one row per row of ``docs``: ``doc_id``, the columns named in ``more``, ``lang_pred``, ``score`` (its
    probability), ``cross_entropy`` and ``accepted``.  A null text, or one without a letter, gives ``und`` with
    score 0, no cross-entropy, and is not accepted; so does every text if ``models`` is None.
    """
    sent = shipped(docs.sparkSession, models)

    def of_batches(batches):
        models = pickle.loads(sent.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            if models is None or not texts:
                best, score, lowest, good = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan), np.zeros(len(texts), bool)
            else:
                entropy = models.cross_entropies(texts)
                known = ~np.isnan(entropy[:, 0])
                entropy = np.where(known[:, None], entropy, 0)
                at = entropy.argmin(axis=1)
                lowest = entropy[np.arange(len(at)), at]
                score = np.where(known, 1 / np.exp(-SHARPNESS * (entropy - lowest[:, None])).sum(axis=1), 0)
                best = [models.languages[i] if k else UNKNOWN for i, k in zip(at, known)]
                good = known & (lowest <= models.limits[at])
                lowest = np.where(known, lowest, np.nan)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(best, pa.string()), pa.array(score), pa.array(lowest, from_pandas=True), pa.array(good)],
                ["doc_id", *more, "lang_pred", "score", "cross_entropy", "accepted"])

    short_batches(docs.sparkSession)
    given = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *more)
    kinds = "".join(f"{name} {kind}, " for name, kind in given.dtypes[2:])
    return given.mapInArrow(of_batches, f"doc_id long, {kinds}lang_pred string, score double, cross_entropy double, accepted boolean")


def is_held_out(parts: int, part: int):
    """Whether a document is kept out of learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    return scored(docs, learn(docs.where(~is_held_out(4, 2)))).select(
        "doc_id", is_held_out(4, 2).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters or fit none of the languages named in ``docs``.

    Without any named language nothing can be told apart and all stay.
    """
    models = learn(docs)
    if models is None:
        return docs
    rejected = sized(stored(scored(docs, models).where("not accepted").select("doc_id").distinct(), "rejected"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
