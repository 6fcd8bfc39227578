"""Benchmark passages in a corpus, found through a positional inverted index.

The index stores where each benchmark word occurs in the corpus.  A passage is
looked up from its rarest word: that word's postings, shifted by its place in the
passage, are candidate starts, and the other words' postings confirm or drop them.
Everything here is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.storage import sized, stored
from marketpulse.sources.tables import read_table

WINDOW_WORDS = 10
#: Everything in ASCII but letters and digits parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands behind a document's last word in the index; it can't be a word itself.
END = "."


def _words(text: Column) -> Column:
    """A text's words as they are written; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text.cast("string"), SEPARATORS), ""), F.array().cast("array<string>"))


def _lowered(word: Column) -> Column:
    """A-Z lower-cased and no other letter."""
    ascii_only = F.length(word) == F.octet_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def passages(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``window_words`` words of each item, or all words of a shorter item.

    Columns: ``item_id`` as a string (null: empty), ``passage`` (a hash of its words), ``length``, ``words``.
    """
    words = F.transform(_words(F.col("text")), _lowered)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all_words") - window_words + 1))
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words.alias("all_words"))
            .where(F.size("all_words") > 0)
            .withColumn("words", F.explode(F.transform(starts, lambda i: F.slice("all_words", i, window_words))))
            .select("item_id", F.xxhash64("words").alias("passage"), F.size("words").alias("length"), "words"))


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings of the vocabulary's words: ``doc`` (a row's number), ``doc_id``, ``term``, ``place``.

    ``vocabulary`` has ``word`` and ``term``.  Each row of ``docs`` also has a posting of ``END`` whose
    ``place`` is its number of words.
    """
    # Rows are numbered before they are split into words.
    numbered = docs.select(F.monotonically_increasing_id().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = numbered.select("doc", "doc_id", F.posexplode(F.concat(_words(F.col("text")), F.array(F.lit(END)))).alias("place", "written"))
    return stored(tokens.withColumn("word", _lowered(F.col("written"))).join(sized(vocabulary), "word")
                  .select("doc", "doc_id", "term", "place"), "postings")


def _confirmed(found: DataFrame, terms: DataFrame, postings: DataFrame, slack: int) -> DataFrame:
    """The candidates of ``found`` that have all of the given words of their passage in place."""
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    wanted = (found.join(sized(stored(terms, "passage-terms")), "passage").withColumn("shift", shifts)
              .withColumn("place", F.col("start") + F.col("offset") + F.col("shift")))
    met = wanted.join(postings.select("doc", "term", "place"), ["doc", "term", "place"])
    if slack:
        met = met.dropDuplicates(["doc", "passage", "start", "rank"])
    return met.groupBy("doc", "passage", "start", "length", "wanted").agg(F.count("*").alias("met")).where("met = wanted").select(
        "doc", "passage", "start", "length")


def occurrences(postings: DataFrame, sought: DataFrame, slack: int = 0) -> DataFrame:
    """Where the passages ``sought`` occur: ``doc``, ``passage``, ``start``, ``length``.

    With ``slack`` 0 these are exact phrases.  Otherwise each word may stand up to ``slack`` words
    from its place as counted from the passage's rarest word.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    terms = (sought.dropDuplicates(["passage"]).select("passage", "length", F.posexplode("words").alias("offset", "word"))
             .withColumn("term", F.xxhash64("word")).join(sized(stored(counts, "term-counts")), "term"))
    by_rarity = Window.partitionBy("passage").orderBy("n", "term", "offset")
    terms = stored(terms.withColumn("rank", F.row_number().over(by_rarity))
                   .withColumn("present", F.count("*").over(Window.partitionBy("passage")))
                   .where("present = length").drop("word", "present", "n"), "passage-terms")
    rarest = sized(terms.where("rank = 1"))
    found = (postings.join(rarest, "term")
             .select("doc", "passage", (F.col("place") - F.col("offset")).alias("start"), "length").where(F.col("start") >= -slack))
    # The second rarest word drops nearly all candidates that aren't passages, before all words are looked up.
    second = terms.where("rank = 2")
    short = found.where("length = 1")
    pairs = _confirmed(found.where("length > 1"), second.select("passage", "term", "offset", "rank", F.lit(1).alias("wanted")),
                       postings.join(sized(second.select("term").distinct()), "term", "left_semi"), slack)
    pairs = stored(pairs, "candidates")
    rest = terms.where("rank > 2").select("passage", "term", "offset", "rank", (F.col("length") - 2).alias("wanted"))
    in_candidates = postings.join(sized(stored(pairs.select("doc").distinct(), "candidate-documents")), "doc", "left_semi")
    return short.unionByName(pairs.where("length = 2")).unionByName(
        _confirmed(pairs.where("length > 2"), rest, in_candidates, slack))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """How much of each document is made of passages of ``items`` (``item_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any passage),
    ``n_items`` (items with passages in it), ``items_sha256`` (of their sorted, comma-joined ids) and
    ``contaminated``.  Null and wordless texts have no words and no hits, wordless items occur nowhere, and
    repeated documents or items count each by itself, or once by id.  Other columns are not read.
    """
    sought = stored(passages(items, window_words), "passages")
    words = sought.select(F.explode("words").alias("word")).distinct().unionByName(
        docs.sparkSession.createDataFrame([(END,)], "word string"))
    postings = positional_index(docs, stored(words.withColumn("term", F.xxhash64("word")), "vocabulary"))
    is_end = F.col("term") == F.xxhash64(F.lit(END))
    found = stored(occurrences(postings.where(~is_end), sought, slack), "occurrences")
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    hits = (found.groupBy("doc", "start").agg(F.max(F.col("start") + F.col("length")).alias("stop"))
            .withColumn("covered", F.greatest("start", F.coalesce(F.max("stop").over(before), F.col("start"))))
            .groupBy("doc").agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.col("covered"))).alias("n_hit")))
    ids = (found.select("doc", "passage").distinct().join(sized(stored(sought.select("passage", "item_id").distinct(), "passage-items")), "passage")
           .groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("ids")))
    none = F.array().cast("array<string>")
    return (postings.where(is_end).select("doc", "doc_id", "place").join(hits, "doc", "left").join(ids, "doc", "left")
            .select("doc_id", F.col("place").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("ids", none)).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.coalesce("ids", none), ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    dropped = sized(stored(contamination(docs, items).where("contaminated").select("doc_id").distinct(), "contaminated"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
