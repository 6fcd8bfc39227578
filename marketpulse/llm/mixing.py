"""Mixing sources to target weights by systematic sampling.

Each document of a source expects the same number of copies.  Their running total
along the source, plus one offset, crosses whole numbers, and each crossing emits a
copy.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.storage import sized, stored
from marketpulse.sources.tables import read_table

#: Weights of the sources in code point order, repeated as needed.
WEIGHTS = (5, 2, 1)
#: Words that the mix takes, as a share of all words.
TOTAL_SHARE = 1.5
#: The most copies of a source, and so of a document.
MAX_COPIES = 2
#: Documents that one task numbers.
DOCUMENTS_AT_ONCE = 20_000
WORD = r"[^\x20\x09-\x0D]+"
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  A source that would give more than ``max_copies`` times its words
    gives that much, and the others share the excess by weight.  The table of sources is small, so one
    task orders it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place))
               .withColumn("most", F.col("source_size") * float(max_copies)))
    # Fill sources from the one that is full first.  If those before a source are full, the others share
    # (total - full ones) / (their weights) for each unit of weight; the true share is the largest of these.
    by_filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.sum("most").over(by_filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    open_weight = F.sum("weight").over(by_filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(total_share)
    return (weighed.withColumn("share", (total - full) / open_weight)
            .withColumn("share", F.max("share").over(everything))
            .select("source", "source_size", F.greatest(F.lit(0.0), F.least("most", F.col("share") * F.col("weight"))).alias("target")))


def mixture(docs: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES,
            seed: int = SEED) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (its words), ``source_size`` and ``target`` (its
    source's words, all and wanted), ``copies`` and ``taken`` (``copies`` times ``size``).  A null text has size 0, a null
    source is one source, the last.  Rows that repeat an id count each by itself.  Reruns give the same.
    Documents are numbered from short to long within a source, so what is taken of each length is even.
    """
    sizes = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        # Lengths within a tenth of each other are numbered together.  Joins need a source that is never null.
        .withColumn("length_class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int"))
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "sizes")
    classes = stored(sizes.groupBy("key", "source", "length_class").agg(F.sum("size").alias("words"), F.count("*").alias("n")), "length-classes")
    targets = source_targets(classes.groupBy("key", "source").agg(F.sum("words").alias("source_size")).drop("key"), weights, total_share, max_copies)
    targets = targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    # A class of a large source is dealt over as many parts as it needs.
    parts = classes.select("key", "length_class", F.ceil(F.col("n") / DOCUMENTS_AT_ONCE).alias("parts"))
    dealt = sizes.join(sized(parts), ["key", "length_class"]).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("parts")))
    along = Window.partitionBy("key").orderBy("length_class", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (dealt.groupBy("key", "length_class", "part").agg(F.count("*").alias("n"))
              .withColumn("start", F.sum("n").over(along) - F.col("n")).drop("n").join(targets, "key"))
    within = Window.partitionBy("key", "length_class", "part").orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (dealt.withColumn("number", F.row_number().over(within)).join(sized(stored(starts, "starts")), ["key", "length_class", "part"])
            .withColumn("rate", rate).withColumn("offset", offset).withColumn("number", F.col("start") + F.col("number"))
            .withColumn("copies", F.floor(F.col("rate") * F.col("number") + F.col("offset"))
                        - F.floor(F.col("rate") * (F.col("number") - 1) + F.col("offset")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mixture(read_table(spark, data_dir, "documents"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken.

    Rows that repeat an id are taken as often as the first of them; rows without an id count as one id.
    """
    copies = stored(mixture(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0"), "mix")
    # The documents' own columns stay together, so none can clash with another.
    whole = docs.select(F.col("doc_id").cast("long").alias("mixed_id"), F.struct("*").alias("document"))
    return (whole.join(sized(copies), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("document.*"))
