"""The corpus pipeline: from raw documents to a training mix.

Each stage reads what the stage before it kept, and its result is written before the
next stage starts, so a stage that fails can be run again by itself.  A stage keeps or drops
whole rows with all their columns, whatever their names; only the mix repeats rows.

Null, empty and wordless texts are in no language, so they go in the first stage, unless no
document names its language and all stay.  Null and empty texts then count as equal.  Of equal texts the row with
the largest id stays, of near copies the one with the smallest.  Rows that repeat an id stay or go
together, and rows without one are never dropped for being a copy of another.  A null source is one
source.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.llm.decontamination import drop_contaminated
from marketpulse.llm.exact_dedup import drop_exact_duplicates
from marketpulse.llm.language_id import drop_unknown_languages
from marketpulse.llm.mixing import mixed
from marketpulse.llm.simhash import drop_near_duplicates
from marketpulse.llm.storage import stored
from marketpulse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages."""
    return drop_unknown_languages(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", keep_one_of_equal_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_clean_of_benchmark),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
