"""Reading the landed tables.

Every table is one Parquet dataset under a data folder.  Timestamps are
written without a zone; they are read as UTC ``TIMESTAMP`` so that the session
time zone (UTC) applies to every date and hour derived from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.session import allow_repeated_keys


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table, with zone-less timestamps read as UTC."""
    df = spark.read.parquet(table_path(data_dir, name))
    return as_utc_timestamps(df)


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``TIMESTAMP_NTZ`` column to ``TIMESTAMP`` (session zone UTC)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select([F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c)
                      for c in df.columns])


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).feed_payloads``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        allow_repeated_keys(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
