"""Tables and model files that jobs of this package keep in the shared folder.

Everything goes to ``spark.checkpoint.dir``, so a lost executor loses no data
and lineage is cut at each written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import checkpoint_dir

#: Narrow tables (an id and a few numbers) of at most this many rows may be
#: broadcast.  Longer ones are joined by shuffling.
MAX_BROADCAST_ROWS = 500_000


def shipped(spark: SparkSession, value: object) -> Broadcast:
    """A broadcast of ``value`` that workers read with ``pickle.loads``, also where they cannot import this package."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run in the shared folder (only named; writers create it)."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the written table."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a written, narrow table for broadcast if its row count allows it.

    The count is exact and reads only file footers.  A longer table is joined by
    shuffling, with the same result.  It is marked for that: its ids can be packed into so small a
    file that Spark would broadcast millions of rows, more than a driver may hold.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def local_path(uri: str) -> str:
    """The path of a shared folder that every machine mounts."""
    path = uri.removeprefix("file://") if uri.startswith("file://") else uri.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"this job needs a shared folder that is mounted on every machine, not {uri}")
    return os.path.abspath(path)
