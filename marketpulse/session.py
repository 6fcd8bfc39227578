"""Session helpers: the settings every job in this package assumes."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings the jobs rely on.  Times are UTC throughout, AQE re-plans joins and
#: shuffle partition counts at run time, and skewed join partitions are split.
#: Of a key that a JSON object repeats, the last value counts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}

#: Rows of one Arrow batch.  Texts can be very long, so batches stay short.
ROWS_PER_BATCH = 500


def build_session(master: str | None = None, app_name: str = "marketpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime-changeable defaults on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, as JSON's grammar does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def short_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers that receive whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for job state and checkpoints that the cluster names.

    Read from ``spark.checkpoint.dir``.  Only a local session without one gets
    a fresh folder of its own; on a cluster the setting is required.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
    import tempfile
    value = tempfile.mkdtemp(prefix="marketpulse-state-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value
