"""Incremental quote ingestion and hourly bars.

Attempts of one request can land in different micro-batches, and a late
lower-numbered attempt changes the request's outcome.  The stream therefore
aggregates attempts by request: Spark's keyed state holds what decides each
one, and a micro-batch reads and updates only the requests it touches, however
many there are.  The store keeps one outcome version per (request, batch) and
its view takes the newest.  Hourly bars are recomputed for the windows whose
quotes changed.  Batches are keyed by ``batch_id``: a replay starts from the
same state and overwrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse import schemas
from marketpulse.operators import quotes
from marketpulse.session import allow_repeated_keys
from marketpulse.sinks import stores

OUTCOME_SCHEMA = T.StructType(list(schemas.QUOTE_OUTCOME.fields) + [
    T.StructField("decided_landed_at", T.TimestampType()),
    T.StructField("decided_payload_id", T.LongType()),
    T.StructField("first_fetched_at", T.TimestampType())])
BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("n_quotes", T.LongType()),
    T.StructField("_present", T.BooleanType())])


class QuoteStore:
    """Paths of the outcome versions and the bar versions under one root."""

    def __init__(self, root: str):
        self.outcomes = os.path.join(root, "quote_outcomes")
        self.bars = os.path.join(root, "quote_bars")
        self.compacted = os.path.join(root, "quote_outcomes_compacted")

    def outcome_rows(self, spark: SparkSession, upto_batch: int | None = None) -> DataFrame:
        """Outcome versions (with ``batch_id``) of the batches <= ``upto_batch`` (all when None).

        Read from the newest snapshot older than ``upto_batch`` plus the
        versions logged after it; superseded versions inside a snapshot are
        gone, which changes no current outcome.
        """
        snaps = [b for b in stores.snapshot_batches(spark, self.compacted)
                 if upto_batch is None or b < upto_batch]
        log = stores.read_log(spark, self.outcomes, OUTCOME_SCHEMA)
        if upto_batch is not None:
            log = log.where(F.col(stores.BATCH) <= int(upto_batch))
        if not snaps:
            return log
        full = T.StructType(list(OUTCOME_SCHEMA.fields) + [T.StructField(stores.BATCH, T.LongType())])
        snap = spark.read.schema(full).parquet(stores.snapshot_path(self.compacted, snaps[-1]))
        return snap.unionByName(log.where(F.col(stores.BATCH) > snaps[-1]))

    def current(self, rows: DataFrame) -> DataFrame:
        """The newest version of every request in ``rows``."""
        return stores.latest_by_key(rows, ["fetch_id"], [F.col(stores.BATCH)])

    def outcome_view(self, spark: SparkSession) -> DataFrame:
        """Current outcome of every request: its newest version."""
        return self.current(self.outcome_rows(spark)).drop(stores.BATCH)

    def compact(self, spark: SparkSession, upto_batch: int) -> bool:
        """Write each request's newest version over batches <= ``upto_batch`` as a snapshot.

        Returns False when that snapshot already exists; the log is kept.
        """
        rows = self.current(self.outcome_rows(spark, upto_batch))
        return stores.write_snapshot(spark, rows, self.compacted, upto_batch)

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """Stored snapshots: one row per request that succeeds."""
        ok = self.outcome_view(spark).where(F.col("error").isNull())
        return ok.select("fetch_id", "symbol", "bse_price", "nse_price", "timestamp", "last_updated")

    def store_view(self, spark: SparkSession) -> DataFrame:
        """The quote store keyed by (symbol, timestamp), last write winning."""
        return quotes.store_latest(self.outcome_view(spark))

    def bar_view(self, spark: SparkSession) -> DataFrame:
        log = stores.read_log(spark, self.bars, BAR_SCHEMA)
        latest = stores.latest_by_key(log, ["symbol", "window_start"], [F.col(stores.BATCH)])
        return latest.where("_present").drop("_present", stores.BATCH)


def _hour(ts):
    return F.date_trunc("hour", ts)


def store_outcomes(spark: SparkSession, outcomes: DataFrame, store: QuoteStore, batch_id: int,
                   with_bars: bool = False) -> None:
    """Store the new outcomes of the requests that a batch touched, and the bars that they change."""
    from marketpulse.plans.quotes import intraday_bars_frame
    stores.write_batch(outcomes.select(*[f.name for f in OUTCOME_SCHEMA.fields]), store.outcomes, batch_id)
    if not with_bars:
        return
    log = store.outcome_rows(spark, batch_id)
    # Hours whose bars may change: those of this batch's outcome versions and of
    # the versions they replace.
    mine = log.where(F.col(stores.BATCH) == batch_id).select("fetch_id")
    hours = (log.join(mine, "fetch_id", "left_semi").where(F.col("timestamp").isNotNull())
             .select("symbol", _hour(F.col("timestamp")).alias("window_start")).distinct())
    # Every request with a version in those hours, at its newest version.
    related = (log.withColumn("window_start", _hour(F.col("timestamp")))
               .join(hours, ["symbol", "window_start"], "left_semi").select("fetch_id").distinct())
    current = stores.latest_by_key(log.join(related, "fetch_id", "left_semi"), ["fetch_id"],
                                   [F.col(stores.BATCH)]).drop(stores.BATCH)
    view = quotes.store_latest(current)
    in_hours = (view.withColumn("window_start", _hour(F.col("timestamp")))
                .join(hours, ["symbol", "window_start"], "left_semi").drop("window_start"))
    bars = intraday_bars_frame(in_hours).withColumn("_present", F.lit(True))
    gone = (hours.join(bars.select("symbol", "window_start"), ["symbol", "window_start"], "left_anti")
            .select("symbol", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    *[F.lit(None).cast("double").alias(c) for c in ("open", "high", "low", "close")],
                    F.lit(0).cast("long").alias("n_quotes"), F.lit(False).alias("_present")))
    stores.write_batch(bars.unionByName(gone), store.bars, batch_id)


#: Keeps the state of all requests on the executors' disks, with changes saved to the checkpoint.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def streamed_outcomes(spark: SparkSession, source_glob: str, batch_size: dict) -> DataFrame:
    """Landed attempts as a stream of outcomes: each micro-batch gives those of the requests it touches."""
    allow_repeated_keys(spark)
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    source = spark.readStream.schema(schemas.QUOTE_PAYLOADS).options(**batch_size).parquet(source_glob)
    return quotes.resolve_outcomes(source)


def start_quote_stream(spark: SparkSession, source_glob: str, store_root: str, checkpoint: str,
                       with_bars: bool = False, batch_size: dict = stores.BATCH_SIZE,
                       compact_every: int = stores.COMPACT_EVERY):
    """Start the quote stream over landed attempt files; each micro-batch runs :func:`store_outcomes`.

    ``batch_size`` holds the file source's option for the size of a batch; the
    store is compacted after every ``compact_every`` batches.
    """
    store = QuoteStore(store_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store_outcomes(spark, batch, store, epoch_id, with_bars)
        stores.compact_when_due(spark, store, epoch_id, compact_every)

    return (streamed_outcomes(spark, source_glob, batch_size).writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_watermarked_bars(spark: SparkSession, source_glob: str, out_path: str, checkpoint: str,
                           watermark: str = "10 minutes", batch_size: dict = stores.BATCH_SIZE):
    """Hourly NSE bars from successful attempts, finalized by an event-time watermark.

    A payload delivered again is counted once.  Rows arriving after the watermark has passed are dropped;
    each window is written once, when the watermark closes it.
    """
    from marketpulse.functions.text import decimal_text_value, is_positive_decimal_text
    source = (spark.readStream.schema(schemas.QUOTE_PAYLOADS)
              .options(**batch_size).parquet(source_glob))
    body = F.col("body")
    nse = F.get_json_object(body, "$.currentPrice.NSE")
    ok = source.where((F.col("status_code") == 200) & is_positive_decimal_text(nse))
    bars = (ok.select("payload_id", "symbol", F.col("fetched_at").alias("ts"), decimal_text_value(nse).alias("nse"))
            .withWatermark("ts", watermark).dropDuplicates(["payload_id", "ts"])
            .groupBy("symbol", F.window("ts", "1 hour").alias("w"))
            .agg(F.min_by("nse", "ts").alias("open"), F.max("nse").alias("high"), F.min("nse").alias("low"),
                 F.max_by("nse", "ts").alias("close"), F.count(F.lit(1)).alias("n_quotes"))
            .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "open", "high", "low", "close", "n_quotes"))
    return (bars.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
