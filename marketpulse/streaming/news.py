"""Incremental news ingestion: each batch of feed polls is archived, stored and marked seen.

The same step serves a one-off poll job and every micro-batch of the feed
stream.  A batch's items are compared with the seen-set (the initial stored
ids plus every id stored by an earlier batch) and only new ids, or earlier
occurrences of stored ids, are written; only new ids are archived and counted.  Batches are keyed by ``batch_id``, so
a replayed micro-batch sees exactly what it saw the first time and overwrites
its own output; ids never expire, so no watermark applies.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse import schemas
from marketpulse.operators import feeds
from marketpulse.sinks import stores

#: Stored news rows keep the occurrence they came from, so an earlier
#: occurrence arriving late can replace them.
STORE_SCHEMA = T.StructType(list(schemas.NEWS.fields) + [
    T.StructField("payload_id", T.LongType()), T.StructField("item_pos", T.IntegerType())])
SEEN_SCHEMA = T.StructType([T.StructField("news_id", T.StringType()),
                            T.StructField("retrieved_at", T.TimestampType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("item_pos", T.IntegerType()),
    T.StructField("feed_ord", T.IntegerType()), T.StructField("reason", T.StringType()),
    T.StructField("link", T.StringType())])
#: What a run reports.
RUN_SCHEMA = T.StructType([T.StructField("new_items", T.LongType())])


class NewsStore:
    """Paths of the news store, its seen-set, the archive, the quarantine and the run reports under one root."""

    def __init__(self, root: str):
        self.root = root
        self.store = os.path.join(root, "news_store")
        self.seen = os.path.join(root, "seen_news")
        self.archive = os.path.join(root, "news_archive")
        self.quarantine = os.path.join(root, "feed_quarantine")
        self.runs = os.path.join(root, "news_runs")
        self.compacted = os.path.join(root, "news_store_compacted")

    def rows(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Stored rows of the batches before ``before_batch`` (all when None).

        They are read from the newest snapshot older than ``before_batch``
        plus the batches logged after it, so the read grows with the number
        of stories and the recent batches, not with every batch ever written.
        A replayed batch sees the same rows as its first run.
        """
        snaps = [b for b in stores.snapshot_batches(spark, self.compacted)
                 if before_batch is None or b < before_batch]
        log = stores.read_log(spark, self.store, STORE_SCHEMA, before_batch=before_batch)
        if not snaps:
            return log.drop(stores.BATCH)
        snap = spark.read.schema(STORE_SCHEMA).parquet(stores.snapshot_path(self.compacted, snaps[-1]))
        return snap.unionByName(log.where(F.col(stores.BATCH) > snaps[-1]).drop(stores.BATCH))

    def _earliest(self, rows: DataFrame) -> DataFrame:
        return stores.latest_by_key(rows, ["news_id"], [-F.col("payload_id"), -F.col("item_pos")])

    def view(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Current news rows: per news_id, the earliest occurrence any batch (before ``before_batch``) stored."""
        return self._earliest(self.rows(spark, before_batch)).select(*feeds.NEWS_COLUMNS)

    def compact(self, spark: SparkSession, upto_batch: int) -> bool:
        """Write the view over batches <= ``upto_batch`` (one row per story) as a snapshot.

        Later reads start from the newest snapshot; the batch log itself is
        kept.  Returns False when that snapshot already exists.
        """
        rows = self._earliest(self.rows(spark, before_batch=int(upto_batch) + 1))
        return stores.write_snapshot(spark, rows.select(*[f.name for f in STORE_SCHEMA.fields]),
                                     self.compacted, upto_batch)


def ingest_batch(spark: SparkSession, payloads: DataFrame, initial_seen: DataFrame | None,
                 aliases: DataFrame, store: NewsStore, batch_id: int,
                 ingestion_ts: dt.datetime) -> int:
    """Process one batch of feed polls; returns the number of new items.

    Order of writes: quarantine, archive, news store, seen-set.  The new items
    are materialized in the archive before the store they are checked against
    is written.
    """
    # The batch's items feed several writes; parse them once.
    contents = feeds.feed_contents(payloads).persist()
    try:
        return _ingest_items(spark, contents, initial_seen, aliases, store, batch_id, ingestion_ts)
    finally:
        contents.unpersist()


def _ingest_items(spark, contents, initial_seen, aliases, store, batch_id, ingestion_ts) -> int:
    stores.write_batch(feeds.quarantine_rows(contents), store.quarantine, batch_id)
    first = feeds.first_occurrences(feeds.valid_items(feeds.items_of(contents)))
    if initial_seen is not None:
        first = feeds.unseen(first, initial_seen)
    # Only the stored rows of this batch's ids are aggregated: the log is
    # semi-joined to the batch first, so the shuffle grows with the batch,
    # not with the store's history.
    logged = store.rows(spark, before_batch=batch_id).select("news_id", "payload_id", "item_pos")
    prior = (logged.join(first.select("news_id"), "news_id", "left_semi")
             .groupBy("news_id").agg(F.min(F.struct("payload_id", "item_pos")).alias("_prior")))
    fresh = (first.join(prior, "news_id", "left")
             .where(F.col("_prior").isNull() | (F.struct("payload_id", "item_pos") < F.col("_prior")))
             .withColumn("_new", F.col("_prior").isNull()))
    fields = [f.name for f in STORE_SCHEMA.fields]
    tagged = feeds.tag_items(fresh, aliases).select(*fields, "_new").persist()
    try:
        n = stores.append_archive(tagged.where("_new").drop("payload_id", "item_pos", "_new"), store.archive, ingestion_ts, batch_id)
        # An earlier occurrence that lands late replaces the stored row, but its story is archived already.
        stores.write_batch(tagged.select(*fields), store.store, batch_id)
        stores.write_batch(tagged.where("_new").select("news_id", "retrieved_at"), store.seen, batch_id)
        stores.write_batch(spark.createDataFrame([(n,)], RUN_SCHEMA), store.runs, batch_id)
        return n
    finally:
        tagged.unpersist()


def run_news_poll(spark: SparkSession, payloads: DataFrame, seen: DataFrame, aliases: DataFrame,
                  store_root: str, batch_id: int, ingestion_ts: dt.datetime) -> int:
    """One poll run over landed feed payloads; re-running the same input adds nothing."""
    return ingest_batch(spark, payloads, seen, aliases, NewsStore(store_root), batch_id, ingestion_ts)


def start_news_stream(spark: SparkSession, source_glob: str, seen: DataFrame | None, aliases: DataFrame,
                      store_root: str, checkpoint: str, clock=None, trigger_once_available: bool = True,
                      batch_size: dict = stores.BATCH_SIZE, compact_every: int = stores.COMPACT_EVERY):
    """Start the feed stream: each micro-batch runs :func:`ingest_batch` with its epoch as batch id.

    ``batch_size`` holds the file source's option for the size of a batch; the
    store is compacted after every ``compact_every`` batches.
    """
    store = NewsStore(store_root)
    source = (spark.readStream.schema(schemas.FEED_PAYLOADS)
              .options(**batch_size).parquet(source_glob))
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(spark, batch, seen, aliases, store, epoch_id, now())
        stores.compact_when_due(spark, store, epoch_id, compact_every)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once_available else writer
    return writer.start()
