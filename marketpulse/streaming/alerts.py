"""Alerts on prices that move soon after a story about a company arrives.

One stream reads feed polls and quote attempts.  Each micro-batch stores its stories and quotes, then
evaluates again those (story, symbol) pairs that they can change: new or changed stories, and stories
whose quotes before or after them changed.  Rows may land in any order, so a late quote or an earlier
occurrence of a story revises an alert or takes it back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse import schemas
from marketpulse.functions.text import decimal_text_value, is_positive_decimal_text
from marketpulse.operators import ordered, quotes
from marketpulse.sinks import stores
from marketpulse.streaming import news as news_ingest
from marketpulse.streaming import quotes as quote_ingest

#: How long after a story a move counts, in hours, and how large it must be.
HOURS = 1
MOVE = 0.02
PAIR = ["news_id", "symbol"]
EVALUATED_SCHEMA = T.StructType([
    T.StructField("news_id", T.StringType()), T.StructField("symbol", T.StringType()), T.StructField("first_seen", T.TimestampType()),
    T.StructField("base_ts", T.TimestampType()), T.StructField("base_price", T.DoubleType()),
    T.StructField("alert_ts", T.TimestampType()), T.StructField("alert_price", T.DoubleType())])


def mentioned(stories: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(``news_id``, ``symbol``, ``first_seen``) for each watch-list company that a story names."""
    companies = watchlist.select(F.col("news_ticker").alias("ticker"), "symbol")
    return (stories.select("news_id", "first_seen", F.explode("related_companies").alias("ticker"))
            .join(companies, "ticker").select(*PAIR, "first_seen"))


def evaluated(pairs: DataFrame, store: DataFrame, hours: int = HOURS, move: float = MOVE) -> DataFrame:
    """Each pair with the symbol's latest quote up to the story, and the first one after it that moved enough.

    ``store`` holds stored quotes (``symbol``, ``timestamp``, ``nse_price``, ``fetch_id``); only decimals above zero count.
    """
    prices = store.where(is_positive_decimal_text(F.col("nse_price"))).select(
        "symbol", F.col("timestamp").alias("base_ts"), "fetch_id", decimal_text_value(F.col("nse_price")).alias("base_price"))
    based = ordered.asof_latest(pairs, prices, ["symbol"], "first_seen", "base_ts", "fetch_id", ["base_ts", "base_price"])
    # Quotes meet the stories of their own and the hours just before, so a symbol's whole history never meets in one task.
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    later = prices.select("symbol", F.col("base_ts").alias("alert_ts"), F.col("base_price").alias("alert_price"), hour(F.col("base_ts")).alias("hour"))
    near = based.where("base_ts is not null").withColumn("hour", F.explode(F.sequence(hour(F.col("first_seen")), hour(F.col("first_seen")) + hours)))
    moved = (F.col("alert_ts") > F.col("first_seen")) & (F.col("alert_ts") <= F.col("first_seen") + F.make_interval(hours=F.lit(hours))) \
        & (F.abs(F.col("alert_price") / F.col("base_price") - 1) >= move)
    first = (near.join(later, ["symbol", "hour"]).where(moved).groupBy(*PAIR)
             .agg(F.min(F.struct("alert_ts", "alert_price")).alias("alert")).select(*PAIR, "alert.*"))
    return based.join(first, PAIR, "left").select(*[f.name for f in EVALUATED_SCHEMA.fields])


class AlertStore:
    """The news and quote stores under one root, and a log of evaluated (story, symbol) pairs."""

    def __init__(self, root: str):
        self.news, self.quotes = news_ingest.NewsStore(root), quote_ingest.QuoteStore(root)
        self.pairs = os.path.join(root, "news_move_pairs")
        self.compacted = os.path.join(root, "news_move_pairs_compacted")

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The newest evaluation of every pair, by the batches before ``before_batch`` (all when None)."""
        log = stores.read_log(spark, self.pairs, EVALUATED_SCHEMA, before_batch)
        snaps = [b for b in stores.snapshot_batches(spark, self.compacted) if before_batch is None or b < before_batch]
        if snaps:
            snap = spark.read.schema(log.schema).parquet(stores.snapshot_path(self.compacted, snaps[-1]))
            log = snap.unionByName(log.where(F.col(stores.BATCH) > snaps[-1]))
        return stores.latest_by_key(log, PAIR, [F.col(stores.BATCH)])

    def compact(self, spark: SparkSession, upto_batch: int) -> None:
        """Snapshots of all three stores, so that later batches read short logs."""
        self.news.compact(spark, upto_batch)
        self.quotes.compact(spark, upto_batch)
        stores.write_snapshot(spark, self.current(spark, upto_batch + 1), self.compacted, upto_batch)

    def view(self, spark: SparkSession) -> DataFrame:
        """The alerts as they stand."""
        return self.current(spark).where("alert_ts is not null").drop(stores.BATCH).withColumn(
            "change", F.col("alert_price") / F.col("base_price") - 1)


def refresh(spark: SparkSession, store: AlertStore, watchlist: DataFrame, batch_id: int) -> None:
    """Evaluate again the pairs that batch ``batch_id`` of the stories and quotes can change."""
    told = stores.read_log(spark, store.news.store, news_ingest.STORE_SCHEMA).where(F.col(stores.BATCH) == batch_id).select("news_id").distinct()
    stories = store.news.view(spark, before_batch=batch_id + 1).select("news_id", F.col("retrieved_at").alias("first_seen"), "related_companies")
    versions = store.quotes.outcome_rows(spark, batch_id)
    changed = versions.where(F.col(stores.BATCH) == batch_id).select("fetch_id")
    # Both a quote's new time and the one it had before may matter.
    spans = (versions.join(changed, "fetch_id", "left_semi").where("timestamp is not null")
             .groupBy("symbol").agg(F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")))
    before = store.current(spark, before_batch=batch_id).select(*PAIR, "base_ts")
    pairs = mentioned(stories, watchlist)
    retold = pairs.join(told, "news_id", "left_semi")
    requoted = (pairs.join(before, PAIR, "left").join(spans, "symbol")
                .where((F.col("first_seen") >= F.col("earliest") - F.make_interval(hours=F.lit(HOURS)))
                       & (F.col("base_ts").isNull() | (F.col("base_ts") <= F.col("latest")))).select(*PAIR, "first_seen"))
    touched = retold.unionByName(requoted).distinct()
    found = evaluated(touched, quotes.store_latest(store.quotes.current(versions)))
    # A story that no longer names a company has no alert for it.
    gone = before.join(told, "news_id", "left_semi").join(pairs, PAIR, "left_anti").select(
        *PAIR, *(F.lit(None).cast(f.dataType).alias(f.name) for f in EVALUATED_SCHEMA.fields[2:]))
    stores.write_batch(found.unionByName(gone), store.pairs, batch_id)


def start_alert_stream(spark: SparkSession, feed_glob: str, quote_glob: str, aliases: DataFrame, watchlist: DataFrame,
                       store_root: str, checkpoint: str, batch_size: dict = stores.BATCH_SIZE, compact_every: int = stores.COMPACT_EVERY):
    """Start the stream over landed feed polls and quote attempts; one checkpoint holds the progress on both."""
    store = AlertStore(store_root)
    outcomes = quote_ingest.streamed_outcomes(spark, quote_glob, batch_size)
    polls = spark.readStream.schema(schemas.FEED_PAYLOADS).options(**batch_size).parquet(feed_glob)
    quote, poll = F.struct(*outcomes.columns), F.struct(*polls.columns)
    both = outcomes.select(quote.alias("quote"), F.lit(None).cast(polls.select(poll).schema[0].dataType).alias("poll")).unionByName(
        polls.select(F.lit(None).cast(outcomes.select(quote).schema[0].dataType).alias("quote"), poll.alias("poll")))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            quote_ingest.store_outcomes(spark, batch.where("quote is not null").select("quote.*"), store.quotes, epoch_id)
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            news_ingest.ingest_batch(spark, batch.where("poll is not null").select("poll.*"), None, aliases, store.news, epoch_id, now)
        finally:
            batch.unpersist()
        refresh(spark, store, watchlist, epoch_id)
        stores.compact_when_due(spark, store, epoch_id, compact_every)

    return (both.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
