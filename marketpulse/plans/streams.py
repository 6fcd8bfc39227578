"""Stream jobs, each run to completion over the landed tables of a folder.

Every function starts its Structured Streaming query with an
``availableNow`` trigger over the landed payload files, waits for it to
drain, and returns the resulting table.  State and outputs go to a fresh run
folder under the session's checkpoint folder, so every call starts clean;
re-starting the same query on the same folder resumes from its checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import ordered
from marketpulse.sinks import stores
from marketpulse.sources.tables import Tables
from marketpulse.streaming import alerts
from marketpulse.streaming import news as news_stream_mod
from marketpulse.streaming import quotes as quote_stream_mod


def source_glob(data_dir: str, name: str) -> str:
    """File pattern a stream reads a landed table from (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet*")


def _run_folder(spark: SparkSession, name: str) -> str:
    return stores.job_folder(spark, name, uuid.uuid4().hex)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_news_stream(spark: SparkSession, data_dir: str, root: str, use_seen: bool = True):
    t = Tables(spark, data_dir)
    seen = t.seen_news if use_seen else None
    q = news_stream_mod.start_news_stream(spark, source_glob(data_dir, "feed_payloads"), seen, t.aliases,
                                          root, os.path.join(root, "_checkpoint"))
    _drain(q)
    return news_stream_mod.NewsStore(root)


def news_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed polls ingested as a stream; each news item stored once, tagged."""
    store = run_news_stream(spark, data_dir, _run_folder(spark, "news_stream"))
    return store.view(spark)


def run_quote_stream(spark: SparkSession, data_dir: str, root: str, with_bars: bool = False):
    q = quote_stream_mod.start_quote_stream(spark, source_glob(data_dir, "quote_payloads"), root,
                                            os.path.join(root, "_checkpoint"), with_bars=with_bars)
    _drain(q)
    return quote_stream_mod.QuoteStore(root)


def quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote attempts ingested as a stream; one stored snapshot per successful request."""
    return run_quote_stream(spark, data_dir, _run_folder(spark, "quote_stream")).snapshots(spark)


def quote_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly NSE bars maintained from the quote stream, late rows included."""
    store = run_quote_stream(spark, data_dir, _run_folder(spark, "quote_bars_stream"), with_bars=True)
    return store.bar_view(spark)


def quote_bars_stream_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly NSE bars finalized by a ten-minute watermark; later arrivals are dropped."""
    root = _run_folder(spark, "quote_bars_watermarked")
    out = os.path.join(root, "bars")
    q = quote_stream_mod.start_watermarked_bars(spark, source_glob(data_dir, "quote_payloads"), out,
                                                os.path.join(root, "_checkpoint"))
    _drain(q)
    if not stores.path_exists(spark, out):
        return spark.createDataFrame([], _BARS_OUT)
    return spark.read.schema(_BARS_OUT).parquet(out)


_BARS_OUT = "symbol string, window_start timestamp, window_end timestamp, open double, high double, " \
            "low double, close double, n_quotes bigint"


def stream_stories(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct stories (seen-set ignored) kept by the feed stream, with ``first_seen``."""
    store = run_news_stream(spark, data_dir, _run_folder(spark, name), use_seen=False)
    return store.view(spark).withColumn("first_seen", F.col("retrieved_at"))


#: Largest gap, in seconds, between consecutive stories of one burst.
SESSION_GAP_S = 30 * 60


def burst_sessions(stories: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per ticker, maximal runs of stories less than ``gap_s`` apart (session windows)."""
    rows = stories.select("news_id", "first_seen", F.explode("related_companies").alias("ticker"))
    rows = ordered.previous_row(rows, ["ticker"], ["first_seen", "news_id"], ["first_seen"])
    gap = F.unix_micros("first_seen") - F.unix_micros("prev_first_seen")
    starts = rows.withColumn("_start", F.when(F.col("prev_first_seen").isNull() | (gap >= gap_s * 1_000_000),
                                              F.col("first_seen")))
    tagged = ordered.max_before(starts, ["ticker"], "first_seen", "_start", "session_start", inclusive=True)
    return (tagged.groupBy("ticker", "session_start").agg(
        (F.max("first_seen") + F.make_interval(secs=F.lit(gap_s))).alias("session_end"),
        F.count(F.lit(1)).alias("n_items")))


def news_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of stories about each listed company, as 30-minute-gap sessions."""
    return burst_sessions(stream_stories(spark, data_dir, "news_burst_sessions"))


def sliding_counts(stories: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Distinct stories per ticker in sliding windows of ``length`` every ``slide``."""
    rows = stories.select("news_id", F.explode("related_companies").alias("ticker"),
                          F.window("first_seen", length, slide).alias("w"))
    return (rows.groupBy("ticker", "w").agg(F.countDistinct("news_id").alias("n_items"))
            .select("ticker", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_items"))


def news_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories per listed company in one-hour windows sliding every 15 minutes."""
    return sliding_counts(stream_stories(spark, data_dir, "news_sliding_counts"))


def news_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose price moved two percent or more within an hour after a story about them arrived."""
    t, root = Tables(spark, data_dir), _run_folder(spark, "news_move_alerts")
    _drain(alerts.start_alert_stream(spark, source_glob(data_dir, "feed_payloads"), source_glob(data_dir, "quote_payloads"),
                                     t.aliases, t.watchlist, root, os.path.join(root, "_checkpoint")))
    return alerts.AlertStore(root).view(spark)
