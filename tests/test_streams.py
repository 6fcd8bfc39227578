"""Streams give the batch result whatever the micro-batch split, replays or restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketpulse.plans import news, quotes, streams
from marketpulse.sources.tables import Tables
from marketpulse.streaming import news as news_stream
from marketpulse.streaming import quotes as quote_stream

CLOCK = dt.datetime(2026, 7, 1, 12, 0, 0)
ONE_FILE = {"maxFilesPerTrigger": 1}


def _split(src_file: str, out_dir: str, order_col: str, n: int, reverse_halves: bool = False) -> list[str]:
    """Write a table as ``n`` files ordered by ``order_col``; returns the file names in landing order."""
    tab = pq.read_table(src_file)
    tab = tab.take(pc.sort_indices(tab, sort_keys=[(order_col, "ascending")]))
    chunks = [tab.slice(len(tab) * i // n, len(tab) * (i + 1) // n - len(tab) * i // n) for i in range(n)]
    if reverse_halves:
        chunks = chunks[n // 2:] + chunks[: n // 2]
    os.makedirs(out_dir, exist_ok=True)
    names = []
    for i, c in enumerate(chunks):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(c, name)
        names.append(name)
    return names


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key).collect())


NEWS_COLS = ["news_id", "title", "link", "published_date", "description", "retrieved_at",
             "related_companies", "matched_keywords"]


@pytest.mark.parametrize("reverse", [False, True])
def test_news_stream_matches_batch(spark, sf0001, scratch, reverse):
    land = os.path.join(scratch, "land", "feed_payloads.parquet")
    _split(os.path.join(sf0001, "feed_payloads.parquet"), land, "payload_id", 4, reverse_halves=reverse)
    t = Tables(spark, sf0001)
    root = os.path.join(scratch, "out")
    q = news_stream.start_news_stream(spark, land, t.seen_news, t.aliases, root, os.path.join(scratch, "ck"),
                                      clock=lambda: CLOCK, batch_size=ONE_FILE, compact_every=2)
    q.awaitTermination()
    got = news_stream.NewsStore(root).view(spark)
    want = news.news_poll_ingest(spark, sf0001)
    assert _rows(got, NEWS_COLS) == _rows(want, NEWS_COLS)
    # A story that an earlier poll holds too is archived and counted once, whichever lands first.
    archived = spark.read.parquet(news_stream.NewsStore(root).archive)
    assert _rows(archived, ["news_id"]) == _rows(want, ["news_id"])
    assert spark.read.parquet(news_stream.NewsStore(root).runs).agg(F.sum("new_items")).first()[0] == want.count()


def test_news_stream_restart_and_replay(spark, sf0001, scratch):
    parts = _split(os.path.join(sf0001, "feed_payloads.parquet"), os.path.join(scratch, "all"), "payload_id", 4)
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    t = Tables(spark, sf0001)
    root, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for p in parts[:2]:
        os.link(p, os.path.join(land, os.path.basename(p)))
    news_stream.start_news_stream(spark, land, t.seen_news, t.aliases, root, ck, clock=lambda: CLOCK,
                                  batch_size=ONE_FILE).awaitTermination()
    first = news_stream.NewsStore(root).view(spark).count()
    for p in parts[2:]:
        os.link(p, os.path.join(land, os.path.basename(p)))
    news_stream.start_news_stream(spark, land, t.seen_news, t.aliases, root, ck, clock=lambda: CLOCK,
                                  batch_size=ONE_FILE).awaitTermination()
    store = news_stream.NewsStore(root)
    want = news.news_poll_ingest(spark, sf0001)
    assert 0 < first < want.count()
    assert _rows(store.view(spark), NEWS_COLS) == _rows(want, NEWS_COLS)
    # Replaying the last micro-batch replaces its own output and changes nothing.
    last = spark.read.parquet(store.store).agg(F.max("batch_id")).first()[0]
    before = spark.read.parquet(store.archive).count()
    batch = spark.read.parquet(parts[-1])
    news_stream.ingest_batch(spark, batch, t.seen_news, t.aliases, store, last, CLOCK)
    assert spark.read.parquet(store.archive).count() == before
    assert _rows(store.view(spark), NEWS_COLS) == _rows(want, NEWS_COLS)


def test_news_poll_rerun_adds_nothing(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    root = os.path.join(scratch, "store")
    n1 = news_stream.run_news_poll(spark, t.feed_payloads, t.seen_news, t.aliases, root, 1, CLOCK)
    n2 = news_stream.run_news_poll(spark, t.feed_payloads, t.seen_news, t.aliases, root, 2, CLOCK)
    assert n1 == news.news_poll_ingest(spark, sf0001).count() and n2 == 0
    arch = spark.read.parquet(os.path.join(root, "news_archive"))
    assert {(r.year, r.month, r.day) for r in arch.select("year", "month", "day").distinct().collect()} == {(2026, 7, 1)}
    assert os.path.isdir(os.path.join(root, "news_archive", "year=2026", "month=7", "day=1"))
    seen = spark.read.parquet(os.path.join(root, "seen_news"))
    assert seen.count() == n1
    quarantine = spark.read.parquet(os.path.join(root, "feed_quarantine"))
    assert quarantine.where("batch_id = 1").count() == news.feed_item_quarantine(spark, sf0001).count()


def test_quote_stream_late_attempts(spark, sf001, scratch):
    land = os.path.join(scratch, "land", "quote_payloads.parquet")
    _split(os.path.join(sf001, "quote_payloads.parquet"), land, "landed_at", 3)
    root = os.path.join(scratch, "out")
    q = quote_stream.start_quote_stream(spark, land, root, os.path.join(scratch, "ck"), with_bars=True,
                                        batch_size=ONE_FILE, compact_every=2)
    q.awaitTermination()
    store = quote_stream.QuoteStore(root)
    cols = ["fetch_id", "symbol", "bse_price", "nse_price", "timestamp", "last_updated"]
    want = quotes.quote_poll_ingest(spark, sf001).where("error IS NULL")
    assert _rows(store.snapshots(spark), cols) == _rows(want, cols)
    bar_cols = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "n_quotes"]
    assert _rows(store.bar_view(spark), bar_cols) == _rows(quotes.quote_intraday_bars(spark, sf001), bar_cols)


def test_registered_stream_queries_match_batch(spark, sf0001):
    assert _rows(streams.news_stream(spark, sf0001), NEWS_COLS) == _rows(news.news_poll_ingest(spark, sf0001), NEWS_COLS)
    cols = ["fetch_id", "symbol", "bse_price", "nse_price", "timestamp", "last_updated"]
    want = quotes.quote_poll_ingest(spark, sf0001).where("error IS NULL")
    assert _rows(streams.quote_stream(spark, sf0001), cols) == _rows(want, cols)


def test_news_store_compaction(spark, sf0001, scratch):
    parts = _split(os.path.join(sf0001, "feed_payloads.parquet"), os.path.join(scratch, "all"), "payload_id", 4)
    t = Tables(spark, sf0001)
    store = news_stream.NewsStore(os.path.join(scratch, "out"))
    for i, p in enumerate(parts[:2]):
        news_stream.ingest_batch(spark, spark.read.parquet(p), t.seen_news, t.aliases, store, i, CLOCK)
    before = _rows(store.view(spark), NEWS_COLS)
    assert store.compact(spark, 1) and not store.compact(spark, 1)
    assert _rows(store.view(spark), NEWS_COLS) == before
    for i, p in enumerate(parts[2:], start=2):
        news_stream.ingest_batch(spark, spark.read.parquet(p), t.seen_news, t.aliases, store, i, CLOCK)
    want = _rows(news.news_poll_ingest(spark, sf0001), NEWS_COLS)
    assert _rows(store.view(spark), NEWS_COLS) == want
    # Replaying a batch the snapshot covers reads only what came before it.
    news_stream.ingest_batch(spark, spark.read.parquet(parts[1]), t.seen_news, t.aliases, store, 1, CLOCK)
    assert _rows(store.view(spark), NEWS_COLS) == want


def test_quote_store_compaction_restart_and_replay(spark, sf0001, scratch):
    parts = _split(os.path.join(sf0001, "quote_payloads.parquet"), os.path.join(scratch, "all"), "landed_at", 4)
    land, root, ck = (os.path.join(scratch, name) for name in ("land", "out", "ck"))
    os.makedirs(land)
    store = quote_stream.QuoteStore(root)

    def run(landing):
        for p in landing:
            os.link(p, os.path.join(land, os.path.basename(p)))
        quote_stream.start_quote_stream(spark, land, root, ck, with_bars=True, batch_size=ONE_FILE).awaitTermination()

    run(parts[:2])
    before = _rows(store.outcome_view(spark), ["fetch_id", "error", "nse_price"])
    assert store.compact(spark, 1) and not store.compact(spark, 1)
    assert _rows(store.outcome_view(spark), ["fetch_id", "error", "nse_price"]) == before
    run(parts[2:])
    # As after a crash before the last batch was marked as done: it is replayed from the state before it.
    last = max(int(name) for name in os.listdir(os.path.join(ck, "commits")) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(ck, "commits", name))
    run([])
    cols = ["fetch_id", "symbol", "bse_price", "nse_price", "timestamp", "last_updated"]
    want = quotes.quote_poll_ingest(spark, sf0001).where("error IS NULL")
    assert _rows(store.snapshots(spark), cols) == _rows(want, cols)
    bar_cols = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "n_quotes"]
    assert _rows(store.bar_view(spark), bar_cols) == _rows(quotes.quote_intraday_bars(spark, sf0001), bar_cols)
