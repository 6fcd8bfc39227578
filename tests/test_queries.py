"""Queries against brute-force versions, DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import gc
import json
import os
import re
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from marketpulse.operators import articles, ordered, sentiment as sent_ops
from marketpulse.plans import news, oracle_sql, prices, quotes, sentiment, streams
from marketpulse.sources.tables import Tables
from marketpulse.sources import fetch


@pytest.fixture(params=["sf0001", "odd"])
def small(request):
    return request.getfixturevalue(request.param)


def _shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_all_pairs(spark, small):
    best = brute.first_occurrences(brute.valid_occurrences(small))
    sh = {k: _shingles(o["description"]) for k, o in best.items()}
    sh = {k: v for k, v in sh.items() if v}
    got = {(r.news_id_a, r.news_id_b): r.jaccard for r in news.near_duplicate_stories(spark, small).collect()}
    ids = sorted(sh)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.9:
                assert (a, b) in got
            if (a, b) in got:
                assert j >= 0.5 and got[(a, b)] == pytest.approx(j)


def test_components_against_union_find(spark, small):
    stories = brute.retag_news_archive(small)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    nbrs = {}
    for _, _, rc, _, _ in stories.values():
        for t in rc:
            find(t)
            nbrs.setdefault(t, set())
        for a in rc:
            for b in rc:
                if a != b:
                    nbrs[a].add(b)
                    parent[find(a)] = find(b)
    comps = {}
    for t in parent:
        comps.setdefault(find(t), set()).add(t)
    want = {t: (min(c), len(c), len(nbrs[t])) for c in comps.values() for t in c}
    got = {r.ticker: (r.component, r.component_size, r.degree)
           for r in news.cooccurrence_components(spark, small).collect()}
    assert got == want


def test_burst_sessions_against_loop(spark, small):
    t = Tables(spark, small)
    stories = news.tagged_stories(t.feed_payloads, t.aliases)
    got = {(r.ticker, r.session_start): (r.session_end, r.n_items)
           for r in streams.burst_sessions(stories).collect()}
    rows = stories.select("news_id", "first_seen", F.explode("related_companies").alias("t")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.t, []).append(r.first_seen)
    want = {}
    gap = dt.timedelta(minutes=30)
    for t, ts in by.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for x in ts[1:]:
            if x - last < gap:
                last, n = x, n + 1
            else:
                want[(t, start)] = (last + gap, n)
                start, last, n = x, x, 1
        want[(t, start)] = (last + gap, n)
    assert got == want


@pytest.fixture
def many_ranges(spark):
    """Small tables would otherwise fit one range."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, "true")


def test_asof_against_loop(spark, many_ranges):
    probes = spark.createDataFrame(
        [(1, "A", dt.datetime(2026, 1, 2, 9)), (2, "A", dt.datetime(2026, 1, 5, 0)),
         (3, "B", dt.datetime(2026, 1, 1, 0)), (4, "A", dt.datetime(2026, 1, 2, 10, 0))],
        "pid int, symbol string, ts timestamp")
    build = spark.createDataFrame(
        [("A", dt.datetime(2026, 1, 1, 23), 10, "x"), ("A", dt.datetime(2026, 1, 2, 10), 11, "y"),
         ("A", dt.datetime(2026, 1, 2, 10), 12, "z"), ("B", dt.datetime(2026, 1, 1, 1), 13, "w")],
        "symbol string, qts timestamp, fid int, v string")
    out = ordered.asof_latest(probes, build, ["symbol"], "ts", "qts", "fid", ["qts", "v"])
    got = {r.pid: r.v for r in out.collect()}
    # probe 1 falls back to the previous day's quote; probe 4 ties at 10:00 and takes the larger fid.
    assert got == {1: "x", 2: "z", 3: None, 4: "z"}


def test_price_jumps_against_loop(spark, sf001):
    store = brute.quote_store_latest(sf001)
    by = {}
    for (sym, ts), (bse, nse, _, fid) in store.items():
        if nse is not None and re.fullmatch(r"\s*\+?(\d+(\.\d*)?|\.\d+)\s*", nse) and float(nse) > 0:
            by.setdefault(sym, []).append((ts, float(nse)))
    want = set()
    for sym, rows in by.items():
        rows.sort()
        for (t0, p0), (t1, p1) in zip(rows, rows[1:]):
            if abs(p1 / p0 - 1) > 0.05:
                want.add((sym, t1, t0))
    got = {(r.symbol, pd.Timestamp(r.timestamp), pd.Timestamp(r.prev_timestamp))
           for r in quotes.quote_price_jumps(spark, sf001).collect()}
    assert got == want


def test_landing_out_of_order_against_loop(spark, small):
    p = brute.table(small, "quote_payloads").drop_duplicates("payload_id")
    want = {}
    for sym, g in p.groupby("symbol"):
        for r in g.itertuples():
            earlier = g[g.landed_at < r.landed_at]
            ooo = bool(len(earlier)) and r.fetched_at < earlier.fetched_at.max()
            k = (sym, r.fetched_at.date())
            want[k] = want.get(k, 0) + int(ooo)
    got = {(r.symbol, r.day): r.n_out_of_order for r in quotes.quote_landing_delay(spark, small).collect()}
    assert got == want


@pytest.mark.parametrize("html,text", [
    ('<article><p>A</p></article><div class="x article-body"><p>B</p></div>', "B"),
    ('<article><p> A<script>x</script> </p><p></p><p>B &amp; C</p></article>', "A  B & C"),
    ('<title>T</title><article>no paragraphs</article>', ""),
    ('<title> T </title><p>loose</p>', "T"),
    ('<article><p><b>A<br><p>B</p></article>', "A B"),
    ('<article><p>Failed merger talks</p></article>', "Failed merger talks"),
])
def test_article_text_cases(html, text):
    assert articles.extract_text(html)[1] == text


def test_requested_pages_come_in_short_batches(spark, sf0001):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    assert sentiment.ensemble_sentiment(spark, sf0001).columns == sentiment.ENSEMBLE_COLUMNS
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 500


def test_page_trees_are_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        assert articles.extract_text("<article><div><p>A<b>B</b></p></div></article>")[1] == "AB"
        assert not any(isinstance(o, articles._Node) for o in gc.get_objects())
    finally:
        gc.enable()


def _vote(spark, rows):
    schema = "model_ord int, alias string, label string, score decimal(5,4), confidence string, model string, " \
             "status string, error string, raw_response string"
    df = spark.createDataFrame([tuple(r) for r in rows], schema)
    arr = df.agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias("r"))
    return arr.select(sent_ops.vote(F.col("r")).alias("v")).first().v


def _res(i, label, score):
    if label is None:
        return (i, f"m{i}", None, None, None, "m", "failed", "x", None)
    return (i, f"m{i}", label, Decimal(score), None, "m", "success", None, None)


@pytest.mark.parametrize("votes,want", [
    ([("positive", "0.95"), ("positive", "0.85"), ("negative", "0.99")], ("positive", "0.9000", "high confidence")),
    ([("positive", "0.40"), ("negative", "0.99"), ("neutral", "0.80")], ("positive", "0.4000", "low confidence")),
    ([(None, None), ("negative", "0.60"), ("neutral", "0.95")], ("negative", "0.6000", "moderate confidence")),
    ([("negative", "0.99"), ("neutral", "0.50"), ("neutral", "0.50")], ("neutral", "0.5000", "low confidence")),
    ([("positive", "0.9000"), ("positive", "0.9001"), (None, None)], ("positive", "0.9001", "very high confidence")),
    ([("neutral", "0.3775"), ("neutral", "0.3776"), (None, None)], ("neutral", "0.3776", "low confidence")),
    ([(None, None), (None, None), (None, None)], ("unknown", "0.0000", "low confidence")),
])
def test_vote_cases(spark, votes, want):
    v = _vote(spark, [_res(i, lab, s) for i, (lab, s) in enumerate(votes)])
    assert (v.final_label, str(v.final_score), v.final_confidence) == want


def test_quote_report_round_trip(spark, small):
    outcomes = {r.fetch_id: r for r in quotes.quote_poll_ingest(spark, small).collect()}
    for r in quotes.quote_report_json(spark, small).collect():
        o = outcomes[r.fetch_id]
        assert " " not in r.report.replace(o.symbol, "").replace(str(o.error), "")
        d = json.loads(r.report)
        if o.error is None:
            assert list(d) == ["symbol", "bse_price", "nse_price", "timestamp", "last_updated"]
            assert (d["bse_price"], d["nse_price"]) == (o.bse_price, o.nse_price)
            assert dt.datetime.fromisoformat(d["timestamp"]) == o.timestamp
        else:
            assert d == {"symbol": o.symbol, "error": o.error}


@pytest.mark.parametrize("name", sorted(oracle_sql.STATEMENTS))
def test_oracle_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ("article_requests", "quote_payloads", "watchlist"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    want = sorted(tuple(r) for r in con.execute(oracle_sql.STATEMENTS[name]).fetchall())
    fn = {"scoring_request_dedup": sentiment.scoring_request_dedup,
          "quote_unknown_symbols": quotes.quote_unknown_symbols}[name]
    df = fn(spark, sf001)
    got = sorted(tuple(r) for r in df.select(*df.columns).collect())
    assert got == want


def test_typed_price_schema_when_empty(spark, sf0001):
    df = prices.price_history_load(spark, sf0001).limit(0)
    assert [f.simpleString() for f in df.schema.fields] == \
        ["date:date", "price:double", "stock_name:string", "year:string", "month:string"]


def test_fetch_retry_policy(spark):
    # Made-up replies: the first url fails twice then succeeds; the second never succeeds.
    def factory():
        calls = {}

        def send(url, params, headers, timeout):
            calls[url] = calls.get(url, 0) + 1
            if url == "https://a.invalid":
                return [(500, "{}"), (429, "{}"), (200, '{"ok": 1}')][calls[url] - 1]
            raise ConnectionError("refused")
        return send

    reqs = spark.createDataFrame([(1, "quote", "A", "https://a.invalid", {}, {}, 5, 3),
                                  (2, "quote", "B", "https://b.invalid", {}, {}, 5, 3), (3, "feed", "C", "https://c.invalid", {}, {}, 10, 1)],
                                 fetch.REQUEST_SCHEMA)
    rows = fetch.fetch_requests(reqs, factory, sleep=lambda s: None, partitions=1).collect()
    a = sorted((r.attempt, r.status_code) for r in rows if r.request_id == 1)
    b = sorted((r.attempt, r.error) for r in rows if r.request_id == 2)
    assert a == [(1, 500), (2, 429), (3, 200)]
    assert b == [(1, "refused"), (2, "refused"), (3, "refused")]
    assert [r.attempt for r in rows if r.request_id == 3] == [1]
    assert [fetch.RetryPolicy().delay(n) for n in (1, 2, 3)] == [2.0, 4.0, 8.0]


def test_tags_of_odd_keywords(spark):
    from marketpulse.operators import feeds
    # Made-up stories and keywords, two of them without a letter or digit.
    stories = spark.createDataFrame([("a", "Profit at ++ rises", "x"), ("b", "C++ and M&M", None), ("c", "", "plain")],
                                    "news_id string, title string, description string")
    aliases = spark.createDataFrame([("++", "PLUS"), ("m&m", "MM"), ("&", None), ("profit at", "PA"), ("plai", "NO")],
                                    "keyword string, symbol string")
    got = {r.news_id: (r.related_companies, r.matched_keywords) for r in feeds.tag_items(stories, aliases).collect()}
    assert got == {"a": (["PA", "PLUS"], ["++", "profit at"]), "b": (["MM"], ["m&m"]), "c": ([], [])}


def test_components_of_a_long_chain(spark):
    names = [f"n{i * 77 % 200:03d}" for i in range(200)]
    edges = spark.createDataFrame(list(zip(names, names[1:])) + [("x1", "x0")], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in [*names, "x0", "x1", "y"]], "node string")
    got = {r.node: r.label for r in news.connected_components(edges, nodes).collect()}
    assert got == {**dict.fromkeys(names, "n000"), "x0": "x0", "x1": "x0", "y": "y"}


def test_order_operators_on_one_hot_day(spark, many_ranges):
    # Nearly all rows belong to one key and one hour, with ties in time.
    rows = [("hot" if i % 50 else "cold", i, i * 37 % 1000, (i * 7919) % 5000) for i in range(20_000)]
    df = (spark.createDataFrame(rows, "k string, id int, s int, v int")
          .withColumn("ts", F.timestamp_seconds(F.col("s") + 1_780_000_000)))
    assert ordered.in_ranges(df, ["k"], ["ts"]).where("k = 'hot'").select("_range").distinct().count() > 1
    by_key = Window.partitionBy("k")
    want = (df.withColumn("p", F.lag("v").over(by_key.orderBy("ts", "id")))
            .withColumn("m", F.max("v").over(by_key.orderBy("s").rangeBetween(Window.unboundedPreceding, -1))))
    got = ordered.previous_row(df, ["k"], ["ts", "id"], ["v"]).withColumnRenamed("prev_v", "p")
    got = ordered.max_before(got, ["k"], "ts", "v", "m")
    cols = ["id", "p", "m"]
    assert sorted(map(str, got.select(*cols).collect())) == sorted(map(str, want.select(*cols).collect()))


def test_near_duplicates_with_repeated_texts(spark):
    # Made-up descriptions: one text repeated many times, near copies of it, and unrelated texts.
    base = " ".join(f"w{i}" for i in range(30))
    rows = [(f"c{i:03d}", base) for i in range(25)]
    rows += [("n1", base + " extra"), ("n2", "w0 w1 " + base), ("n3", base.replace("w15", "x15"))]
    rows += [("u1", "one two three four"), ("u2", "one two"), ("u3", None), ("u4", "one two three four")]
    df = spark.createDataFrame(rows, "news_id string, description string")
    got = {(r.news_id_a, r.news_id_b): r.jaccard for r in news.near_duplicate_pairs(df).collect()}
    sh = {k: _shingles(v or "") for k, v in rows}
    sh = {k: v for k, v in sh.items() if v}
    ids = sorted(sh)
    want = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.9:
                want[(a, b)] = j
    assert set(got) == set(want)
    for k, j in want.items():
        assert got[k] == pytest.approx(j)


def test_watchlist_coverage_counts(spark, small):
    from collections import Counter

    from marketpulse.plans import signals
    t = Tables(spark, small)
    got = {r.news_ticker: (r.n_items, r.n_verdicts) for r in signals.watchlist_coverage(spark, small).collect()}
    items = Counter(tk for r in news.tagged_stories(t.feed_payloads, t.aliases).collect() for tk in r.related_companies)
    verdicts = Counter(r.ticker for r in signals.verdict_tickers(t).collect())
    assert sum(verdicts.values()) > 0
    for tk, (n_items, n_verdicts) in got.items():
        assert (n_items, n_verdicts) == (items.get(tk, 0), verdicts.get(tk, 0))


def test_sector_rollup_levels(spark, small):
    from marketpulse.plans import signals
    t = Tables(spark, small)
    sector = {r.news_ticker: r.sector for r in t.watchlist.collect()}
    rows = [r for r in signals.verdict_tickers(t).collect() if r.ticker in sector]
    assert rows

    def measures(rs):
        scores = [float(r.final_score) for r in rs]
        return (len(rs), sum(r.final_label == "positive" for r in rs), sum(r.final_label == "negative" for r in rs),
                sum(scores) / len(scores))

    want = {}
    for tk in {r.ticker for r in rows}:
        want[("ticker", sector[tk], tk)] = measures([r for r in rows if r.ticker == tk])
    for sc in {sector[r.ticker] for r in rows}:
        by_url = {r.url: r for r in rows if sector[r.ticker] == sc}
        want[("sector", sc, None)] = measures(list(by_url.values()))
    want[("all", None, None)] = measures(list({r.url: r for r in rows}.values()))
    got = {(r.level, r.sector, r.ticker): (r.n_verdicts, r.n_positive, r.n_negative, r.avg_score)
           for r in signals.sector_sentiment_rollup(spark, small).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][:3] == v[:3] and got[k][3] == pytest.approx(v[3])
