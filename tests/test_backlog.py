"""Price versions, request latency, missed mentions, pending requests, model reliability and token use against loops."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import prices as price_rules
from marketpulse.operators import reliability
from marketpulse.plans import news, prices, quotes, sentiment, signals


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, abs_tol=1e-9)


def test_price_versions(spark):
    rng, at = random.Random(7), dt.datetime(2026, 1, 1)
    rows = [(rng.choice("AB"), dt.date(2026, 1, rng.randrange(1, 4)), at + dt.timedelta(hours=rng.randrange(12)), i // 2, i, float(rng.randrange(3)))
            for i in range(200)]
    want = {}
    for stock, day in {r[:2] for r in rows}:
        downloads = {}
        for r in sorted((r for r in rows if r[:2] == (stock, day)), key=lambda r: r[2:5]):
            downloads[r[2]] = (r[5], r[3])
        versions = []
        for fetched, (price, request) in sorted(downloads.items()):
            if versions and versions[-1][0] == price:
                versions[-1][4] += 1
            else:
                if versions:
                    versions[-1][2] = fetched
                versions.append([price, fetched, None, request, 1])
        want |= {(stock, day, i + 1): tuple(v) for i, v in enumerate(versions)}
    df = spark.createDataFrame(rows, "stock_name string, date date, fetched_at timestamp, request_id long, pos int, price double")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in price_rules.price_versions(df).collect()} == want


def test_current_versions_are_the_latest_prices(spark, odd):
    current = prices.price_history_versions(spark, odd).where("valid_to is null").select("stock_name", "date", "price")
    assert {tuple(r) for r in current.collect()} == {tuple(r) for r in prices.price_history_latest(spark, odd).select("stock_name", "date", "price").collect()}


def test_quote_fetch_latency(spark, odd):
    requests, want = defaultdict(dict), defaultdict(list)
    for r in spark.read.parquet(f"{odd}/quote_payloads.parquet").collect():
        tries = requests[r.fetch_id]
        tries[r.attempt] = min(tries.get(r.attempt, (r.fetched_at, r.payload_id, r.symbol)), (r.fetched_at, r.payload_id, r.symbol))
    for tries in requests.values():
        at, _, symbol = tries[min(tries)]
        want[symbol, at.date()].append((max(tries) > 1, [(tries[n + 1][0] - tries[n][0]).total_seconds() for n in tries if n + 1 in tries]))
    got = {(r.symbol, r.day): r for r in quotes.quote_fetch_latency(spark, odd).collect()}
    assert got.keys() == want.keys()
    for key, found in want.items():
        r, gaps = got[key], [g for _, each in found for g in each]
        retried = sum(again for again, _ in found)
        assert (r.n_requests, r.n_retried, r.n_gaps) == (len(found), retried, len(gaps)) and close(r.retry_share, retried / len(found))
        assert close(r.avg_gap_s, sum(gaps) / len(gaps) if gaps else None) and close(r.max_gap_s, max(gaps, default=None))


@pytest.fixture(scope="module")
def companies(spark, odd):
    return spark.read.parquet(f"{odd}/watchlist.parquet").collect()


def test_missed_company_mentions(spark, odd, companies):
    want = set()
    for story, (title, text, tagged, *_) in brute.retag_news_archive(odd).items():
        for c in companies:
            names = {c.symbol.lower(), c.company_name.lower()}
            found = brute.tags(title, text, [(name, name) for name in names if name.strip()])[1]
            if found and c.news_ticker not in tagged:
                want.add((story, c.symbol, title, tuple(found), not tagged))
    got = news.missed_company_mentions(spark, odd).collect()
    assert want and {(*r[:3], tuple(r[3]), r[4]) for r in got} == want and len(got) == len(want)


def test_no_mention_is_missed_once_its_name_is_an_alias(spark, odd):
    t = signals.Tables(spark, odd)
    missed = news.missed_company_mentions(spark, odd).join(t.watchlist, "symbol").select(F.explode("found_names").alias("keyword"), F.col("news_ticker").alias("symbol"))
    aliases = t.aliases.select("keyword", "symbol").unionByName(missed.distinct())
    assert news.missed_mentions(news.tagged_stories(t.feed_payloads, aliases), t.watchlist).count() == 0


def test_pending_requests_and_lead(spark, odd, companies):
    scored = sentiment.ensemble_sentiment(spark, odd).where("status = 'scored'").select("url", "company", "timestamp").collect()
    done, stories = {(r.url, r.company.lower().strip()) for r in scored}, brute.first_occurrences(brute.valid_occurrences(odd))
    tags = {k: v[2] for k, v in brute.retag_news_archive(odd).items()}
    want = {(k, c.symbol, s["link"], c.company_name, s["retrieved_at"].to_pydatetime()) for k, s in stories.items() for c in companies
            if c.news_ticker in tags[k] and (s["link"], c.company_name.lower().strip()) not in done}
    got = signals.pending_scoring_requests(spark, odd).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)

    first = {r.news_id: r.retrieved_at.to_pydatetime() for r in brute.table(odd, "seen_news").itertuples()}
    for o in brute.valid_occurrences(odd):
        at = o["retrieved_at"].to_pydatetime()
        first[o["news_id"]] = min(first.get(o["news_id"], at), at)
    got = {r.news_id: r for r in signals.story_sentiment_lead(spark, odd).collect()}
    assert got.keys() == stories.keys() and any(r.n_verdicts for r in got.values())
    for k, r in got.items():
        times = [v.timestamp for v in scored if v.url == stories[k]["link"]]
        assert (r.link, r.first_retrieved, r.first_verdict, r.n_verdicts) == (stories[k]["link"], first[k], min(times, default=None), len(times))
        assert close(r.lead_hours, (min(times) - first[k]).total_seconds() / 3600 if times else None)


def test_label_shares(spark):
    # Made-up votes: two careful models, and one that guesses.
    rng, labels = random.Random(8), ["positive", "negative", "neutral"]
    rows = []
    for i in range(400):
        true = rng.choice(labels)
        rows += [(i, m, true if rng.random() < right else rng.choice(labels)) for m, right in (("a", 0.9), ("b", 0.8), ("c", 0.0)) if rng.random() < 0.9]
    votes = defaultdict(dict)
    for i, m, label in rows:
        votes[i][m] = label
    belief = {i: {t: sum(v == t for v in said.values()) / len(said) for t in labels} for i, said in votes.items()}
    while True:
        prior = {t: sum(b[t] for b in belief.values()) / len(belief) for t in labels}
        share = {(m, t, s): (1 + sum(belief[i][t] for i in votes if votes[i].get(m) == s)) / (3 + sum(belief[i][t] for i in votes if m in votes[i]))
                 for m in "abc" for t in labels for s in labels}
        raw = {i: {t: prior[t] * math.prod(share[m, t, s] for m, s in said.items()) for t in labels} for i, said in votes.items()}
        after = {i: {t: b[t] / sum(b.values()) for t in labels} for i, b in raw.items()}
        moved, belief = max(abs(after[i][t] - belief[i][t]) for i in votes for t in labels), after
        if moved <= 1e-6:
            break
    got = reliability.label_shares(spark.createDataFrame(rows, "request_id long, alias string, label string"), labels).collect()
    assert len(got) == 27
    for r in got:
        assert abs(r.share - share[r.alias, r.true_label, r.said_label]) < 1e-5
        assert r.n_votes == sum(m == r.alias and s == r.said_label for _, m, s in rows)
    right = {r.alias: r.share for r in got if r.true_label == r.said_label == "positive"}
    assert min(right["a"], right["b"]) > 0.7 > right["c"]
    assert reliability.label_shares(spark.createDataFrame([], "request_id long, alias string, label string"), labels).collect() == []


def test_llm_token_usage(spark, odd):
    asked = {r.request_id: (r.url, "a company" if r.company is None else r.company)
             for r in spark.read.parquet(f"{odd}/article_requests.parquet").collect() if r.url}
    want, answered = defaultdict(lambda: [0] * 7), set()
    for r in spark.read.parquet(f"{odd}/llm_replies.parquet").orderBy("replied_at", "reply_id").collect():
        try:
            reply = json.loads(r.response or "")
        except ValueError:
            reply = None
        reply, day, article = reply if isinstance(reply, dict) else {}, want[r.replied_at.date()], asked.get(r.request_id)
        prompt, made = (n if type(n) is int else 0 for n in map(reply.get, ("prompt_token_count", "generation_token_count")))
        good = r.error is None and isinstance(reply.get("generation"), str)
        for i, n in enumerate((1, not good, prompt, made, reply.get("stop_reason") == "length", (prompt + made) * (article in answered))):
            day[i] += n
        if good and article:
            answered.add(article)
    got = {r.day: list(r)[1:] for r in sentiment.llm_token_usage(spark, odd).collect()}
    assert got == {k: v[:6] for k, v in want.items()} and any(v[5] for v in got.values())
