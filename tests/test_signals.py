"""Links, correlations, backtests, panels, answers and tone labels against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.functions.text import clean_link
from marketpulse.operators import inference
from marketpulse.plans import news, prices, quotes, sentiment, signals, tone
from marketpulse.sources import fetch

LINKS = {
    " https://a.test/x \u2003\n": "https://a.test/x",
    "https://a.test/x?utm_source=a&b=1&&UTM_x&c=2#top": "https://a.test/x?b=1&c=2#top",
    "https://a.test/x?gclid=1&FBclid=2#?utm_a=1": "https://a.test/x#?utm_a=1",
    "https://a.test/x#y?utm_a=1": "https://a.test/x#y?utm_a=1",
    "https://a.test/x?": "https://a.test/x",
    "https://a.test/x?b=1?utm_a=2&gclid2=3&autm_=4": "https://a.test/x?b=1?utm_a=2&gclid2=3&autm_=4",
    "https://a.test/x?=utm_a&B=%20": "https://a.test/x?=utm_a&B=%20",
    "?utm_a": "",
}


def test_clean_links(spark):
    rows = spark.createDataFrame([(k,) for k in LINKS], "link string").withColumn("clean", clean_link(F.col("link"))).collect()
    assert {r.link: r.clean for r in rows} == LINKS


def test_feed_duplicate_links(spark, odd):
    stories = {r.link: r for r in news.distinct_stories(spark.read.parquet(f"{odd}/feed_payloads.parquet")).collect()}
    groups = {}
    for link in stories:
        head, hash_, tail = link.strip().partition("#")
        path, mark, query = head.partition("?")
        kept = [p for p in query.split("&") if p and not re.match(r"(utm_|(gclid|fbclid)(=|$))", p, re.I)]
        groups.setdefault(path + ("?" + "&".join(kept) if kept else "") + hash_ + tail, []).append(link)
    want = {(c, link, stories[link].news_id, stories[link].title, len(g), stories[link].n_occurrences)
            for c, g in groups.items() if len(g) > 1 for link in g}
    assert want and {tuple(r) for r in news.feed_duplicate_links(spark, odd).collect()} == want


@pytest.mark.parametrize("blocks", [(4, 32), (512, 4096)])
def test_return_correlations(spark, monkeypatch, blocks):
    monkeypatch.setattr(prices, "STOCKS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(prices, "DAYS_PER_BLOCK", blocks[1])
    rng, days = random.Random(1), [dt.date(1969, 12, 1) + dt.timedelta(days=i) for i in range(90)]
    common = [rng.gauss(0, 0.01) for _ in days]
    returns = {f"S{s}": {d: common[i] * (s % 3) + rng.gauss(0, 0.01) for i, d in enumerate(days) if rng.random() < 0.7} for s in range(12)}
    returns["flat"] = dict.fromkeys(days, 0.1)  # never changes
    returns["late"] = {d: 0.3 if d < days[60] else 0.1 + i for i, d in enumerate(days)}  # changes, but not on the days of the next
    returns["early"] = {d: rng.gauss(0, 1) for d in days[:50]}
    returns["once"] = {days[3]: 0.5}
    want = {}
    for a in returns:
        for b in returns:
            both = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(both) >= 2:
                x, y = ([returns[s][d] for d in both] for s in (a, b))
                want[a, b] = (len(both), None if len(set(x)) == 1 or len(set(y)) == 1 else float(np.corrcoef(x, y)[0, 1]))
    df = spark.createDataFrame([(s, d, r) for s, per in returns.items() for d, r in per.items()] + [("S1", dt.date(2000, 1, 1), None)],
                               "stock_name string, date date, daily_return double")
    got = {(r.stock_a, r.stock_b): (r.n_days, r.correlation) for r in prices.return_correlations(df).collect()}
    assert got.keys() == want.keys()
    for pair, (n, c) in want.items():
        assert got[pair][0] == n and (got[pair][1] == c if c is None else math.isclose(got[pair][1], c, abs_tol=1e-9)), pair
    assert want["early", "late"] == (50, None)


def test_backtest(spark):
    rng, first = random.Random(2), dt.date(2026, 1, 5)
    returns = [(f"T{s}", first + dt.timedelta(days=i), first + dt.timedelta(days=i - rng.choice((1, 3))), rng.gauss(0, 0.05))
               for s in range(5) for i in range(40) if rng.random() < 0.8]
    votes = [(f"T{s}", first + dt.timedelta(days=i), 1, rng.choice((-1, 0, 1))) for s in range(4) for i in range(-10, 40) if rng.random() < 0.3]
    got = signals.backtest(spark.createDataFrame(returns, "ticker string, date date, prev_date date, daily_return double"),
                           spark.createDataFrame(votes, "ticker string, day date, n_day long, _s long")).orderBy("date").collect()
    strategy = market = 1.0
    mean = lambda values: sum(values) / len(values) if values else None
    for r, date in zip(got, sorted({x[1] for x in returns}), strict=True):
        long, short, every = [], [], []
        for ticker, _, bought, change in (x for x in returns if x[1] == date):
            known = [v for t, day, _, v in votes if t == ticker and 1 <= (bought - day).days <= 7]
            every.append(change)
            (long if sum(known) > 0 else short if sum(known) < 0 else []).append(change)
        gain = (mean(long) or 0) - (mean(short) or 0)
        strategy, market = strategy * (1 + gain), market * (1 + mean(every))
        want = (date, len(long), len(short), mean(long), mean(short), gain, mean(every), strategy - 1, market - 1)
        assert tuple(r)[:3] == want[:3]
        assert all(a == b if b is None else math.isclose(a, b, abs_tol=1e-12) for a, b in zip(tuple(r)[3:], want[3:])), (r, want)


def test_company_day_panel(spark, odd):
    want, companies = {}, {}
    for r in spark.read.parquet(f"{odd}/watchlist.parquet").collect():
        companies.setdefault(r.symbol, []).append(r.symbol)
        companies.setdefault(r.news_ticker, []).append(r.symbol)

    def add(df, name, day, columns):
        for r in df.collect():
            for symbol in companies.get(r[name], []):
                row = want.setdefault((symbol, r[day]), {c: 0 if c.startswith("n_") else None for c in names})
                row.update({c: r[c] for c in columns})

    names = ["price", "daily_return", "nse_price", "n_quotes", "n_items", "n_articles", "n_positive", "n_negative", "avg_score"]
    add(prices.price_history_latest(spark, odd), "stock_name", "date", ["price"])
    add(prices.price_daily_returns(spark, odd), "stock_name", "date", ["daily_return"])
    add(quotes.quote_daily_close(spark, odd), "symbol", "day", ["nse_price", "n_quotes"])
    add(news.news_volume_by_ticker_day(spark, odd), "ticker", "day", ["n_items"])
    add(signals.daily_ticker_sentiment(spark, odd), "ticker", "day", ["n_articles", "n_positive", "n_negative", "avg_score"])
    got = signals.company_day_panel(spark, odd).collect()
    assert got[0].__fields__ == ["symbol", "date", *names] and len(got) == len(want)
    for r in got:
        for c, value in want[r.symbol, r.date].items():
            assert math.isclose(r[c], value, abs_tol=1e-9) if isinstance(value, float) else r[c] == value


#: Made-up answers of a generative model.
ANSWERS = [
    (' so: {"sentiment": " Positive\\n", "confidence": 0.7} and {"sentiment": "negative"}', (" Positive\n", 0.7)),
    ('{"sentiment": 3} {"a": {"sentiment": "negative", "confidence": 1}}', ("negative", 1.0)),
    ('{broken {"sentiment": "neutral", "confidence": true} {"sentiment": "x"}', ("neutral", None)),
    ('{"sentiment": "x", "confidence": 1.5}', ("x", None)), ('{"sentiment": "x", "confidence": NaN} {}', (None, None)),
    ('[{"sentiment": "x", "n": ' + "9" * 9000 + "}]", ("x", None)), ('{"a": ' * 3000 + '{"sentiment": "deep"}', ("deep", None)), ("none", (None, None)), (None, (None, None)),
]


def test_tone_labels_learn_from_train_rows_only(spark):
    rng, words = random.Random(3), {"positive": "gains record wins", "negative": "losses probe cuts", "neutral": "meeting agenda notes"}
    rows = [(f"{i:04d}", rng.choice(("train", "train", "test", "unscored")), label, " ".join(rng.choices(words[label].split() + ["the", "of"], k=6)), None)
            for i in range(400) for label in [rng.choice(list(words))]]
    schema = "news_id string, split string, verdict_label string, title string, description string"
    label = lambda some: {r.news_id: r.label for r in tone.tone_labels(spark.createDataFrame(some, schema)).collect()}
    found = label([(i, s, v if s != "unscored" else None, *x) for i, s, v, *x in rows])
    tested = [r for r in rows if r[1] == "test"]
    assert sum(found[r[0]] == r[2] for r in tested) > 0.9 * len(tested)
    assert found == label([(i, s, v if s == "train" else "negative", *x) for i, s, v, *x in rows])
    assert set(label([r for r in rows if r[1] != "train"]).values()) == {None}
    assert set(label([r for r in rows if r[1] != "train"] + [("x", "train", "neutral", None, None)]).values()) == {"neutral"}


def test_request_list(spark, odd):
    got = {(r.source, r.target): (r.params, r.headers, r.timeout_s, r.max_attempts) for r in fetch.fetch_request_list(spark, odd).collect()}
    column = lambda name, c: {r[0] for r in spark.read.parquet(f"{odd}/{name}.parquet").select(c).collect()}
    agent, want = {"User-Agent": "Mozilla/5.0"}, {}
    for s in column("watchlist", "symbol"):
        want["history", s] = ({"stock_name": s, "period": "6m", "filter": "price"}, {}, 30, 1)
        want["quote", s] = ({"name": s}, {}, 5, 3)
    want |= {("feed", u): ({}, agent, 10, 1) for u in column("feed_payloads", "feed_url")}
    want |= {("article", u): ({}, agent, 10, 1) for u in column("article_requests", "url") if u}
    assert got == want


def test_failed_model_calls_become_rows(spark):
    # Made-up models: one fails on every call, and one prompt is refused.
    def scorer():
        def score(model_id, text):
            if model_id == "broken":
                raise RuntimeError("model is down")
            return f"{model_id}: {text}"
        return score

    def generator():
        def generate(prompt, settings):
            if prompt == "refused":
                raise ValueError("no answer")
            return f"{prompt} {settings.max_gen_len} {settings.temperature} {settings.top_p}"
        return generate

    inputs = spark.createDataFrame([(1, "good", "a"), (1, "broken", "a"), (2, "good", "b")], "request_id long, model_id string, input_text string")
    got = {(r.request_id, r.model_id): (r.response, r.error) for r in inference.classify(inputs, scorer).collect()}
    assert got == {(1, "good"): ("good: a", None), (1, "broken"): (None, "model is down"), (2, "good"): ("good: b", None)}
    prompts = spark.createDataFrame([(1, "hello"), (2, "refused")], "request_id long, prompt string")
    got = {r.request_id: (r.response, r.error) for r in inference.generate(prompts, generator).collect()}
    assert got == {1: ("hello 512 0.5 0.9", None), 2: (None, "no answer")}
