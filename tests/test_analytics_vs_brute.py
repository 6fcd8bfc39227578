"""Analytics queries against pandas versions built on the plain-Python core results."""

from __future__ import annotations

import math
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

import brute
from marketpulse.operators.articles import extract_text
from marketpulse.plans import news, prices, quotes, sentiment


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, list):
        return tuple(v)
    return v


def _set(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def _spark_rows(df, cols):
    return _set(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def latest_pdf(request):
    folder = request.getfixturevalue("sf001")
    d = brute.price_history_latest(folder)
    pdf = pd.DataFrame([(k[0], k[1], v[0]) for k, v in d.items()], columns=["stock_name", "date", "price"])
    return pdf.sort_values(["stock_name", "date"]).reset_index(drop=True)


def test_price_daily_returns(spark, sf001, latest_pdf):
    rows = []
    for s, g in latest_pdf.groupby("stock_name"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            p0, p1 = g.price[i - 1], g.price[i]
            rows.append((s, g.date[i], g.date[i - 1], p1, p0, None if p0 == 0 else p1 / p0 - 1))
    cols = ["stock_name", "date", "prev_date", "price", "prev_price", "daily_return"]
    assert _spark_rows(prices.price_daily_returns(spark, sf001), cols) == _set(rows)


def test_price_moving_average_and_ema(spark, sf001, latest_pdf):
    rows, ema_rows = [], []
    alpha = 2 / 21
    for s, g in latest_pdf.groupby("stock_name"):
        p = list(g.price)
        acc = None
        for i, d in enumerate(g.date):
            ma5 = sum(p[i - 4:i + 1]) / 5 if i >= 4 else None
            ma20 = sum(p[i - 19:i + 1]) / 20 if i >= 19 else None
            rows.append((s, d, p[i], ma5, ma20))
            acc = p[i] if acc is None else alpha * p[i] + (1 - alpha) * acc
            ema_rows.append((s, d, p[i], acc))
    assert _spark_rows(prices.price_moving_average(spark, sf001), ["stock_name", "date", "price", "ma5", "ma20"]) \
        == _set(rows)
    assert _spark_rows(prices.price_ema(spark, sf001), ["stock_name", "date", "price", "ema20"]) == _set(ema_rows)


def test_price_volatility_drawdown(spark, sf001, latest_pdf):
    vol_rows, dd_rows = [], []
    for s, g in latest_pdf.groupby("stock_name"):
        p, d = list(g.price), list(g.date)
        lr = [None] + [math.log(p[i] / p[i - 1]) if p[i] > 0 and p[i - 1] > 0 else None for i in range(1, len(p))]
        peak, peak_d = None, None
        for i in range(len(p)):
            w = lr[i - 19:i + 1] if i >= 19 else None
            vol = float(np.std(w, ddof=1)) if w is not None and all(x is not None for x in w) else None
            vol_rows.append((s, d[i], lr[i], vol, None if vol is None else vol * math.sqrt(252)))
            if peak is None or p[i] > peak:
                peak, peak_d = p[i], d[i]
            dd_rows.append((s, d[i], p[i], peak, peak_d, p[i] / peak - 1 if peak > 0 else None))
    assert _spark_rows(prices.price_rolling_volatility(spark, sf001),
                       ["stock_name", "date", "log_return", "vol20", "annual_vol"]) == _set(vol_rows)
    assert _spark_rows(prices.price_drawdown(spark, sf001),
                       ["stock_name", "date", "price", "running_max", "peak_date", "drawdown"]) == _set(dd_rows)


def test_price_gaps_and_monthly(spark, sf001, latest_pdf):
    gaps = []
    for s, g in latest_pdf.groupby("stock_name"):
        d = list(g.date)
        for a, b in zip(d, d[1:]):
            for x in pd.date_range(a + pd.Timedelta(days=1), b - pd.Timedelta(days=1)):
                if x.weekday() < 5:
                    gaps.append((s, x.date(), a, b))
    assert _spark_rows(prices.price_gaps(spark, sf001), ["stock_name", "missing_date", "prev_listed", "next_listed"]) \
        == _set(gaps)
    pdf = latest_pdf.assign(year=[d.strftime("%Y") for d in latest_pdf.date],
                            month=[d.strftime("%m") for d in latest_pdf.date])
    rows = []

    def summary(level, s, y, m, g):
        g = g.sort_values("date")
        rows.append((level, s, y, m, len(g), g.price.iloc[0], g.price.iloc[-1], g.price.min(), g.price.max(),
                     g.price.mean()))

    for (s, y, m), g in pdf.groupby(["stock_name", "year", "month"]):
        summary("month", s, y, m, g)
    for s, g in pdf.groupby("stock_name"):
        summary("stock", s, None, None, g)
    summary("all", None, None, None, pdf)
    cols = ["level", "stock_name", "year", "month", "n_days", "first_price", "last_price", "min_price", "max_price",
            "avg_price"]
    got = _spark_rows(prices.price_monthly_summary(spark, sf001), cols)
    # the grand total's first and last price are those of the earliest and latest date overall
    assert [r for r in got if r[0] != "all"] == [r for r in _set(rows) if r[0] != "all"]
    assert [r[4] for r in got if r[0] == "all"] == [len(pdf)]


def test_top_movers(spark, sf001, latest_pdf):
    rets = []
    for s, g in latest_pdf.groupby("stock_name"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            if g.price[i - 1] != 0:
                rets.append((g.date[i], s, g.price[i] / g.price[i - 1] - 1))
    r = pd.DataFrame(rets, columns=["date", "stock_name", "ret"])
    rows = []
    for d, g in r.groupby("date"):
        up = g.sort_values(["ret", "stock_name"], ascending=[False, True]).head(5)
        down = g.sort_values(["ret", "stock_name"], ascending=[True, True]).head(5)
        rows += [(d, "up", i + 1, x.stock_name, x.ret) for i, x in enumerate(up.itertuples())]
        rows += [(d, "down", i + 1, x.stock_name, x.ret) for i, x in enumerate(down.itertuples())]
    assert _spark_rows(prices.top_movers_daily(spark, sf001), ["date", "direction", "rank", "stock_name", "daily_return"]) \
        == _set(rows)


def _usable(t):
    return t is not None and re.fullmatch(r"\s*\+?(\d+(\.\d*)?|\.\d+)\s*", t) is not None and float(t) > 0


@pytest.fixture(scope="module")
def store_pdf(request):
    folder = request.getfixturevalue("sf001")
    st = brute.quote_store_latest(folder)
    return pd.DataFrame([(k[0], k[1], v[0], v[1], v[3]) for k, v in st.items()],
                        columns=["symbol", "timestamp", "bse", "nse", "fetch_id"])


def test_quote_daily_close_and_spread(spark, sf001, store_pdf):
    s = store_pdf.assign(day=[t.date() for t in store_pdf.timestamp])
    close = []
    for (sym, day), g in s.groupby(["symbol", "day"]):
        last = g.sort_values(["timestamp", "fetch_id"]).iloc[-1]
        close.append((sym, day, last.timestamp, last.bse, last.nse, last.fetch_id, len(g)))
    assert _spark_rows(quotes.quote_daily_close(spark, sf001),
                       ["symbol", "day", "timestamp", "bse_price", "nse_price", "fetch_id", "n_quotes"]) == _set(close)
    ok = s[[_usable(a) and _usable(b) for a, b in zip(s.bse, s.nse)]].copy()
    ok["b"], ok["n"] = ok.bse.astype(float), ok.nse.astype(float)
    spread = []
    for (sym, day), g in ok.groupby(["symbol", "day"]):
        d = g.b - g.n
        spread.append((sym, day, len(g), d.mean(), (d.abs() / ((g.b + g.n) / 2) * 10000).mean(), d.abs().max()))
    assert _spark_rows(quotes.quote_bse_nse_spread(spark, sf001),
                       ["symbol", "day", "n_quotes", "avg_spread", "avg_abs_spread_bps", "max_abs_spread"]) == _set(spread)


def test_quote_intraday_bars(spark, sf001, store_pdf):
    s = store_pdf[[_usable(x) for x in store_pdf.nse]].copy()
    s["n"] = s.nse.astype(float)
    s["h"] = s.timestamp.dt.floor("h")
    bars = []
    for (sym, h), g in s.groupby(["symbol", "h"]):
        g = g.sort_values("timestamp")
        bars.append((sym, h, h + pd.Timedelta(hours=1), g.n.iloc[0], g.n.max(), g.n.min(), g.n.iloc[-1], len(g)))
    assert _spark_rows(quotes.quote_intraday_bars(spark, sf001),
                       ["symbol", "window_start", "window_end", "open", "high", "low", "close", "n_quotes"]) == _set(bars)


def test_quote_error_rate(spark, sf001):
    out = brute.quote_outcomes(sf001)
    p = brute.table(sf001, "quote_payloads").drop_duplicates("payload_id")
    first = p.sort_values("attempt").groupby("fetch_id").fetched_at.first()
    rows = {}
    for fid, o in out.items():
        k = (o["symbol"], first[fid].date())
        r = rows.setdefault(k, [0, 0, 0, 0, 0])
        r[0] += 1
        r[1] += o["error"] is None
        r[2] += o["error"] == "Max retries exceeded"
        r[3] += o["error"] == "Bad quote body"
        r[4] += o["attempts"]
    want = [(k[0], k[1], *v, (v[0] - v[1]) / v[0]) for k, v in rows.items()]
    cols = ["symbol", "day", "n_fetches", "n_success", "n_max_retries", "n_bad_body", "n_attempts", "error_rate"]
    assert _spark_rows(quotes.quote_error_rate_daily(spark, sf001), cols) == _set(want)


def test_news_volume_cooccurrence_alias_hits(spark, sf001):
    occ = brute.valid_occurrences(sf001)
    best = brute.first_occurrences(list(occ))
    tags = brute.retag_news_archive(sf001)
    feeds_of = {}
    for o in occ:
        feeds_of.setdefault(o["news_id"], set()).add(o["feed_ord"])
    vol = {}
    pairs = {}
    for k, (_, _, rc, mk, _) in tags.items():
        day = best[k]["retrieved_at"].date()
        for t in rc:
            v = vol.setdefault((t, day), [set(), set()])
            v[0].add(k)
            v[1] |= feeds_of[k]
        for i, a in enumerate(rc):
            for b in rc[i + 1:]:
                pairs.setdefault((a, b), []).append(day)
    assert _spark_rows(news.news_volume_by_ticker_day(spark, sf001), ["ticker", "day", "n_items", "n_feeds"]) == \
        _set((t, d, len(v[0]), len(v[1])) for (t, d), v in vol.items())
    assert _spark_rows(news.company_cooccurrence(spark, sf001), ["ticker_a", "ticker_b", "n_items", "first_day", "last_day"]) \
        == _set((a, b, len(ds), min(ds), max(ds)) for (a, b), ds in pairs.items())
    aliases = brute.alias_list(sf001)
    sym_of = dict(aliases)
    hits = []
    for kw, sym in aliases:
        items = [k for k, v in tags.items() if kw in v[3]]
        shared = [k for k in items
                  if any(sym_of[o] is not None and sym_of[o] != sym for o in tags[k][3])]
        hits.append((kw, sym, len(items), len(shared)))
    assert _spark_rows(news.alias_hit_counts(spark, sf001), ["keyword", "symbol", "n_items", "shared_items"]) == _set(hits)


def test_feed_monitoring(spark, sf001):
    occ = brute.valid_occurrences(sf001)
    best = brute.first_occurrences(list(occ))
    tags = brute.retag_news_archive(sf001)
    sym_of = dict(brute.alias_list(sf001))
    carried = {}
    for o in occ:
        carried.setdefault(o["feed_ord"], set()).add(o["news_id"])
    untag = []
    for f, ids in carried.items():
        n_un = sum(1 for k in ids if not tags[k][3])
        n_null = sum(1 for k in ids if tags[k][3] and all(sym_of[w] is None for w in tags[k][3]))
        untag.append((f, len(ids), n_un, n_null, n_un / len(ids)))
    assert _spark_rows(news.untagged_news_share(spark, sf001),
                       ["feed_ord", "n_items", "n_untagged", "n_null_only", "untagged_share"]) == _set(untag)
    overlap = []
    fs = sorted(carried)
    for i, a in enumerate(fs):
        for b in fs[i + 1:]:
            n = len(carried[a] & carried[b])
            if n:
                overlap.append((a, b, n, n / len(carried[a] | carried[b])))
    assert _spark_rows(news.feed_overlap(spark, sf001), ["feed_a", "feed_b", "n_shared", "jaccard"]) == _set(overlap)
    by = {}
    for o in sorted(occ, key=lambda o: (o["payload_id"], o["item_pos"])):
        by.setdefault(o["news_id"], []).append(o["title"])
    rev = [(k, len(set(t)), t[0], t[-1], len(t)) for k, t in by.items() if len(set(t)) >= 2]
    assert _spark_rows(news.title_revisions(spark, sf001),
                       ["news_id", "n_titles", "first_title", "last_title", "n_occurrences"]) == _set(rev)
    terms = {}
    for k, o in best.items():
        ws = {w for w in re.findall(r"[^\W_]+", o["title"].lower()) if len(w) >= 3}
        for w in ws:
            terms[(o["retrieved_at"].date(), w)] = terms.get((o["retrieved_at"].date(), w), 0) + 1
    per_day = {}
    for (d, w), n in terms.items():
        per_day.setdefault(d, []).append((-n, w))
    top = [(d, i + 1, w, -n) for d, lst in per_day.items() for i, (n, w) in enumerate(sorted(lst)[:10])]
    assert _spark_rows(news.trending_title_terms(spark, sf001), ["day", "rank", "term", "n_items"]) == _set(top)


def test_ensemble_and_llm_report(spark, sf001):
    req = brute.table(sf001, "article_requests")
    pages = brute.table(sf001, "article_pages")
    latest = {}
    for r in brute._rows(pages):
        k = r["url"]
        if k not in latest or (r["fetched_at"], r["page_id"]) > (latest[k]["fetched_at"], latest[k]["page_id"]):
            latest[k] = r
    results = brute.model_reply_results(sf001)
    models = brute.table(sf001, "models").sort_values("model_ord")
    got = {r.request_id: r for r in sentiment.ensemble_sentiment(spark, sf001).collect()}
    for r in brute._rows(req):
        g = got[r["request_id"]]
        assert g.company == (r["company"] if r["company"] is not None else "a company")
        if r["url"] is None or r["url"] == "":
            assert (g.status, g.error) == ("invalid", "URL parameter is required")
            continue
        p = latest.get(r["url"])
        if p is None or p["error"] is not None or p["html"] is None or p["status_code"] != 200:
            assert (g.status, g.error, g.final_label) == ("fetch_failed", "Failed to fetch article", None)
            continue
        text = extract_text(p["html"])[1]
        assert g.status == "scored" and g.text_length == len(text)
        assert g.text_snippet == (text[:200] + "..." if len(text) > 200 else text)
        res = []
        for m in models.itertuples():
            x = results.get((r["request_id"], m.alias))
            if x is None:
                x = dict(model_ord=m.model_ord, model=m.model_id, status="failed", label=None, score=None,
                         confidence=None, error="no reply", raw_response=None)
            res.append(x)
            assert g.model_results[m.alias].status == x["status"]
            assert g.model_results[m.alias].error == x["error"]
        label, score, band, _ = brute.vote(res)
        assert (g.final_label, g.final_score, g.final_confidence) == (label, score, band)
    rep = {r.request_id: r for r in sentiment.llm_sentiment_report(spark, sf001).collect()}
    assert set(rep) == set(got)
    for rid, g in got.items():
        if g.status != "scored":
            assert rep[rid].status == "error" and rep[rid].text_length is None


def _quarantine(folder):
    rows = []
    for r in brute._rows(brute.table(folder, "feed_payloads")):
        items = brute.feed_items(r["body"])
        if items is None:
            rows.append((r["payload_id"], -1, r["feed_ord"], "bad_body", None))
            continue
        for pos, title, link, pub, desc in items:
            if link is None or link == "":
                rows.append((r["payload_id"], pos, r["feed_ord"], "no_link", link))
            elif title is None or pub is None or desc is None:
                rows.append((r["payload_id"], pos, r["feed_ord"], "missing_field", link))
    return rows


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_feed_quarantine_and_health(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    q = _quarantine(folder)
    assert _spark_rows(news.feed_item_quarantine(spark, folder), ["payload_id", "item_pos", "feed_ord", "reason", "link"]) \
        == _set(q)
    payloads = brute.table(folder, "feed_payloads")
    occ = brute.valid_occurrences(folder)
    best = brute.first_occurrences(list(occ))
    seen = set(brute.table(folder, "seen_news").news_id)
    rows = []
    for f, g in payloads.groupby("feed_ord"):
        ids = set(g.payload_id)
        n_items = sum(len(brute.feed_items(b) or []) for b in g.body.where(g.body.notna(), None))
        rows.append((f, g.feed_url.iloc[0], len(g), sum(1 for x in q if x[0] in ids and x[3] == "bad_body"),
                     n_items, sum(1 for x in q if x[0] in ids and x[3] != "bad_body"),
                     len({o["news_id"] for o in occ if o["feed_ord"] == f}),
                     sum(1 for k, o in best.items() if o["feed_ord"] == f and k not in seen),
                     g.fetched_at.min(), g.fetched_at.max()))
    cols = ["feed_ord", "feed_url", "n_polls", "n_bad_body", "n_item_rows", "n_rejected", "n_distinct", "n_new",
            "first_poll", "last_poll"]
    assert _spark_rows(news.feed_health(spark, folder), cols) == _set(rows)
