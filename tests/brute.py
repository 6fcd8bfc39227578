"""Plain-Python versions of the core jobs, written from their definitions.

They read the same Parquet files with pandas and loop row by row; the tests
compare the Spark jobs with them.  They are deliberately simple, not fast.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _rows(df: pd.DataFrame):
    for rec in df.to_dict("records"):
        yield {k: (None if (v is None or (isinstance(v, float) and v != v) or v is pd.NaT) else v)
               for k, v in rec.items()}


# ---------------------------------------------------------------- feeds

def feed_items(body):
    """None for an unreadable body, else [(pos, title, link, pubDate, description)]."""
    if body is None:
        return None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    if root.tag != "rss":
        return None
    out = []
    for pos, it in enumerate(root.findall("channel/item")):
        def first(name):
            e = it.find(name)
            return None if e is None else "".join(e.itertext())
        out.append((pos, first("title"), first("link"), first("pubDate"), first("description")))
    return out


def _iso(ts) -> str:
    return pd.Timestamp(ts).strftime("%Y-%m-%dT%H:%M:%S.%f")


def valid_occurrences(data_dir):
    occ = []
    for r in _rows(table(data_dir, "feed_payloads")):
        items = feed_items(r["body"])
        if not items:
            continue
        for pos, title, link, pub, desc in items:
            if link is None or link == "" or title is None or pub is None or desc is None:
                continue
            occ.append(dict(news_id=hashlib.md5(link.encode("utf-8")).hexdigest(), title=title, link=link,
                            published_date=pub if pub != "" else _iso(r["fetched_at"]), description=desc,
                            retrieved_at=pd.Timestamp(r["fetched_at"]), payload_id=r["payload_id"],
                            item_pos=pos, feed_ord=r["feed_ord"]))
    return occ


def first_occurrences(occ):
    best = {}
    counts = {}
    for o in occ:
        k = o["news_id"]
        counts[k] = counts.get(k, 0) + 1
        if k not in best or (o["payload_id"], o["item_pos"]) < (best[k]["payload_id"], best[k]["item_pos"]):
            best[k] = o
    for k, o in best.items():
        o["n_occurrences"] = counts[k]
    return best


def tags(title, description, aliases):
    text = (title + " " + description).lower()
    syms, kws = set(), set()
    for kw, sym in aliases:
        if re.search(r"(?<!\w)" + re.escape(kw) + r"(?!\w)", text):
            kws.add(kw)
            if sym is not None:
                syms.add(sym)
    return sorted(syms), sorted(kws)


def alias_list(data_dir):
    return [(r["keyword"], r["symbol"]) for r in _rows(table(data_dir, "aliases"))]


def news_poll_ingest(data_dir):
    best = first_occurrences(valid_occurrences(data_dir))
    seen = set(table(data_dir, "seen_news")["news_id"])
    aliases = alias_list(data_dir)
    out = {}
    for k, o in best.items():
        if k in seen:
            continue
        rc, mk = tags(o["title"], o["description"], aliases)
        out[k] = (o["title"], o["link"], o["published_date"], o["description"], o["retrieved_at"],
                  tuple(rc), tuple(mk))
    return out


def retag_news_archive(data_dir):
    best = first_occurrences(valid_occurrences(data_dir))
    aliases = alias_list(data_dir)
    out = {}
    for k, o in best.items():
        rc, mk = tags(o["title"], o["description"], aliases)
        out[k] = (o["title"], o["description"], tuple(rc), tuple(mk), o["n_occurrences"])
    return out


# ---------------------------------------------------------------- quotes

class _Num(str):
    """A JSON number kept as its exact text."""


def _load_keep_numbers(text):
    return json.loads(text, parse_float=_Num, parse_int=_Num)


def quote_outcomes(data_dir):
    df = table(data_dir, "quote_payloads").drop_duplicates("payload_id")
    by = {}
    for r in _rows(df):
        by.setdefault(r["fetch_id"], []).append(r)
    out = {}
    for fid, rows in by.items():
        rows.sort(key=lambda r: r["attempt"])
        attempts = len({r["attempt"] for r in rows})
        decider = None
        for r in rows:
            if r["status_code"] != 200 or r["body"] is None:
                continue
            try:
                body = _load_keep_numbers(r["body"])
            except ValueError:
                continue
            decider = (r, body)
            break
        symbol = rows[0]["symbol"]
        if decider is None:
            out[fid] = dict(symbol=symbol, bse=None, nse=None, ts=None, error="Max retries exceeded",
                            attempts=attempts)
            continue
        r, body = decider
        ok = isinstance(body, dict) and ("currentPrice" not in body or isinstance(body["currentPrice"], dict))
        if not ok:
            out[fid] = dict(symbol=symbol, bse=None, nse=None, ts=None, error="Bad quote body", attempts=attempts)
            continue
        cp = body.get("currentPrice", {})

        def text(key):
            if key not in cp:
                return "0.0"
            v = cp[key]
            if v is None:
                return None
            if isinstance(v, _Num):
                return str(v)
            if isinstance(v, str):
                return v
            return json.dumps(v)

        out[fid] = dict(symbol=symbol, bse=text("BSE"), nse=text("NSE"), ts=pd.Timestamp(r["fetched_at"]),
                        error=None, attempts=attempts, landed=pd.Timestamp(r["landed_at"]),
                        payload_id=r["payload_id"])
    return out


def quote_store_latest(data_dir):
    out = {}
    for fid, o in quote_outcomes(data_dir).items():
        if o["error"] is not None:
            continue
        k = (o["symbol"], o["ts"])
        order = (o["landed"], o["payload_id"])
        if k not in out or order > out[k][0]:
            out[k] = (order, (o["bse"], o["nse"], o["ts"], fid))
    return {k: v[1] for k, v in out.items()}


# ---------------------------------------------------------------- prices

def price_rows(data_dir):
    rows = []
    for r in _rows(table(data_dir, "history_payloads")):
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("datasets"), list):
            continue
        ds = [d for d in body["datasets"] if isinstance(d, dict) and d.get("metric") == "Price"]
        if not ds:
            continue
        values = ds[0].get("values")
        if not isinstance(values, list):
            continue
        for pos, el in enumerate(values):
            if not isinstance(el, list) or len(el) < 2:
                continue
            d, p = el[0], el[1]
            if not isinstance(d, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", d):
                continue
            try:
                day = dt.datetime.strptime(d, "%Y-%m-%d").date()
            except ValueError:
                continue
            if isinstance(p, bool) or not isinstance(p, (str, int, float)):
                continue
            try:
                price = float(p)
            except ValueError:
                continue
            rows.append(dict(date=day, price=price, stock_name=r["stock_name"], request_id=r["request_id"],
                             fetched_at=pd.Timestamp(r["fetched_at"]), pos=pos))
    return rows


def price_history_latest(data_dir):
    out = {}
    payloads = {}
    for r in price_rows(data_dir):
        k = (r["stock_name"], r["date"])
        payloads.setdefault(k, set()).add(r["request_id"])
        order = (r["fetched_at"], r["request_id"], r["pos"])
        if k not in out or order > out[k][0]:
            out[k] = (order, r["price"], r["request_id"])
    return {k: (v[1], v[2], len(payloads[k])) for k, v in out.items()}


# ---------------------------------------------------------------- classifier replies

def _half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def band(x) -> str:
    if x > Decimal("0.9"):
        return "very high confidence"
    if x > Decimal("0.7"):
        return "high confidence"
    if x > Decimal("0.5"):
        return "moderate confidence"
    return "low confidence"


def model_reply_results(data_dir):
    models = {r["model_id"]: r for r in _rows(table(data_dir, "models"))}
    lm = {(r["alias"], r["raw_label"]): r["label"] for r in _rows(table(data_dir, "label_map"))}
    latest = {}
    for r in _rows(table(data_dir, "model_replies").drop_duplicates("reply_id")):
        m = models.get(r["model_id"])
        if m is None:
            continue
        k = (r["request_id"], m["alias"])
        order = (pd.Timestamp(r["replied_at"]), r["reply_id"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, r, m)
    out = {}
    for k, (_, r, m) in latest.items():
        res = dict(model_ord=m["model_ord"], model=r["model_id"], status="failed", label=None, score=None,
                   confidence=None, error=None, raw_response=None)
        preds, parsed = None, True
        try:
            v = json.loads(r["response"], parse_float=Decimal) if r["response"] is not None else None
            if r["response"] is None:
                parsed = False
        except ValueError:
            parsed = False
            v = None
        if parsed:
            if isinstance(v, list) and v and isinstance(v[0], list):
                preds = v[0]
            elif isinstance(v, list):
                preds = v
            elif isinstance(v, dict) and "label" in v:
                preds = [v]
        top = None
        if preds and r["error"] is None:
            best = None
            for p in preds:
                s = p.get("score") if isinstance(p, dict) else None
                if isinstance(s, bool) or not isinstance(s, (Decimal, int)):
                    continue
                if best is None or Decimal(s) > best[0]:
                    best = (Decimal(s), p)
            top = best
        if top is not None and isinstance(top[1].get("label"), str):
            s, p = top
            folded = p["label"].upper() if m["label_case"] == "upper" else p["label"].lower()
            label = lm.get((m["alias"], folded), folded.replace("label_", ""))
            res.update(status="success", label=label, score=_half_up(s), confidence=band(s))
        else:
            if r["error"] is not None:
                res["error"] = r["error"]
            elif not parsed:
                res["error"] = "Invalid JSON reply"
            else:
                res["error"] = "Unexpected response structure"
                res["raw_response"] = r["response"]
        out[k] = res
    return out


def vote(results):
    """results: list of dicts with model_ord, status, label, score."""
    succ = [r for r in results if r["status"] == "success"]
    if not succ:
        return "unknown", Decimal("0.0000"), "low confidence", 0
    stats = {}
    for r in succ:
        n, first, scores = stats.get(r["label"], (0, 10 ** 9, []))
        stats[r["label"]] = (n + 1, min(first, r["model_ord"]), scores + [r["score"]])
    label = max(stats, key=lambda lab: (stats[lab][0], -stats[lab][1]))
    scores = stats[label][2]
    mean = sum(scores) / len(scores)
    return label, _half_up(mean), band(mean), len(succ)


def vote_stored_replies(data_dir):
    by = {}
    for (rid, alias), res in model_reply_results(data_dir).items():
        by.setdefault(rid, []).append(res)
    return {rid: vote(rs) for rid, rs in by.items()}
