"""Move alerts against a plain search, whatever the order of landing, batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import brute
from marketpulse.plans import streams
from marketpulse.sources.tables import Tables
from marketpulse.streaming import alerts
from test_streams import ONE_FILE, _split


def plain_alerts(folder):
    prices, out = {}, set()
    for (symbol, ts), row in brute.quote_store_latest(folder).items():
        try:
            price = float(row[1])
        except (TypeError, ValueError):
            continue
        if price > 0:
            prices.setdefault(symbol, []).append((ts.to_pydatetime(), price))
    companies = {}
    for r in brute.table(folder, "watchlist").itertuples():
        companies.setdefault(r.news_ticker, []).append(r.symbol)
    first = brute.first_occurrences(brute.valid_occurrences(folder))
    for news_id, story in first.items():
        seen = story["retrieved_at"].to_pydatetime()
        for ticker in brute.tags(story["title"], story["description"], brute.alias_list(folder))[0]:
            for symbol in companies.get(ticker, []):
                quotes = sorted(prices.get(symbol, []))
                base = [q for q in quotes if q[0] <= seen]
                if base:
                    moved = [q for q in quotes if seen < q[0] <= seen + dt.timedelta(hours=1) and abs(q[1] / base[-1][1] - 1) >= 0.02]
                    if moved:
                        out.add((news_id, symbol, seen, *base[-1], *moved[0], moved[0][1] / base[-1][1] - 1))
    return out


def found(df):
    return {tuple(r) for r in df.select("news_id", "symbol", "first_seen", "base_ts", "base_price", "alert_ts", "alert_price", "change").collect()}


def test_alert_stream_late_rows_restart_and_replay(spark, sf001, scratch):
    want = plain_alerts(sf001)
    assert want
    land = {name: os.path.join(scratch, name) for name in ("feed_payloads", "quote_payloads")}
    # The later half of the polls and quotes lands first, so alerts are revised.
    parts = {name: _split(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch, "all", name), order, 4, reverse_halves=True)
             for name, order in (("feed_payloads", "payload_id"), ("quote_payloads", "landed_at"))}
    t, root, ck = Tables(spark, sf001), os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run(first, last):
        for name, folder in land.items():
            os.makedirs(folder, exist_ok=True)
            for p in parts[name][first:last]:
                os.link(p, os.path.join(folder, os.path.basename(p)))
        alerts.start_alert_stream(spark, land["feed_payloads"], land["quote_payloads"], t.aliases, t.watchlist, root, ck,
                                  batch_size=ONE_FILE, compact_every=2).awaitTermination()
        return found(alerts.AlertStore(root).view(spark))

    assert run(0, 3) != want
    assert run(3, 4) == want
    last = max(int(name) for name in os.listdir(os.path.join(ck, "commits")) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(ck, "commits", name))
    assert run(4, 4) == want


def test_registered_alerts(spark, odd):
    assert found(streams.news_move_alerts(spark, odd)) == plain_alerts(odd)
