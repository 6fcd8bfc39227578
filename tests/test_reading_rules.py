"""Bodies and replies at the edges of their formats.  All texts are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpulse.operators import articles, feeds, prices, quotes

ITEM = "<channel><item><title>t</title><link>l</link><pubDate/><description/></item></channel>"


@pytest.mark.parametrize("body, good", [
    (f"<?xml version='1.0'?>\n<?xml-stylesheet href='a.css'?><rss>{ITEM}</rss>", True),
    (f"<!DOCTYPE rss [<!ENTITY x \"]>\"> <!-- ' -->]><rss version='2.0'>{ITEM}</rss>\n<!-- end -->", True),
    (f"﻿<?xml version='1.0'?><rss>{ITEM}</rss >", True),
    (f"<rss>{ITEM}</rss><rss>{ITEM}</rss>", False), (f"<rss>{ITEM}</rss> more</rss>", False), (f"<rss>{ITEM}</rss><rss a='/>'>{ITEM}</rss>", False),
    (f"<rss>{ITEM}<!-- </rss> --><rss a='>'><rss/></rss ><x><![CDATA[</rss>]]></x></rss>", True),
    (f"<rss>{ITEM}</rss> more", False), (f"<rss>{ITEM}</rss><rss/>", False), (f"<html>{ITEM}</html>", False), (None, False),
])
def test_feed_bodies(spark, body, good):
    payloads = spark.createDataFrame([(1, 0, "u", dt.datetime(2026, 1, 5), body)],
                                     "payload_id long, feed_ord int, feed_url string, fetched_at timestamp, body string")
    assert feeds.parse_feed_bodies(payloads).first()["body_ok"] == good
    assert feeds.feed_item_occurrences(payloads).count() == good


def test_quote_bodies(spark):
    bodies = ['{"x":{"currentPrice":{"BSE":1}},"currentPrice":{"meta":{"c":1},"t":"} \\" {","BSE":10.50,"NSE":"7"}}', '{"currentPrice":{"BSE":1}} junk']
    at = dt.datetime(2026, 1, 5)
    rows = [(i, i, "s", 1, 200, b, None, at, at) for i, b in enumerate(bodies)]
    rows.append(rows[0])
    got = {r.fetch_id: r for r in quotes.resolve_outcomes(spark.createDataFrame(
        rows, "payload_id long, fetch_id long, symbol string, attempt int, status_code int, body string, error string, fetched_at timestamp, "
              "landed_at timestamp")).collect()}
    assert (got[0].bse_price, got[0].nse_price, got[0].error, got[0].attempts) == ("10.50", "7", None, 1)
    assert got[1].error == quotes.ERR_MAX_RETRIES


@pytest.mark.parametrize("body, price", [
    ("{" + "".join(f'"k{i}": "a \\" {{", ' for i in range(30_000)) + '"currentPrice": {"BSE": 10.50}}', "10.50"),
    ('{"t": "' + r"\"" * 30_000 + '", "currentPrice": {"BSE": 1.50}}', "1.50"),
    ('{"a": 1, "a": 2, "currentPrice": {"BSE": 1.10, "BSE": 2.20}}', "2.20"),
    ('{"currentPrice": {"BSE": 1.10}, "currentPrice": {"BSE": 3.30}}', "3.30"),
])
def test_long_quote_bodies_and_repeated_keys(spark, body, price):
    rows = spark.createDataFrame([(1, "S", 1, body, 200, 1)], "fetch_id long, symbol string, attempt int, body string, status_code int, payload_id long")
    got = quotes.resolve_outcomes(rows.selectExpr("*", "timestamp'2024-01-01' fetched_at", "timestamp'2024-01-01' landed_at")).first()
    assert (got.bse_price, got.nse_price, got.error) == (price, "0.0", None)


def test_price_cells(spark):
    body = '{"datasets":[{"metric":"Price","values":[["2026-01-05","12.5d"],["2026-01-06"," 1.5e1 "],["2026-01-07",3]]}]}'
    cells = prices.history_cells(spark.createDataFrame([(1, "s", 200, dt.datetime(2026, 1, 5), body)],
                                                       "request_id long, stock_name string, status_code int, fetched_at timestamp, body string"))
    assert [(r.price, r.reason) for r in cells.orderBy("pos").collect()] == [(None, prices.REASON_BAD_PRICE), (15.0, None), (3.0, None)]


def test_article_after_an_open_paragraph():
    html = "<p>intro<div class='article-body'><p>a</p><p>b</p></div>"
    assert articles.extract_text(html) == ("div.article-body", "a b")


def test_price_text_after_deep_objects(spark):
    deep = '{"a": {"b": {"c": {"currentPrice": {"BSE": 7.70}, "t": "}{"}}}}'
    body = f'{{"info": {deep}, "list": [{deep}, 1.0], "currentPrice": {{"more": {deep}, "BSE": 10.50, "NSE" : 1.20e1}}, "BSE": 3.0}}'
    rows = spark.createDataFrame([("f", "S", 1, body, 200, "p")], "fetch_id string, symbol string, attempt int, body string, status_code int, payload_id string")
    got = quotes.resolve_outcomes(rows.selectExpr("*", "timestamp'2024-01-01' fetched_at", "timestamp'2024-01-01' landed_at")).first()
    assert (got.bse_price, got.nse_price) == ("10.50", "1.20e1")
