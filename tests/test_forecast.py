"""Next-day forecasts: inputs against loops, weights against the optimum's own condition, and no look ahead."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from marketpulse.plans import forecast

FIRST = dt.date(2026, 1, 1)
DAYS = [FIRST + dt.timedelta(days=i) for i in range(100)]


def test_sentiment_known_on(spark):
    rng = random.Random(4)
    verdicts = [(f"u{rng.randrange(12)}", dt.datetime.combine(rng.choice(DAYS[:30]), dt.time(rng.randrange(24))), i,
                 rng.choice(("positive", "negative", "neutral", "unknown"))) for i in range(150)]
    verdicts += [(u, at, i + 1000, "positive") for u, at, i, _ in verdicts[:5]]  # ties in time: the larger id counts
    stories = [(f"u{i}", [f"T{j}" for j in range(4) if rng.random() < 0.5]) for i in range(10)]
    got = {(r.ticker, r.date): r.net_sentiment for r in forecast.sentiment_known_on(
        spark.createDataFrame(verdicts, "url string, timestamp timestamp, request_id long, final_label string"),
        spark.createDataFrame(stories, "link string, related_companies array<string>")).collect()}
    value = {"positive": 1, "negative": -1}
    for day in DAYS[:40]:
        for ticker in ("T0", "T1", "T2", "T3"):
            want = 0
            for link, tickers in stories:
                recent = [(at, i, label) for u, at, i, label in verdicts if u == link and 0 <= (day - at.date()).days <= 6]
                if ticker in tickers and recent:
                    want += value.get(max(recent)[2], 0)
            assert got.get((ticker, day), 0) == want, (ticker, day)


@pytest.fixture(scope="module")
def prices():
    """Made-up daily prices of six stocks; the last days of one have a price of zero before them."""
    rng, rows = random.Random(5), []
    for s in range(6):
        price, listed = 100.0, [d for d in DAYS if rng.random() < 0.8]
        for before, day in zip(listed, listed[1:]):
            after = round(price * (1 + rng.gauss(0, 0.03)), 2)
            rows.append((f"S{s}", day, before, after, price, None if s == 5 and day > DAYS[80] else after / price - 1))
            price = after
    return rows


def forecasts(spark, prices, net):
    returns = spark.createDataFrame(prices, "stock_name string, date date, prev_date date, price double, prev_price double, daily_return double")
    rows = forecast.forecast_rows(returns, spark.createDataFrame(net, "stock_name string, date date, net_sentiment long"))
    found = {(r.stock_name, r.date): r for r in forecast.monthly_forecasts(rows).collect()}
    return found, {(r.stock_name, r.date): list(r.inputs) for r in rows.collect()}


def test_monthly_forecasts(spark, prices):
    rng = random.Random(6)
    net = [(f"S{s}", d, rng.choice((-2, -1, 1, 2))) for s in range(6) for d in DAYS if rng.random() < 0.3]
    found, inputs = forecasts(spark, prices, net)
    sentiment, want = {(s, d): float(n) for s, d, n in net}, {}
    for s in {p[0] for p in prices}:
        mine = sorted((p for p in prices if p[0] == s), key=lambda p: p[1])
        for i, p in enumerate(mine):
            last = [q[5] for q in reversed(mine[max(i - 4, 0):i + 1])]
            if len(last) == 5 and None not in last:
                after = mine[i + 1] if i + 1 < len(mine) else None
                want[s, p[1]] = (after and after[1], after and after[3] > p[3])
                assert np.allclose(inputs[s, p[1]], [r * 100 for r in last] + [sentiment.get((s, p[1]), 0.0)])
    assert {k: (r.next_date, r.went_up) for k, r in found.items()} == want
    for month in {d.replace(day=1) for _, d in want}:
        train = [k for k, (after, _) in want.items() if after and after < month]
        tested = [r for k, r in found.items() if k[1].replace(day=1) == month]
        assert {r.n_train for r in tested} == {len(train)}
        if len(train) < 100:
            assert {r.p_up for r in tested} == {None}
            continue
        # At the optimum the loss has no slope.  Weights follow from the forecasts, since these are linear in log odds.
        x = np.array([[1.0, *inputs[r.stock_name, r.date]] for r in tested])
        weights = np.linalg.lstsq(x, np.array([np.log(r.p_up / (1 - r.p_up)) for r in tested]), rcond=None)[0]
        known = np.array([[1.0, *inputs[k]] for k in train])
        miss = 1 / (1 + np.exp(-known @ weights)) - np.array([want[k][1] for k in train])
        slope = known.T @ miss / len(train) + 0.02 * weights * (np.arange(7) > 0)
        assert np.abs(slope).max() < 1e-7
    assert any(r.p_up is not None for r in found.values())


def test_later_rows_change_no_earlier_forecast(spark, prices):
    whole, _ = forecasts(spark, prices, [])
    early, _ = forecasts(spark, [p for p in prices if p[1] < DAYS[70]], [])
    assert any(r.p_up is not None for r in early.values())
    for k, r in early.items():
        assert r.p_up == whole[k].p_up or abs(r.p_up - whole[k].p_up) < 1e-9


def test_extreme_inputs_and_one_sided_outcomes(spark):
    # Made-up rows: one input is a million times the others and settles every outcome.
    rows = [("A", DAYS[i % 25], DAYS[i % 25 + 1], i % 2 == 0, [1e6 if i % 2 == 0 else -1e6, 1.0, 0.0, -1.0, 2.0, 0.0]) for i in range(120)]
    later = [("A", dt.date(2026, 2, 3), None, None, [1e6, 0.0, 0.0, 0.0, 0.0, 0.0]), ("A", dt.date(2026, 2, 4), None, None, [-1e6, 0.0, 0.0, 0.0, 0.0, 0.0])]
    schema = "stock_name string, date date, next_date date, went_up boolean, inputs array<double>"
    p = {r.date: r.p_up for r in forecast.monthly_forecasts(spark.createDataFrame(rows + later, schema)).collect()}
    assert p[later[0][1]] > 0.99 and p[later[1][1]] < 0.01
    same = [(*r[:3], True, r[4]) for r in rows] + later
    assert {r.p_up for r in forecast.monthly_forecasts(spark.createDataFrame(same, schema)).collect()} == {None}
    assert forecast.monthly_forecasts(spark.createDataFrame([], schema)).collect() == []
