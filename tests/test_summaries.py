"""Summaries of model results, verdicts and answers, worked out again from the rows that they summarize."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from marketpulse.plans import prices, sentiment


@pytest.fixture(scope="module")
def results(spark, odd):
    return sentiment.model_reply_results(spark, odd).collect()


@pytest.fixture(scope="module")
def good(results):
    return [r for r in results if r.status == "success"]


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, abs_tol=1e-9)


def test_model_agreement(spark, odd, good):
    labels, names = defaultdict(dict), [r.alias for r in spark.read.parquet(f"{odd}/models.parquet").orderBy("model_ord").collect()]
    for r in good:
        labels[r.request_id][r.alias] = r.label
    got = {(r.alias_a, r.alias_b): r for r in sentiment.model_agreement(spark, odd).collect()}
    assert set(got) == set(combinations(names, 2))
    for (a, b), r in got.items():
        both = [x[a] == x[b] for x in labels.values() if a in x and b in x]
        assert (r.n_both, r.n_agree) == (len(both), sum(both)) and close(r.agreement, sum(both) / len(both) if both else None)


def test_model_failures(spark, odd, results):
    want, total = Counter((r.alias, r.status, r.error) for r in results), Counter(r.alias for r in results)
    got = sentiment.model_failure_summary(spark, odd).collect()
    assert {(r.alias, r.status, r.error): r.n for r in got} == want and all(close(r.share, r.n / total[r.alias]) for r in got)


def test_label_distribution_and_unmapped_labels(spark, odd, good):
    groups = defaultdict(list)
    for r in good:
        groups[r.alias, r.label].append(r)
    got = {(r.alias, r.label): r for r in sentiment.model_label_distribution(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        scores = [r.score for r in rows]
        assert (got[key].n, got[key].min_score, got[key].max_score) == (len(rows), min(scores), max(scores))
        assert close(got[key].avg_score, float(sum(scores)) / len(rows))
        assert got[key].n_very_high == sum(r.confidence == "very high confidence" for r in rows)
    want = {(*key, len(rows), min(r.request_id for r in rows)) for key, rows in groups.items() if key[1] not in ("positive", "negative", "neutral")}
    assert {tuple(r) for r in sentiment.unmapped_labels(spark, odd).select("alias", "label", "n", "first_request_id").collect()} == want


def test_confidence_bands(spark, odd):
    groups = defaultdict(list)
    for r in sentiment.ensemble_sentiment(spark, odd).where("status = 'scored'").collect():
        groups[r.final_label, r.final_confidence].append(r)
    got = {(r.final_label, r.final_confidence): r for r in sentiment.confidence_band_distribution(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        unanimous = sum(len({(m.status, m.label) for m in r.model_results.values()}) == 1 and r.final_label != "unknown" for r in rows)
        assert (got[key].n, got[key].n_unanimous) == (len(rows), unanimous)
        assert close(got[key].avg_score, float(sum(r.final_score for r in rows)) / len(rows))


def test_llm_outcomes(spark, odd):
    groups = defaultdict(list)
    for r in sentiment.llm_sentiment_report(spark, odd).collect():
        outcome = f"error: {r.errors[0]}" if r.status != "success" else "no_generation" if r.llama_output == "No generation returned" else "success"
        groups[outcome].append(r.text_length)
    got = {r.outcome: (r.n, r.avg_text_length) for r in sentiment.llm_outcome_summary(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for outcome, lengths in groups.items():
        known = [n for n in lengths if n is not None]
        assert got[outcome][0] == len(lengths) and close(got[outcome][1], sum(known) / len(known) if known else None)


def test_model_inputs(spark, odd):
    texts = {r.request_id: (r.company or "", r.text) if r.company is not None else ("a company", r.text)
             for r in sentiment.scorable_requests(sentiment.Tables(spark, odd)).collect()}
    models = [(r.alias, r.model_ord, r.model_id) for r in spark.read.parquet(f"{odd}/models.parquet").collect()]
    want = {(i, *m, f"News about {company}: {text}"[:512]) for i, (company, text) in texts.items() for m in models}
    assert {tuple(r) for r in sentiment.classifier_request_fanout(spark, odd).collect()} == want
    prompts = {r.request_id: (r.prompt, r.prompt_length) for r in sentiment.llm_prompts(spark, odd).collect()}
    assert prompts.keys() == texts.keys()
    for i, (company, text) in texts.items():
        assert prompts[i][0] == sentiment.LLM_PROMPT_TEMPLATE.format(company=company, text=text) and prompts[i][1] == len(prompts[i][0])


def test_price_revisions(spark, odd):
    t = prices.Tables(spark, odd)
    rows = prices.prices.price_rows(prices.prices.history_cells(t.history_payloads)).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.stock_name, r.date].append((r.fetched_at, r.request_id, r.price))
    want = {(*key, len({p for *_, p in g}), min(p for *_, p in g), max(p for *_, p in g), min(g)[1], max(g)[1])
            for key, g in groups.items() if len({p for *_, p in g}) > 1}
    assert {tuple(r) for r in prices.price_history_revisions(spark, odd).collect()} == want
