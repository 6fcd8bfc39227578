"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the landed tables as views named after them and returns
the same rows as the Spark job registered under the same name; the tests run
both and compare.
"""

from __future__ import annotations

SCORING_REQUEST_DEDUP = """
SELECT url, coalesce(company, 'a company') AS company_key,
       arg_min(request_id, (requested_at, request_id)) AS keep_request_id,
       count(*) AS n_requests, max(requested_at) AS last_requested
FROM article_requests
WHERE url IS NOT NULL AND url <> ''
GROUP BY 1, 2
"""

QUOTE_UNKNOWN_SYMBOLS = """
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM quote_payloads),
s AS (SELECT symbol, count(*) AS n_payloads, min(fetched_at) AS first_fetched,
             max(fetched_at) AS last_fetched FROM p GROUP BY symbol)
SELECT s.symbol, s.n_payloads, s.first_fetched, s.last_fetched, w.symbol AS suggestion
FROM s LEFT JOIN watchlist w ON w.symbol = upper(trim(s.symbol))
WHERE s.symbol NOT IN (SELECT symbol FROM watchlist)
"""

STATEMENTS: dict[str, str] = {
    "scoring_request_dedup": SCORING_REQUEST_DEDUP,
    "quote_unknown_symbols": QUOTE_UNKNOWN_SYMBOLS,
}
