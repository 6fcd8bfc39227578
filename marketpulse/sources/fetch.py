"""Distributed fetching: one HTTP request per row of a request table, with bounded retries.

Requests are spread over ``partitions`` tasks, so the partition count caps
concurrent outbound connections.  Every attempt lands as its own row
(status, body, error, fetch time), which is the shape the payload tables
have; parsing happens later, in replayable Spark jobs.  Calls are made at
least once: Spark may re-run a task, so land the output before using it
twice.

The transport is injected: ``transport_factory()`` runs once per task and
returns ``send(url, params, headers, timeout_s) -> (status_code, body)``,
raising on network errors.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.sources.tables import Tables

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("timeout_s", T.IntegerType()), T.StructField("max_attempts", T.IntegerType())])

LANDED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType())])

ERR_MAX_RETRIES = "Max retries exceeded"


@dataclasses.dataclass(frozen=True)
class RetryPolicy:
    """After a failed try ``n`` (1-based) wait ``base_delay_s * 2**(n-1)``; each request says how often it is tried.

    A try fails on a network error or a status other than ``ok_status``.
    There is no wait after the last try.
    """

    base_delay_s: float = 2.0
    ok_status: int = 200

    def delay(self, attempt: int) -> float:
        return self.base_delay_s * (2 ** (attempt - 1))


#: What price histories are asked for, beside the stock.
HISTORY_PARAMS = {"period": "6m", "filter": "price"}
BROWSER_HEADERS = {"User-Agent": "Mozilla/5.0"}
#: Seconds to wait for an answer, and tries, of each source.
LIMITS = {"history": (30, 1), "quote": (5, 3), "feed": (10, 1), "article": (10, 1)}


def _fetch_partition(transport_factory: Callable, policy: RetryPolicy, sleep: Callable[[float], None],
                     clock: Callable[[], dt.datetime]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport_factory()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                for attempt in range(1, r.max_attempts + 1):
                    at = clock()
                    try:
                        status, body = send(r.url, dict(r.params), dict(r.headers), r.timeout_s)
                        err = None
                    except Exception as exc:  # a network failure is data, not a task failure
                        status, body, err = None, None, str(exc)
                    out.append((r.request_id, r.source, r.key, r.url, attempt, status, body, err, at))
                    if status == policy.ok_status:
                        break
                    if attempt < r.max_attempts:
                        sleep(policy.delay(attempt))
            yield pd.DataFrame(out, columns=[f.name for f in LANDED_SCHEMA.fields]).astype(
                {"status_code": "Int32", "attempt": "int32"})
    return run


def fetch_requests(requests: DataFrame, transport_factory: Callable, policy: RetryPolicy = RetryPolicy(),
                   partitions: int | None = None, sleep: Callable[[float], None] = time.sleep,
                   clock: Callable[[], dt.datetime] | None = None) -> DataFrame:
    """Run every request of ``requests`` (:data:`REQUEST_SCHEMA`) and land one row per attempt."""
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    req = requests.select(*[F.col(f.name).cast(f.dataType) for f in REQUEST_SCHEMA.fields])
    n = partitions or req.sparkSession.sparkContext.defaultParallelism
    return req.repartition(n).mapInPandas(_fetch_partition(transport_factory, policy, sleep, clock), LANDED_SCHEMA)


def _text_map(pairs: dict[str, str | Column]) -> Column:
    flat = [F.lit(x) if isinstance(x, str) else x for pair in pairs.items() for x in pair]
    return F.create_map(*flat).cast("map<string,string>")


def _requests(targets: DataFrame, source: str, target: str, params: dict, headers: dict) -> DataFrame:
    timeout_s, max_attempts = LIMITS[source]
    return targets.select(F.lit(source).alias("source"), F.col(target).alias("target"), _text_map(params).alias("params"),
                          _text_map(headers).alias("headers"), F.lit(timeout_s).alias("timeout_s"), F.lit(max_attempts).alias("max_attempts"))


def request_list(watchlist: DataFrame, feeds: DataFrame, articles: DataFrame) -> DataFrame:
    """One polling round's requests: a price history and a quote for each listed symbol, each feed, and each requested article.

    Access keys are no part of a request; the transport adds them on sending.
    """
    symbols, symbol = watchlist.select("symbol").distinct(), F.col("symbol")
    urls = articles.where(F.col("url") != "").select("url").distinct()
    return (_requests(symbols, "history", "symbol", {"stock_name": symbol, **HISTORY_PARAMS}, {})
            .unionByName(_requests(symbols, "quote", "symbol", {"name": symbol}, {}))
            .unionByName(_requests(feeds.select("feed_url").distinct(), "feed", "feed_url", {}, BROWSER_HEADERS))
            .unionByName(_requests(urls, "article", "url", {}, BROWSER_HEADERS)))


def addressed(requests: DataFrame, services: dict[str, str]) -> DataFrame:
    """Requests ready to send: ``services`` has the address of each source whose target is no address itself.

    ``request_id`` is a hash of source, target and address, so it stays the same from run to run.
    """
    url = F.coalesce(_text_map(services)[F.col("source")], F.col("target"))
    named = requests.withColumn("url", url).withColumnRenamed("target", "key")
    return named.withColumn("request_id", F.xxhash64("source", "key", "url")).select(*[f.name for f in REQUEST_SCHEMA.fields])


def fetch_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests of one polling round over all sources."""
    t = Tables(spark, data_dir)
    return request_list(t.watchlist, t.feed_payloads, t.article_requests)
