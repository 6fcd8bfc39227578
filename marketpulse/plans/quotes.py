"""Quote jobs: poll ingest, the keyed store view, reports and monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions.text import decimal_text_value, is_positive_decimal_text
from marketpulse.functions.times import seconds_between, utc_day
from marketpulse.operators import ordered, quotes
from marketpulse.sources.tables import Tables


def quote_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per quote request: the stored prices, or why there are none."""
    t = Tables(spark, data_dir)
    return quotes.outcome_columns(quotes.resolve_outcomes(t.quote_payloads))


def store_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quotes.store_latest(quotes.resolve_outcomes(t.quote_payloads))


def quote_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote store read as its keyed view: one row per (symbol, timestamp)."""
    return store_view(spark, data_dir).select(*quotes.STORE_COLUMNS)


def quote_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request outcome serialized as the JSON a poll reports."""
    t = Tables(spark, data_dir)
    return quotes.report_json(quotes.resolve_outcomes(t.quote_payloads))


def quote_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last stored quote of each symbol for each UTC day."""
    return daily_close_frame(store_view(spark, data_dir))


def daily_close_frame(store: DataFrame) -> DataFrame:
    order = F.struct("timestamp", "fetch_id")
    row = F.struct("timestamp", "bse_price", "nse_price", "fetch_id")
    return (store.withColumn("day", utc_day(F.col("timestamp")))
            .groupBy("symbol", "day")
            .agg(F.max_by(row, order).alias("_c"), F.count(F.lit(1)).alias("n_quotes"))
            .select("symbol", "day", "_c.timestamp", "_c.bse_price", "_c.nse_price", "_c.fetch_id", "n_quotes"))


def quote_bse_nse_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gap between the two exchanges for symbols quoted on both."""
    s = store_view(spark, data_dir)
    ok = s.where(is_positive_decimal_text(F.col("bse_price")) & is_positive_decimal_text(F.col("nse_price")))
    bse, nse = decimal_text_value(F.col("bse_price")), decimal_text_value(F.col("nse_price"))
    d = ok.select("symbol", utc_day(F.col("timestamp")).alias("day"), (bse - nse).alias("_s"),
                  (bse + nse).alias("_sum"))
    return d.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg("_s").alias("avg_spread"),
        F.avg(F.abs("_s") / (F.col("_sum") / 2) * 10000).alias("avg_abs_spread_bps"),
        F.max(F.abs("_s")).alias("max_abs_spread"))


def usable_nse(store: DataFrame) -> DataFrame:
    """Store rows whose NSE price is a decimal above zero, with ``nse`` as a number."""
    return (store.where(is_positive_decimal_text(F.col("nse_price")))
            .withColumn("nse", decimal_text_value(F.col("nse_price"))))


def intraday_bars_frame(store: DataFrame) -> DataFrame:
    """Hourly OHLC bars of the NSE price, aligned to whole UTC hours."""
    q = usable_nse(store)
    return (q.groupBy("symbol", F.window("timestamp", "1 hour").alias("w"))
            .agg(F.min_by("nse", "timestamp").alias("open"), F.max("nse").alias("high"),
                 F.min("nse").alias("low"), F.max_by("nse", "timestamp").alias("close"),
                 F.count(F.lit(1)).alias("n_quotes"))
            .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "open", "high", "low", "close", "n_quotes"))


def quote_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low and close of each symbol's NSE price."""
    return intraday_bars_frame(store_view(spark, data_dir))


def quote_error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day of first attempt: requests, successes and each failure kind."""
    t = Tables(spark, data_dir)
    o = quotes.resolve_outcomes(t.quote_payloads)
    return (o.withColumn("day", utc_day(F.col("first_fetched_at")))
            .groupBy("symbol", "day").agg(
                F.count(F.lit(1)).alias("n_fetches"),
                F.count(F.when(F.col("error").isNull(), 1)).alias("n_success"),
                F.count(F.when(F.col("error") == quotes.ERR_MAX_RETRIES, 1)).alias("n_max_retries"),
                F.count(F.when(F.col("error") == quotes.ERR_BAD_BODY, 1)).alias("n_bad_body"),
                F.sum("attempts").cast("long").alias("n_attempts"))
            .withColumn("error_rate", (F.col("n_fetches") - F.col("n_success")) / F.col("n_fetches")))


#: Moment the staleness report is taken at unless the caller names another.
DEFAULT_AS_OF = dt.datetime(2026, 6, 27, 0, 0, 0)


def quote_staleness(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each watch-list symbol, its latest stored quote at ``as_of`` and its age."""
    t = Tables(spark, data_dir)
    s = store_view(spark, data_dir)
    at = F.lit(as_of).cast("timestamp")
    last = (s.where(F.col("timestamp") <= at).groupBy("symbol")
            .agg(F.max_by(F.struct("timestamp", "nse_price"), F.struct("timestamp", "fetch_id")).alias("_l")))
    w = t.watchlist.select("symbol")
    return (w.join(last, "symbol", "left")
            .select("symbol", F.col("_l.timestamp").alias("last_quote"), F.col("_l.nse_price").alias("nse_price"),
                    F.floor(seconds_between(at, F.col("_l.timestamp"))).cast("long").alias("age_seconds")))


#: A payload is late when it lands more than this many seconds after its fetch.
LATE_AFTER_S = 600


def quote_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and fetch day: landing delays, late payloads and out-of-order arrivals."""
    t = Tables(spark, data_dir)
    p = quotes.distinct_payloads(t.quote_payloads).select("payload_id", "symbol", "fetched_at", "landed_at")
    # Latest fetch time among the symbol's payloads that landed strictly earlier.
    p = ordered.max_before(p, ["symbol"], "landed_at", "fetched_at", "_max_fetched_before")
    delay = seconds_between(F.col("landed_at"), F.col("fetched_at"))
    return (p.select("symbol", utc_day(F.col("fetched_at")).alias("day"), delay.alias("_d"),
                     (F.col("fetched_at") < F.col("_max_fetched_before")).alias("_ooo"))
            .groupBy("symbol", "day").agg(
                F.count(F.lit(1)).alias("n_payloads"),
                F.avg("_d").alias("avg_delay_s"), F.max("_d").alias("max_delay_s"),
                F.count(F.when(F.col("_d") > LATE_AFTER_S, 1)).alias("n_late"),
                F.count(F.when(F.col("_ooo"), 1)).alias("n_out_of_order")))


def quote_unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polled symbols that are not on the watch list, with a case/spacing suggestion."""
    t = Tables(spark, data_dir)
    p = quotes.distinct_payloads(t.quote_payloads)
    w = t.watchlist.select("symbol")
    stats = p.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    unknown = stats.join(w, "symbol", "left_anti")
    sugg = w.select(F.col("symbol").alias("suggestion"), F.col("symbol").alias("_norm"))
    return (unknown.withColumn("_norm", F.upper(F.trim(F.col("symbol"))))
            .join(sugg, "_norm", "left")
            .select("symbol", "n_payloads", "first_fetched", "last_fetched", "suggestion"))


#: Relative move between consecutive quotes that counts as a jump.
JUMP_THRESHOLD = 0.05


def quote_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive stored quotes of a symbol whose NSE price moves more than five percent."""
    q = usable_nse(store_view(spark, data_dir)).select("symbol", "timestamp", "nse")
    q = ordered.previous_row(q, ["symbol"], ["timestamp"], ["timestamp", "nse"])
    change = F.col("nse") / F.col("prev_nse") - 1
    return (q.where(F.col("prev_nse").isNotNull())
            .select("symbol", "timestamp", F.col("prev_timestamp"), "nse", "prev_nse", change.alias("change"))
            .where(F.abs(F.col("change")) > JUMP_THRESHOLD))


def approx_quote_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each symbol's NSE price."""
    q = usable_nse(store_view(spark, data_dir))
    pct = F.percentile_approx("nse", [0.5, 0.9, 0.99], 10000)
    return (q.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("symbol", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


def quote_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between the attempts of a quote request, and how many requests need more than one, per symbol and day."""
    t = Tables(spark, data_dir)
    first = F.struct("fetched_at", "payload_id")
    tries = (t.quote_payloads.groupBy("fetch_id", "attempt").agg(F.min_by(F.struct("fetched_at", "symbol"), first).alias("_a"))
             .select("fetch_id", "attempt", "_a.fetched_at", "_a.symbol"))
    request = Window.partitionBy("fetch_id").orderBy("attempt")
    gap = F.when(F.lead("attempt").over(request) == F.col("attempt") + 1,
                 F.unix_micros(F.lead("fetched_at").over(request)) - F.unix_micros("fetched_at"))
    requests = tries.withColumn("_gap", gap).groupBy("fetch_id").agg(
        F.min_by(F.struct("symbol", utc_day(F.col("fetched_at")).alias("day")), "attempt").alias("_r"),
        F.max("attempt").alias("_last"), F.count("_gap").alias("_n"), F.sum("_gap").alias("_sum"), F.max("_gap").alias("_max"))
    retried, gaps = F.count(F.when(F.col("_last") > 1, 1)), F.sum("_n")
    return requests.groupBy("_r.symbol", "_r.day").agg(
        F.count(F.lit(1)).alias("n_requests"), retried.alias("n_retried"), (retried / F.count(F.lit(1))).alias("retry_share"),
        gaps.alias("n_gaps"), F.when(gaps > 0, F.sum("_sum") / gaps / 1e6).alias("avg_gap_s"), (F.max("_max") / 1e6).alias("max_gap_s"))
