"""Current-price (quote) operators: resolve retried requests, read prices, keyed store view.

A request (``fetch_id``) is tried up to three times.  Its first attempt that
did not fail decides the outcome.  Prices pass through as the text the reply
held: a JSON string's content, or a JSON number's exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.text import strict_json
from marketpulse.functions.times import iso_compact

ERR_MAX_RETRIES = "Max retries exceeded"
ERR_BAD_BODY = "Bad quote body"
#: Text stored for a price key that the reply does not hold.
ABSENT_PRICE = "0.0"
EXCHANGES = ("BSE", "NSE")

OUTCOME_COLUMNS = ["fetch_id", "symbol", "bse_price", "nse_price", "timestamp", "last_updated",
                   "error", "attempts"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with redeliveries (same payload_id, same content) counted once."""
    return payloads.dropDuplicates(["payload_id"])


def _number_text(body: Column, key: str) -> Column:
    """The exact text of a price that is a JSON number.

    Counts brackets sign by sign, so neither deep nor long replies matter.  Of repeated keys the last counts.
    """
    signs = F.regexp_extract_all(body, F.lit(r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[{}\[\]]|-?[0-9][0-9.eE+\-]*+'), F.lit(0))
    none = F.lit(None).cast("string")
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("inside"), F.lit("").alias("last"), none.alias("found"))

    def step(at: Column, sign: Column) -> Column:
        opens, closes = sign.isin("{", "["), sign.isin("}", "]")
        enters = (at["depth"] == 1) & (sign == "{") & at["last"].rlike(r'^"currentPrice"\s*:$')
        is_price = at["inside"] & (at["depth"] == 2) & at["last"].rlike(f'^"{key}"\\s*:$') & sign.rlike("^[-0-9]")
        return F.struct((at["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"),
                        (enters | (at["inside"] & ~(closes & (at["depth"] == 2)))).alias("inside"), sign.alias("last"),
                        F.when(is_price, sign).when(enters, none).otherwise(at["found"]).alias("found"))

    return F.aggregate(signs, start, step, lambda at: at["found"])


def _price_text(body: Column, has_cp: Column, cp: Column, key: str) -> Column:
    val = cp[key]
    kind = F.schema_of_variant(val)
    numeric = kind.rlike(r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)")
    text = (F.when(F.is_variant_null(val), F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(val, "$", "string"))
            .when(numeric, F.coalesce(_number_text(body, key), F.to_json(val)))
            .otherwise(F.to_json(val)))
    return F.when(~F.coalesce(has_cp, F.lit(False)) | ~F.map_contains_key(cp, key), F.lit(ABSENT_PRICE)) \
        .otherwise(text)


def resolve_outcomes(payloads: DataFrame) -> DataFrame:
    """One outcome per ``fetch_id`` with the outcome columns plus the deciding payload.

    Extra columns: ``decided_landed_at``, ``decided_payload_id`` (the last-write
    order of the keyed store) and ``first_fetched_at`` (attempt 1, else the
    earliest attempt).  Grouping is by ``fetch_id``, which holds at most a
    few attempts, so a hot symbol does not concentrate work.
    """
    # A redelivered attempt changes none of the aggregates, so copies need no shuffle of their own.
    p = payloads.select(
        "fetch_id", "symbol", "attempt", "body", "fetched_at", "landed_at", "payload_id",
        ((F.col("status_code") == 200) & strict_json(F.col("body")).isNotNull()).alias("_ok"))
    ok_attempt = F.when(F.coalesce(F.col("_ok"), F.lit(False)), F.col("attempt"))
    decider = F.struct("body", "fetched_at", "landed_at", "payload_id")
    agg = p.groupBy("fetch_id").agg(
        F.min_by("symbol", "attempt").alias("symbol"),
        F.min_by(decider, ok_attempt).alias("_d"),
        F.size(F.collect_set("attempt")).alias("attempts"),
        F.min_by("fetched_at", "attempt").alias("first_fetched_at"))
    # The deciding body is parsed once into columns; later expressions read them.
    agg = agg.withColumn("_root", F.try_variant_get(F.try_parse_json(F.col("_d.body")), "$", "map<string,variant>"))
    agg = agg.withColumn("_cp", F.try_variant_get(F.col("_root")["currentPrice"], "$", "map<string,variant>"))
    body = F.col("_d.body")
    root = F.col("_root")
    has_cp = F.map_contains_key(root, "currentPrice")
    cp = F.col("_cp")
    decided = F.col("_d").isNotNull()
    success = decided & root.isNotNull() & (~has_cp | cp.isNotNull())
    error = (F.when(~decided, F.lit(ERR_MAX_RETRIES))
             .when(~success, F.lit(ERR_BAD_BODY)))
    ts = F.when(success, F.col("_d.fetched_at"))
    return agg.select(
        "fetch_id", "symbol",
        F.when(success, _price_text(body, has_cp, cp, "BSE")).alias("bse_price"),
        F.when(success, _price_text(body, has_cp, cp, "NSE")).alias("nse_price"),
        ts.alias("timestamp"), ts.alias("last_updated"),
        error.alias("error"), "attempts",
        F.col("_d.landed_at").alias("decided_landed_at"),
        F.col("_d.payload_id").alias("decided_payload_id"),
        "first_fetched_at")


def outcome_columns(outcomes: DataFrame) -> DataFrame:
    """The eight reported outcome columns."""
    return outcomes.select(*OUTCOME_COLUMNS)


STORE_COLUMNS = ["symbol", "timestamp", "bse_price", "nse_price", "last_updated", "fetch_id"]


def store_latest(outcomes: DataFrame) -> DataFrame:
    """Keyed view of the quote store: one row per (symbol, timestamp), last write wins.

    The last write is the success whose deciding attempt landed last (then the
    largest payload id).  A partial-then-final aggregation on the key.
    """
    ok = outcomes.where(F.col("error").isNull())
    order = F.struct("decided_landed_at", "decided_payload_id")
    row = F.struct("bse_price", "nse_price", "last_updated", "fetch_id")
    return (ok.groupBy("symbol", "timestamp").agg(F.max_by(row, order).alias("_w"))
            .select("symbol", "timestamp", "_w.bse_price", "_w.nse_price", "_w.last_updated", "_w.fetch_id"))


def report_text() -> Column:
    """An outcome as the compact JSON object a poll returns."""
    ok = F.to_json(F.struct(
        F.col("symbol"), F.col("bse_price"), F.col("nse_price"),
        iso_compact(F.col("timestamp")).alias("timestamp"),
        iso_compact(F.col("last_updated")).alias("last_updated")),
        {"ignoreNullFields": "false"})
    bad = F.to_json(F.struct("symbol", "error"), {"ignoreNullFields": "false"})
    return F.when(F.col("error").isNull(), ok).otherwise(bad)


def report_json(outcomes: DataFrame) -> DataFrame:
    """Each request's outcome as JSON."""
    return outcomes.select("fetch_id", report_text().alias("report"))
