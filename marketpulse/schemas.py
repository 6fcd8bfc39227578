"""Fixed schemas of the landed inputs and of the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed inputs, as the fetch jobs write them.
QUOTE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

HISTORY_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("stock_name", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("filter", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEED_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed_ord", T.IntegerType()),
    T.StructField("feed_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Stored outputs.
PRICE_HISTORY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock_name", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
])

NEWS = T.StructType([
    T.StructField("news_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("published_date", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("related_companies", T.ArrayType(T.StringType())),
    T.StructField("matched_keywords", T.ArrayType(T.StringType())),
])

QUOTE_OUTCOME = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bse_price", T.StringType()),
    T.StructField("nse_price", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])

SCORE = T.DecimalType(5, 4)

MODEL_RESULT = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", SCORE),
    T.StructField("confidence", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("raw_response", T.StringType()),
])
