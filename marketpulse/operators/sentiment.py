"""Classifier replies to standardized results, and results to a voted verdict.

Scores are read from the reply's JSON as exact decimals, so rounding half up
to four places and the band thresholds behave as written.  The vote for one
request runs on the request's own list of results (one per model) with
array functions, so it needs one shuffle on ``request_id`` and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.scores import (band_of_mean, confidence_band, mean_score_half_up,
                                          round_score)
from marketpulse.functions.text import strict_json
from marketpulse.schemas import SCORE

STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"
ERR_INVALID_JSON = "Invalid JSON reply"
ERR_UNEXPECTED = "Unexpected response structure"
ERR_NO_REPLY = "no reply"
UNKNOWN_LABEL = "unknown"
#: Exact decimal type scores are read into before rounding.
RAW_SCORE = "decimal(38,18)"

RESULT_FIELDS = ["label", "score", "confidence", "model", "status", "error", "raw_response"]


def latest_replies(replies: DataFrame, models: DataFrame) -> DataFrame:
    """One reply per (request_id, model): the latest replied_at, then the largest reply_id.

    Redelivered replies (same reply_id) collapse in the same aggregation.
    The model list is a small reference table; Spark broadcasts it by size.
    """
    m = models.select("model_id", "alias", "model_ord", "label_case")
    r = replies.join(m, "model_id")
    order = F.struct("replied_at", "reply_id")
    row = F.struct("response", "error", "model_id")
    return (r.groupBy("request_id", "alias", "model_ord", "label_case")
            .agg(F.max_by(row, order).alias("_r"))
            .select("request_id", "alias", "model_ord", "label_case",
                    F.col("_r.model_id").alias("model"), F.col("_r.response").alias("response"),
                    F.col("_r.error").alias("reply_error")))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def predictions(v: Column) -> Column:
    """The prediction list of a parsed reply ``v`` as ``array<variant>``, or null when it has none.

    A list whose first element is a list gives that first list; any other
    list gives itself; an object with a ``label`` gives a one-element list.
    """
    arr = F.try_variant_get(v, "$", "array<variant>")
    first = F.get(arr, 0)
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    return (F.when(F.coalesce(_kind(first).startswith("ARRAY"), F.lit(False)),
                   F.try_variant_get(first, "$", "array<variant>"))
            .when(arr.isNotNull(), arr)
            .when(F.coalesce(F.map_contains_key(obj, "label"), F.lit(False)), F.array(v)))


def top_prediction(preds: Column) -> Column:
    """Highest-scoring prediction, the earliest in list order on ties: struct(label, score)."""
    ranked = F.transform(preds, lambda p, i: F.struct(
        F.try_variant_get(p, "$.score", RAW_SCORE).alias("score"), (-i).alias("neg_pos"),
        _label_text(p).alias("label")))
    return F.array_max(ranked)


def _label_text(p: Column) -> Column:
    label = F.try_variant_get(p, "$.label", "variant")
    return F.when(_kind(label) == "STRING", F.variant_get(label, "$", "string")) \
        .when(label.isNotNull() & ~F.is_variant_null(label), F.to_json(label))


def standardize(replies: DataFrame, label_map: DataFrame) -> DataFrame:
    """Per-model results (request_id, alias, model_ord, model, status, label, score, ...).

    The top label is folded to the model's case, mapped through ``label_map``,
    and otherwise loses every ``label_``.  Score is rounded half up; the
    band uses the unrounded score.
    """
    parsed = replies.withColumn("_v", strict_json(F.col("response")))
    parsed = parsed.withColumn("_json", F.col("_v").isNotNull()).withColumn("_preds", predictions(F.col("_v")))
    parsed = parsed.withColumn("_top", top_prediction(F.col("_preds"))).drop("_v", "_preds")
    folded = F.when(F.col("label_case") == "upper", F.upper("_top.label")).otherwise(F.lower("_top.label"))
    ok = (F.col("reply_error").isNull() & F.col("_top").isNotNull()
          & F.col("_top.label").isNotNull() & F.col("_top.score").isNotNull())
    lm = label_map.select("alias", F.col("raw_label").alias("_folded"), F.col("label").alias("_mapped")) \
        .dropDuplicates(["alias", "_folded"])
    x = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumn("_folded", F.when(F.col("_ok"), folded))
    x = x.join(lm, ["alias", "_folded"], "left")
    label = F.coalesce(F.col("_mapped"), F.replace(F.col("_folded"), F.lit("label_"), F.lit("")))
    error = (F.when(F.col("reply_error").isNotNull(), F.col("reply_error"))
             .when(~F.coalesce(F.col("_json"), F.lit(False)), F.lit(ERR_INVALID_JSON))
             .otherwise(F.lit(ERR_UNEXPECTED)))
    unexpected = F.col("reply_error").isNull() & F.coalesce(F.col("_json"), F.lit(False))
    return x.select(
        "request_id", "alias", "model_ord", "model",
        F.when(F.col("_ok"), STATUS_SUCCESS).otherwise(STATUS_FAILED).alias("status"),
        F.when(F.col("_ok"), label).alias("label"),
        F.when(F.col("_ok"), round_score(F.col("_top.score"))).alias("score"),
        F.when(F.col("_ok"), confidence_band(F.col("_top.score"))).alias("confidence"),
        F.when(~F.col("_ok"), error).alias("error"),
        F.when(~F.col("_ok") & unexpected, F.col("response")).alias("raw_response"))


def model_results(replies: DataFrame, models: DataFrame, label_map: DataFrame) -> DataFrame:
    """Standardized per-model results of every request that has a reply."""
    return standardize(latest_replies(replies, models), label_map)


def result_struct() -> Column:
    """The nested per-model result as stored in the verdict's map."""
    return F.struct(*[F.col(f) for f in RESULT_FIELDS])


def vote(results: Column) -> Column:
    """Verdict of an array of result structs (with model_ord): struct(final_label, final_score, ...).

    The label with most successful votes wins; a tie goes to the label whose
    earliest vote has the lowest model_ord.  The score is the half-up mean of
    the winner's rounded scores; the band uses the exact mean.
    """
    succ = F.filter(results, lambda r: r["status"] == STATUS_SUCCESS)
    labels = F.array_distinct(F.transform(succ, lambda r: r["label"]))

    def stats(label):
        mine = F.filter(succ, lambda r: r["label"] == label)
        tt = F.aggregate(mine, F.lit(0).cast("long"),
                         lambda acc, r: acc + (r["score"] * 10000).cast("long"))
        return F.struct(F.size(mine).alias("n"),
                        (-F.array_min(F.transform(mine, lambda r: r["model_ord"]))).alias("neg_ord"),
                        label.alias("label"), tt.alias("tt"))

    best = F.array_max(F.transform(labels, stats))
    n_success = F.size(succ)
    has = n_success > 0
    return F.struct(
        F.when(has, best["label"]).otherwise(F.lit(UNKNOWN_LABEL)).alias("final_label"),
        F.when(has, mean_score_half_up(best["tt"], best["n"]))
         .otherwise(F.lit(0).cast(SCORE)).alias("final_score"),
        F.when(has, band_of_mean(best["tt"], best["n"]))
         .otherwise(F.lit("low confidence")).alias("final_confidence"),
        n_success.cast("int").alias("n_success"))


def results_by_request(results: DataFrame) -> DataFrame:
    """Per request_id: its results as an array ordered by model_ord (bounded by the model count)."""
    item = F.struct(F.col("model_ord"), F.col("alias"), *[F.col(f) for f in RESULT_FIELDS])
    return results.groupBy("request_id").agg(F.sort_array(F.collect_list(item)).alias("results"))


def voted(results: DataFrame) -> DataFrame:
    """One verdict row per request_id that has at least one result."""
    by = results_by_request(results)
    return by.select("request_id", vote(F.col("results")).alias("_v")).select(
        "request_id", "_v.final_label", "_v.final_score", "_v.final_confidence", "_v.n_success")
