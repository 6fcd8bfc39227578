"""Sentiment jobs: per-model results, votes, article text, the ensemble and LLM reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.arrays import ordered_pairs
from marketpulse.functions.text import prefix_code_points, snippet_with_ellipsis, strict_json
from marketpulse.functions.times import utc_day
from marketpulse.operators import answers, articles, reliability, sentiment
from marketpulse.schemas import SCORE
from marketpulse.sources.tables import Tables

#: Company name used when a request names none.
DEFAULT_COMPANY = "a company"
ERR_URL_REQUIRED = "URL parameter is required"
ERR_FETCH_FAILED = "Failed to fetch article"
ERR_MISSING_URL = "Missing URL"
#: Longest classifier input, in code points, company prefix included.
CLASSIFIER_LIMIT = 512
SNIPPET_CHARS = 200
LLM_SNIPPET_CHARS = 120
NO_GENERATION = "No generation returned"
#: The generative model's instructions; ``{company}`` and ``{text}`` are filled in.
LLM_PROMPT_TEMPLATE = (
    "Perform a sentiment analysis for the following news article about {company}.\n\n"
    "Text:\n{text}\n\n"
    "Return the sentiment as one of: positive, negative, or neutral. "
    "Also provide a confidence score between 0 and 1 in JSON format.")


def model_list(models: DataFrame) -> Column:
    """The configured classifiers in vote order: an array of struct(model_ord, alias, model_id), as a subquery."""
    model = F.struct(F.col("model_ord").cast("int").alias("model_ord"), "alias", "model_id")
    return models.agg(F.sort_array(F.collect_list(model))).scalar()


def company_or_default(company: Column) -> Column:
    return F.coalesce(company, F.lit(DEFAULT_COMPANY))


def url_missing(url: Column) -> Column:
    return url.isNull() | (url == "")


# ---------------------------------------------------------------- per-model results and votes

def results_frame(t: Tables) -> DataFrame:
    return sentiment.model_results(t.model_replies, t.models, t.label_map)


def model_reply_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored classifier reply as a standardized per-model result."""
    r = results_frame(Tables(spark, data_dir))
    return r.select("request_id", "alias", F.col("model_ord").cast("int").alias("model_ord"), "model", "status",
                    "label", "score", "confidence", "error", "raw_response")


def vote_stored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-vote verdict of each request's stored classifier results."""
    return sentiment.voted(results_frame(Tables(spark, data_dir)))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of classifiers gives the same label on the same request."""
    t = Tables(spark, data_dir)
    pairs = t.models.agg(F.sort_array(F.collect_list(F.struct("model_ord", "alias"))).alias("m"))
    pairs = (pairs.where(F.size("m") >= 2).select(F.explode(ordered_pairs(F.col("m"))).alias("p"))
             .select(F.col("p.a.alias").alias("alias_a"), F.col("p.b.alias").alias("alias_b")))
    by = sentiment.results_by_request(results_frame(t))
    ok = by.select(F.filter("results", lambda r: r["status"] == sentiment.STATUS_SUCCESS).alias("ok"))
    both = (ok.where(F.size("ok") >= 2).select(F.explode(ordered_pairs(F.col("ok"))).alias("p"))
            .groupBy(F.col("p.a.alias").alias("alias_a"), F.col("p.b.alias").alias("alias_b"))
            .agg(F.count(F.lit(1)).alias("n_both"),
                 F.count(F.when(F.col("p.a.label") == F.col("p.b.label"), 1)).alias("n_agree")))
    zero = F.lit(0).cast("long")
    return (pairs.join(both, ["alias_a", "alias_b"], "left")
            .select("alias_a", "alias_b", F.coalesce("n_both", zero).alias("n_both"),
                    F.coalesce("n_agree", zero).alias("n_agree"))
            .withColumn("agreement", F.when(F.col("n_both") > 0, F.col("n_agree") / F.col("n_both"))))


def model_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier results counted by model, status and error message."""
    r = results_frame(Tables(spark, data_dir))
    per = r.groupBy("alias", "status", "error").agg(F.count(F.lit(1)).alias("n"))
    tot = r.groupBy("alias").agg(F.count(F.lit(1)).alias("_tot"))
    return per.join(tot, "alias").select("alias", "status", "error", "n", (F.col("n") / F.col("_tot")).alias("share"))


def model_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of standardized labels and scores per classifier."""
    r = results_frame(Tables(spark, data_dir)).where(F.col("status") == sentiment.STATUS_SUCCESS)
    return r.groupBy("alias", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.count(F.when(F.col("confidence") == "very high confidence", 1)).alias("n_very_high"))


#: The standardized sentiment vocabulary.
VOCABULARY = ["positive", "negative", "neutral"]


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful results whose label fell outside positive, negative and neutral."""
    r = results_frame(Tables(spark, data_dir))
    odd = r.where((F.col("status") == sentiment.STATUS_SUCCESS) & ~F.col("label").isin(*VOCABULARY))
    return odd.groupBy("alias", "label").agg(F.count(F.lit(1)).alias("n"),
                                             F.min("request_id").alias("first_request_id"))


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each classifier says each label when a given label is true, learned from the answers alone."""
    r = results_frame(Tables(spark, data_dir))
    return reliability.label_shares(r.where((F.col("status") == sentiment.STATUS_SUCCESS) & F.col("label").isin(*VOCABULARY)), VOCABULARY)


# ---------------------------------------------------------------- article text

def article_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every successfully downloaded page."""
    t = Tables(spark, data_dir)
    return articles.extracted_pages(t.article_pages).select("page_id", "url", "text", "text_length")


def article_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page layouts extraction relies on, and how often it yields empty text."""
    t = Tables(spark, data_dir)
    x = articles.extracted_pages(t.article_pages)
    return x.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count(F.when(F.col("text") == "", 1)).alias("n_empty"),
        F.avg("text_length").alias("avg_length"), F.max("text_length").alias("max_length"))


def scoring_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated scoring requests collapsed to one per (url, company)."""
    t = Tables(spark, data_dir)
    r = t.article_requests.where(~url_missing(F.col("url")))
    return (r.withColumn("company_key", company_or_default(F.col("company")))
            .groupBy("url", "company_key").agg(
                F.min_by("request_id", F.struct("requested_at", "request_id")).alias("keep_request_id"),
                F.count(F.lit(1)).alias("n_requests"), F.max("requested_at").alias("last_requested")))


def requests_with_text(t: Tables, max_text: int | None = None) -> DataFrame:
    """Every article request with its url check and its page's text (when readable).

    The page text is extracted once per url and joined to the requests by url;
    AQE splits the partition of a url requested very often.  With ``max_text``,
    texts are cut to that many code points before the join.
    """
    texts = articles.latest_texts(t.article_pages)
    if max_text is not None:
        texts = texts.withColumn("text", prefix_code_points(F.col("text"), max_text))
    req = t.article_requests.select("request_id", "url", "company", "requested_at",
                                    url_missing(F.col("url")).alias("_no_url"))
    j = req.join(texts.withColumnRenamed("url", "_url"), req["url"] == F.col("_url"), "left").drop("_url")
    readable = ~F.col("_no_url") & F.coalesce(F.col("ok"), F.lit(False))
    return j.withColumn("_readable", readable)


def scorable_requests(t: Tables, max_text: int | None = None) -> DataFrame:
    return requests_with_text(t, max_text).where("_readable")


def scored_requests(t: Tables) -> DataFrame:
    """The requests that :func:`ensemble_frame` scores, without the cost of their verdicts."""
    return scorable_requests(t).select("request_id", "url", company_or_default(F.col("company")).alias("company"),
                                       F.col("requested_at").alias("timestamp"))


def classifier_request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One classifier input per scorable request and model, cut to the classifier limit."""
    t = Tables(spark, data_dir)
    text = F.concat(F.lit("News about "), company_or_default(F.col("company")), F.lit(": "), F.col("text"))
    s = scorable_requests(t, CLASSIFIER_LIMIT).select("request_id", prefix_code_points(text, CLASSIFIER_LIMIT).alias("input_text"),
                                    F.explode(model_list(t.models)).alias("_m"))
    return s.select("request_id", "_m.alias", "_m.model_ord", "_m.model_id", "input_text")


def llm_prompt(company: Column, text: Column) -> Column:
    """The generative model's prompt for an article about ``company``."""
    head, rest = LLM_PROMPT_TEMPLATE.split("{company}")
    mid, tail = rest.split("{text}")
    return F.concat(F.lit(head), company, F.lit(mid), text, F.lit(tail))


def llm_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generative model's prompt for every request with downloadable text."""
    t = Tables(spark, data_dir)
    p = llm_prompt(company_or_default(F.col("company")), F.col("text"))
    return (scorable_requests(t).select("request_id", p.alias("prompt"))
            .withColumn("prompt_length", F.length("prompt").cast("int")))


# ---------------------------------------------------------------- ensemble verdicts

STATUS_INVALID = "invalid"
STATUS_FETCH_FAILED = "fetch_failed"
STATUS_SCORED = "scored"


def ensemble_frame(t: Tables) -> DataFrame:
    """Ensemble verdict of every article request (see :func:`ensemble_sentiment`)."""
    results = sentiment.results_by_request(results_frame(t))
    req = (requests_with_text(t).join(results, "request_id", "left")
           .withColumn("_models", model_list(t.models)))
    have = F.coalesce(F.col("results"), F.array().cast(results.schema["results"].dataType))

    def complete(m):
        found = F.get(F.filter(have, lambda r: r["alias"] == m["alias"]), 0)
        missing = F.struct(m["model_ord"].alias("model_ord"), m["alias"].alias("alias"),
                           F.lit(None).cast("string").alias("label"), F.lit(None).cast(SCORE).alias("score"),
                           F.lit(None).cast("string").alias("confidence"), m["model_id"].alias("model"),
                           F.lit(sentiment.STATUS_FAILED).alias("status"),
                           F.lit(sentiment.ERR_NO_REPLY).alias("error"),
                           F.lit(None).cast("string").alias("raw_response"))
        return F.coalesce(found, missing)

    full = F.transform("_models", complete)
    status = (F.when(F.col("_no_url"), F.lit(STATUS_INVALID))
              .when(~F.col("_readable"), F.lit(STATUS_FETCH_FAILED)).otherwise(F.lit(STATUS_SCORED)))
    x = req.select("request_id", "url", company_or_default(F.col("company")).alias("company"),
                   F.col("requested_at").alias("timestamp"), status.alias("status"), "text", "text_length",
                   full.alias("_full"))
    scored = F.col("status") == STATUS_SCORED
    verdict = sentiment.vote(F.col("_full"))
    result_map = F.map_from_entries(F.transform("_full", lambda r: F.struct(
        r["alias"], F.struct(*[r[f].alias(f) for f in sentiment.RESULT_FIELDS]))))
    return x.select(
        "request_id", "url", "company", "timestamp", "status",
        F.when(F.col("status") == STATUS_INVALID, F.lit(ERR_URL_REQUIRED))
         .when(F.col("status") == STATUS_FETCH_FAILED, F.lit(ERR_FETCH_FAILED)).alias("error"),
        F.when(scored, F.col("text_length")).alias("text_length"),
        F.when(scored, snippet_with_ellipsis(F.col("text"), SNIPPET_CHARS)).alias("text_snippet"),
        F.when(scored, verdict["final_label"]).alias("final_label"),
        F.when(scored, verdict["final_score"]).alias("final_score"),
        F.when(scored, verdict["final_confidence"]).alias("final_confidence"),
        F.when(scored, result_map).alias("model_results"),
        F.when(scored, verdict["n_success"]).alias("_n_success"),
        F.when(scored, F.size(F.array_distinct(F.transform(
            F.filter("_full", lambda r: r["status"] == sentiment.STATUS_SUCCESS), lambda r: r["label"]))))
         .alias("_n_labels"))


ENSEMBLE_COLUMNS = ["request_id", "url", "company", "timestamp", "status", "error", "text_length",
                    "text_snippet", "final_label", "final_score", "final_confidence", "model_results"]


def ensemble_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, extract, gather three classifiers' results and vote, per article request."""
    return ensemble_frame(Tables(spark, data_dir)).select(*ENSEMBLE_COLUMNS)


def confidence_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How scored verdicts spread over final labels and confidence bands."""
    e = ensemble_frame(Tables(spark, data_dir)).where(F.col("status") == STATUS_SCORED)
    n_models = F.size(F.map_keys("model_results"))
    unanimous = (F.col("_n_success") == n_models) & (F.col("_n_labels") == 1)
    return e.groupBy("final_label", "final_confidence").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("final_score").cast("double")).alias("avg_score"),
        F.count(F.when(unanimous, 1)).alias("n_unanimous"))


# ---------------------------------------------------------------- generative model reports

STATUS_ERROR = "error"


def llm_report_frame(t: Tables) -> DataFrame:
    req = requests_with_text(t)
    order = F.struct("replied_at", "reply_id")
    replies = (t.llm_replies.groupBy("request_id")
               .agg(F.max_by(F.struct("response", "error"), order).alias("_r")))
    j = req.join(replies, "request_id", "left")
    v = F.try_parse_json(F.col("_r.response"))
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    gen = obj["generation"]
    gen_text = (F.when(F.schema_of_variant(gen) == "STRING", F.variant_get(gen, "$", "string"))
                .when(F.is_variant_null(gen), F.lit(None).cast("string")).otherwise(F.to_json(gen)))
    has_reply = F.col("_r").isNotNull()
    reply_err = (F.when(~has_reply, F.lit(sentiment.ERR_NO_REPLY))
                 .when(F.col("_r.error").isNotNull(), F.col("_r.error"))
                 .when(obj.isNull(), F.lit(sentiment.ERR_INVALID_JSON)))
    output = F.when(F.map_contains_key(obj, "generation"), gen_text).otherwise(F.lit(NO_GENERATION))
    readable = F.col("_readable")
    error_list = (F.when(F.col("_no_url"), F.array(F.lit(ERR_MISSING_URL)))
                  .when(~readable, F.array(F.lit(ERR_FETCH_FAILED)))
                  .when(reply_err.isNotNull(), F.array(reply_err))
                  .otherwise(F.array().cast("array<string>")))
    ok = readable & reply_err.isNull()
    return j.select(
        "request_id",
        F.when(ok, F.lit("success")).otherwise(F.lit(STATUS_ERROR)).alias("status"),
        F.col("requested_at").alias("timestamp"),
        company_or_default(F.col("company")).alias("company"),
        F.when(readable, F.col("text_length")).alias("text_length"),
        F.when(readable, prefix_code_points(F.col("text"), LLM_SNIPPET_CHARS)).alias("snippet"),
        F.when(ok, output).alias("llama_output"),
        error_list.alias("errors"))


def llm_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article request: text metrics and the generative model's unparsed answer."""
    return llm_report_frame(Tables(spark, data_dir))


def llm_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generative-model report outcomes: successes, missing generations and each error."""
    r = llm_report_frame(Tables(spark, data_dir))
    outcome = (F.when((F.col("status") == "success") & (F.col("llama_output") == NO_GENERATION),
                      F.lit("no_generation"))
               .when(F.col("status") == "success", F.lit("success"))
               .otherwise(F.concat(F.lit("error: "), F.get(F.col("errors"), 0))))
    return r.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("text_length").alias("avg_text_length"))


def llm_answer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and confidence in each generative-model answer, beside the classifiers' verdict on the same request."""
    t = Tables(spark, data_dir)
    report = llm_report_frame(t).where(F.col("status") == "success").select("request_id", "llama_output")
    read = report.withColumn("object", answers.answer_objects("llama_output"))
    in_json, word = F.col("object.sentiment").isNotNull(), answers.named_label(F.col("llama_output"))
    said = F.regexp_replace(F.lower("object.sentiment"), r"^\p{IsWhite_Space}++|\p{IsWhite_Space}++$", "")
    label = F.when(in_json, F.when(said.isin(*answers.LABELS), said)).otherwise(word)
    found = read.select("request_id", F.when(in_json, "json").when(word.isNotNull(), "text").otherwise("none").alias("found_in"),
                        label.alias("llm_label"), F.col("object.confidence").alias("llm_confidence"))
    # A request with an answer has a readable article, so its verdict is the vote of its replies.
    votes = sentiment.voted(results_frame(t)).select("request_id", "final_label")
    verdict = F.coalesce("final_label", F.lit(sentiment.UNKNOWN_LABEL))
    return found.join(votes, "request_id", "left").select(
        "request_id", "found_in", "llm_label", "llm_confidence", verdict.alias("ensemble_label"),
        F.when(verdict != sentiment.UNKNOWN_LABEL, F.col("llm_label") == verdict).alias("agrees"))


def llm_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that the generative model used each day, and those spent on articles that it had answered before."""
    t = Tables(spark, data_dir)
    reply = F.try_variant_get(strict_json(F.col("response")), "$", "map<string,variant>")

    def tokens(name: str) -> Column:
        count = F.col("_reply")[name]
        return F.when(F.schema_of_variant(count) == "BIGINT", F.try_variant_get(count, "$", "long")).otherwise(0)

    is_text = lambda name: F.schema_of_variant(F.col("_reply")[name]) == "STRING"
    replies = t.llm_replies.withColumn("_reply", reply).select(
        "request_id", F.struct("replied_at", "reply_id").alias("at"), F.coalesce(F.col("error").isNull() & is_text("generation"), F.lit(False)).alias("answered"),
        F.coalesce(tokens("prompt_token_count"), F.lit(0)).alias("prompt"), F.coalesce(tokens("generation_token_count"), F.lit(0)).alias("generated"),
        F.when(is_text("stop_reason"), F.try_variant_get(F.col("_reply")["stop_reason"], "$", "string") == "length").alias("cut"))
    asked = t.article_requests.where(~url_missing(F.col("url"))).select("request_id", "url", company_or_default(F.col("company")).alias("company"))
    # One row for each article and company, however often it was asked for.
    first = replies.where("answered").join(asked, "request_id").groupBy("url", "company").agg(F.min("at").alias("first"))
    known = replies.join(asked, "request_id", "left").join(first, ["url", "company"], "left")
    both = F.col("prompt") + F.col("generated")
    return known.groupBy(utc_day(F.col("at.replied_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_replies"), F.count(F.when(~F.col("answered"), 1)).alias("n_failed"),
        F.sum("prompt").alias("prompt_tokens"), F.sum("generated").alias("generation_tokens"),
        F.count(F.when(F.col("cut"), 1)).alias("n_cut"), F.sum(F.when(F.col("at") > F.col("first"), both).otherwise(0)).alias("repeat_tokens"))
