"""A text classifier that labels stories by the tone that stored verdicts found in others."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.text import alnum_terms
from marketpulse.operators.answers import LABELS
from marketpulse.plans import news, signals
from marketpulse.session import checkpoint_dir
from marketpulse.sources.tables import Tables

#: Words are hashed to so many features.
FEATURES = 1 << 17
#: How strongly weights are held near zero, and the most rounds of fitting.
PENALTY = 0.5
ROUNDS = 50


def split_of(news_id: Column) -> Column:
    """Stories for testing are chosen by their id."""
    return F.when(news_id.rlike("^[012]"), "test").otherwise("train")


def tone_labels(stories: DataFrame) -> DataFrame:
    """Adds ``label``, the likeliest of the labels of the train rows, and ``confidence``, its probability.

    ``stories`` has ``title``, ``description``, ``split`` and ``verdict_label``; only train rows' verdicts are read.  Both are null without train rows.
    """
    known = stories.where("split = 'train'")
    seen = [row[0] for row in known.select("verdict_label").distinct().orderBy("verdict_label").collect()]  # at most as many as labels exist
    if not seen:
        return stories.withColumns({"label": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    if len(seen) == 1:
        return stories.withColumns({"label": F.lit(seen[0]), "confidence": F.lit(1.0)})
    # A word says more in a headline than below it, so there it is a feature of its own too.
    headline, text = alnum_terms(F.coalesce("title", F.lit(""))), alnum_terms(F.concat_ws(" ", "title", "description"))
    words = F.concat(text, F.transform(headline, lambda w: F.concat(F.lit("headline "), w)))
    hashed = HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True)
    featured = hashed.transform(stories.withColumn("_words", words))
    place = F.array_position(F.lit(seen), F.col("verdict_label")) - 1
    model = LogisticRegression(featuresCol="_features", labelCol="_place", probabilityCol="_shares", regParam=PENALTY, maxIter=ROUNDS, family="multinomial").fit(
        featured.where("split = 'train'").select("_features", place.cast("double").alias("_place")))
    return (model.transform(featured).withColumn("label", F.element_at(F.lit(seen), F.col("prediction").cast("int") + 1))
            .withColumn("confidence", F.array_max(vector_to_array("_shares"))).select(*stories.columns, "label", "confidence"))


def story_tone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every story with the verdict on its article, if there is one, and the label that its text suggests."""
    t = Tables(spark, data_dir)
    verdicts = signals.latest_verdicts(t).where(F.col("final_label").isin(*LABELS)).select(F.col("url").alias("link"), F.col("final_label").alias("verdict_label"))
    checkpoint_dir(spark)  # fitting reads the rows many times, so they are written once
    stories = (news.distinct_stories(t.feed_payloads).join(verdicts, "link", "left")
               .withColumn("split", F.when(F.col("verdict_label").isNull(), "unscored").otherwise(split_of(F.col("news_id"))))
               .select("news_id", "split", "verdict_label", "title", "description").checkpoint())
    return tone_labels(stories).select("news_id", "split", "verdict_label", "label", "confidence")
