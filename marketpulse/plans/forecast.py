"""Forecasts of each stock's next price move, by monthly models that know only what came before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions.times import utc_day
from marketpulse.operators import prices
from marketpulse.plans import news, sentiment
from marketpulse.plans.prices import daily_returns_frame
from marketpulse.session import checkpoint_dir
from marketpulse.sources.tables import Tables

#: Returns and days of sentiment that a forecast looks back on.
RETURNS = 5
SENTIMENT_DAYS = 7
#: A month needs so many known outcomes for a model.
LEAST_TRAIN = 100
#: Weight of the squared weights beside the mean loss.
PENALTY = 0.01
#: Fitting ends when no weight moves by more than this, or after so many passes.
TOLERANCE = 1e-9
PASSES = 100


def sentiment_known_on(verdicts: DataFrame, stories: DataFrame) -> DataFrame:
    """Per ``ticker`` and ``date``: positive less negative verdicts of the last days, as known on that date.

    Of an article's verdicts the latest counts, so each counts from its day until the next one's.
    """
    order = F.struct("timestamp", "request_id")
    daily = verdicts.groupBy("url", utc_day(F.col("timestamp")).alias("day")).agg(F.max_by("final_label", order).alias("label"))
    replaced = F.lead("day").over(Window.partitionBy("url").orderBy("day"))
    until = F.least(F.date_add("day", SENTIMENT_DAYS - 1), F.date_sub(replaced, 1))
    value = F.when(F.col("label") == "positive", 1).when(F.col("label") == "negative", -1)
    counted = daily.select(F.col("url").alias("link"), value.alias("value"), F.sequence("day", until).alias("dates")).where("value is not null")
    told = stories.join(counted, "link").select(F.explode("related_companies").alias("ticker"), "value", "dates")
    return told.select("ticker", "value", F.explode("dates").alias("date")).groupBy("ticker", "date").agg(F.sum("value").alias("net_sentiment"))


def forecast_rows(returns: DataFrame, net: DataFrame) -> DataFrame:
    """One row per stock and day with enough returns behind it: ``inputs``, and the outcome where it is known.

    ``returns`` is as :func:`daily_returns_frame` gives it, ``net`` has ``stock_name``, ``date`` and ``net_sentiment``.
    """
    in_time = Window.partitionBy("stock_name").orderBy("date")
    last = [F.lag("daily_return", i).over(in_time) for i in range(RETURNS)]
    rows = returns.select("stock_name", "date", F.lead("date").over(in_time).alias("next_date"),
                          (F.lead("price").over(in_time) > F.col("price")).alias("went_up"), F.array(*last).alias("_last"))
    full = rows.where(F.forall("_last", lambda r: r.isNotNull())).join(net, ["stock_name", "date"], "left")
    inputs = F.concat(F.transform("_last", lambda r: r * 100), F.array(F.coalesce("net_sentiment", F.lit(0)).cast("double")))
    return full.select("stock_name", "date", "next_date", "went_up", inputs.alias("inputs"))


def _slopes(months: list[dt.date], weights: np.ndarray):
    """A task's part of each month's loss, gradient and curvature at its ``weights``, as one vector a month."""
    starts = np.array(months, dtype="datetime64[D]")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = weights.shape[1]
        total = np.zeros((len(starts), 1 + width + width * width))
        for batch in batches:
            x = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
            x = np.hstack([np.ones((len(x), 1)), x])
            sign = np.where(batch["went_up"].to_numpy(zero_copy_only=False), 1.0, -1.0)
            known = batch["next_date"].to_numpy(zero_copy_only=False).astype("datetime64[D]")
            for m, start in enumerate(starts):
                mine, y = x[known < start], sign[known < start]
                margin = y * (mine @ weights[m])
                miss = np.exp(-np.logaddexp(0, margin))  # the probability of the other outcome
                total[m] += np.concatenate([[np.logaddexp(0, -margin).sum()], -(y * miss) @ mine, ((mine.T * (miss * (1 - miss))) @ mine).ravel()])
        yield pa.record_batch({"month": np.arange(len(starts), dtype=np.int32), "sums": pa.array(list(total))})

    return add_up


def fitted_weights(known: DataFrame, months: list[dt.date], n_train: np.ndarray, width: int) -> np.ndarray:
    """Weights of each month's logistic regression, the intercept first.

    Newton's method for all months at once: a pass over the ``known`` outcomes adds up what each month's next step
    needs, so the rows stay where they are and a few numbers a month come back.  A step that makes a loss worse is halved.
    """
    ridge = np.full(width, PENALTY)
    ridge[0] = 0
    best, step = np.zeros((len(months), width)), np.zeros((len(months), width))
    best_loss = np.full(len(months), np.inf)
    for _ in range(PASSES):
        at = best - step
        sums = known.mapInArrow(_slopes(months, at), "month int, sums array<double>").select("month", F.posexplode("sums").alias("place", "value"))
        total = np.zeros((len(months), 1 + width + width * width))
        for r in sums.groupBy("month", "place").agg(F.sum("value").alias("value")).collect():
            total[r.month, r.place] = r.value
        total /= n_train[:, None]
        loss = total[:, 0] + (ridge * at ** 2).sum(axis=1)
        for m in range(len(months)):
            if loss[m] <= best_loss[m] + 1e-12:
                slope = total[m, 1:1 + width] + 2 * ridge * at[m]
                curve = total[m, 1 + width:].reshape(width, width) + np.diag(2 * ridge)
                best[m], best_loss[m], step[m] = at[m], min(loss[m], best_loss[m]), np.linalg.lstsq(curve, slope, rcond=None)[0]
            else:
                step[m] /= 2
        if np.abs(step).max() <= TOLERANCE:
            break
    return best - step


def monthly_forecasts(rows: DataFrame) -> DataFrame:
    """Adds ``n_train`` and ``p_up``, the probability of a higher next price by the model of the row's month.

    A month's model learns from all rows whose outcome was known before it.  ``p_up`` is null with fewer than
    ``LEAST_TRAIN`` of them or if all went one way.  ``rows`` is as :func:`forecast_rows` gives it; it is read once a pass.
    """
    spark = rows.sparkSession
    month = F.trunc("date", "month")
    # One row a month: the calendar bounds what comes back here.
    wanted = sorted(r[0] for r in rows.select(month).distinct().collect())
    known = rows.where("went_up is not null").select("next_date", "went_up", "inputs")
    outcomes = known.groupBy(F.trunc("next_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.count_if("went_up").alias("ups")).collect()
    before = {m: (sum(r.n for r in outcomes if r.month < m), sum(r.ups for r in outcomes if r.month < m)) for m in wanted}
    fitted = [m for m in wanted if before[m][0] >= LEAST_TRAIN and 0 < before[m][1] < before[m][0]]
    weights = {}
    if fitted:
        found = fitted_weights(known, fitted, np.array([before[m][0] for m in fitted], dtype=float), RETURNS + 2)
        weights = {m: w.tolist() for m, w in zip(fitted, found)}
    models = spark.createDataFrame([(m, before[m][0], weights.get(m)) for m in wanted], "_month date, n_train long, _weights array<double>")
    products = F.zip_with("_weights", F.concat(F.array(F.lit(1.0)), "inputs"), lambda w, x: w * x)
    score = F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
    return (rows.join(models, month == F.col("_month"), "left")
            .select("stock_name", "date", "next_date", "went_up", "n_train", (1 / (1 + F.exp(-score))).alias("p_up")))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stock's next price will be higher, from its recent returns and the sentiment of its news."""
    t = Tables(spark, data_dir)
    verdicts = sentiment.ensemble_frame(t).where(F.col("status") == sentiment.STATUS_SCORED).select("url", "timestamp", "request_id", "final_label")
    listed = t.watchlist.select(F.col("symbol").alias("stock_name"), F.col("news_ticker").alias("ticker"))
    stories = news.tagged_stories(t.feed_payloads, t.aliases).select("link", "related_companies")
    net = sentiment_known_on(verdicts, stories).join(listed, "ticker").select("stock_name", "date", "net_sentiment")
    latest = prices.latest_per_day(prices.price_rows(prices.history_cells(t.history_payloads)))
    checkpoint_dir(spark)  # fitting reads the rows many times, so they are written once
    return monthly_forecasts(forecast_rows(daily_returns_frame(latest), net).checkpoint())
