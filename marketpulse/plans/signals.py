"""Jobs that join sources: verdicts tagged through news, prices and quotes around stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions.times import seconds_between, utc_day
from marketpulse.operators import feeds, ordered, prices, quotes
from marketpulse.plans import news, sentiment
from marketpulse.plans.prices import daily_returns_frame
from marketpulse.plans.quotes import daily_close_frame
from marketpulse.session import checkpoint_dir
from marketpulse.sources.tables import Tables


def latest_verdicts(t: Tables) -> DataFrame:
    """Scored verdicts, one per url: the latest timestamp, then the largest request_id."""
    e = sentiment.ensemble_frame(t).where(F.col("status") == sentiment.STATUS_SCORED)
    order = F.struct("timestamp", "request_id")
    row = F.struct("request_id", "timestamp", "final_label", "final_score")
    return (e.groupBy("url").agg(F.max_by(row, order).alias("_v"))
            .select("url", "_v.request_id", "_v.timestamp", "_v.final_label", "_v.final_score"))


def verdict_tickers(t: Tables, stories: DataFrame | None = None) -> DataFrame:
    """(verdict, ticker) for each ticker of the story whose link equals the verdict's url.

    ``stories`` are the tagged stories, if the caller has them.
    """
    if stories is None:
        stories = news.tagged_stories(t.feed_payloads, t.aliases)
    stories = stories.select("link", "related_companies")
    v = latest_verdicts(t)
    return (v.join(stories, v["url"] == stories["link"])
            .select("url", "request_id", "timestamp", "final_label", "final_score",
                    F.explode("related_companies").alias("ticker")))


def daily_sentiment_frame(vt: DataFrame) -> DataFrame:
    lab = F.col("final_label")
    return (vt.withColumn("day", utc_day(F.col("timestamp"))).groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(lab == "positive", 1)).alias("n_positive"),
        F.count(F.when(lab == "negative", 1)).alias("n_negative"),
        F.count(F.when(lab == "neutral", 1)).alias("n_neutral"),
        F.count(F.when(~lab.isin("positive", "negative", "neutral"), 1)).alias("n_other"),
        F.avg(F.col("final_score").cast("double")).alias("avg_score")))


def daily_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed company and day: the sentiment mix and mean score of its articles."""
    return daily_sentiment_frame(verdict_tickers(Tables(spark, data_dir)))


#: Sentiment labels as votes for the net-sentiment measures.
LABEL_VALUE = {"positive": 1, "negative": -1, "neutral": 0}


def daily_votes(vt: DataFrame) -> DataFrame:
    """Per ticker and day: how many verdicts have a value, ``n_day``, and the values' sum, ``_s``."""
    value = F.when(F.col("final_label") == "positive", 1).when(F.col("final_label") == "negative", -1) \
        .when(F.col("final_label") == "neutral", 0)
    return (vt.withColumn("_v", value).where(F.col("_v").isNotNull())
            .withColumn("day", utc_day(F.col("timestamp")))
            .groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("n_day"), F.sum("_v").alias("_s")))


def sentiment_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing net sentiment of each listed company."""
    daily = daily_votes(verdict_tickers(Tables(spark, data_dir)))
    w = Window.partitionBy("ticker").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("ticker", "day", "n_day", (F.col("_s") / F.col("n_day")).alias("net_day"),
                        F.sum("n_day").over(w).alias("n_7d"),
                        (F.sum("_s").over(w) / F.sum("n_day").over(w)).alias("net_7d"))


def sector_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment by sector and company, with sector subtotals and a grand total."""
    t = Tables(spark, data_dir)
    w = t.watchlist.select(F.col("news_ticker").alias("ticker"), "sector")
    # Read by all three levels: written once to the checkpoint folder.
    checkpoint_dir(spark)
    vt = (verdict_tickers(t).join(w, "ticker")
          .select("sector", "ticker", "url", "final_label", "final_score").checkpoint())

    def measures():
        lab = F.col("final_label")
        return [F.count(F.lit(1)).alias("n_verdicts"),
                F.count(F.when(lab == "positive", 1)).alias("n_positive"),
                F.count(F.when(lab == "negative", 1)).alias("n_negative"),
                F.avg(F.col("final_score").cast("double")).alias("avg_score")]

    keep = ["url", "final_label", "final_score"]
    tick = vt.groupBy("sector", "ticker").agg(*measures()).withColumn("level", F.lit("ticker"))
    sect = (vt.select("sector", *keep).dropDuplicates(["sector", "url"])
            .groupBy("sector").agg(*measures())
            .withColumn("ticker", F.lit(None).cast("string")).withColumn("level", F.lit("sector")))
    total = (vt.select(*keep).dropDuplicates(["url"]).agg(*measures())
             .withColumn("sector", F.lit(None).cast("string")).withColumn("ticker", F.lit(None).cast("string"))
             .withColumn("level", F.lit("all")))
    cols = ["level", "sector", "ticker", "n_verdicts", "n_positive", "n_negative", "avg_score"]
    return tick.select(*cols).unionByName(sect.select(*cols)).unionByName(total.select(*cols))


def sentiment_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average next-day price move of mentioned companies, by the article's final label."""
    t = Tables(spark, data_dir)
    w = t.watchlist.select(F.col("news_ticker").alias("ticker"), F.col("symbol").alias("stock"))
    pairs = (verdict_tickers(t).join(w, "ticker")
             .select("final_label", "stock", utc_day(F.col("timestamp")).alias("d")))
    latest = prices.latest_per_day(prices.price_rows(prices.history_cells(t.history_payloads)))
    by_stock = Window.partitionBy("stock_name").orderBy("date")
    listed = latest.select("stock_name", "date", "price",
                           F.lag("date").over(by_stock).alias("_pd"), F.lag("price").over(by_stock).alias("p0"))
    # Listed date e covers every day d in (previous listed date, e]: for such d, e is
    # the earliest listed date >= d and the previous listed date is the latest < d.
    cover = (listed.where(F.col("_pd").isNotNull())
             .select(F.col("stock_name").alias("stock"), F.col("price").alias("p1"), "p0",
                     F.explode(F.sequence(F.date_add("_pd", 1), F.col("date"))).alias("d")))
    j = pairs.join(cover, ["stock", "d"]).where(F.col("p0") != 0)
    reaction = F.col("p1") / F.col("p0") - 1
    return (j.withColumn("_r", reaction).groupBy("final_label").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("_r").alias("avg_reaction"),
        (F.count(F.when(F.col("_r") > 0, 1)) / F.count(F.lit(1))).alias("share_up")))


def news_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged story's listed companies with the latest quote at the story's first retrieval."""
    t = Tables(spark, data_dir)
    stories = news.tagged_stories(t.feed_payloads, t.aliases)
    w = t.watchlist.select(F.col("news_ticker").alias("ticker"), "symbol")
    probes = (stories.select("news_id", "first_seen", F.explode("related_companies").alias("ticker"))
              .join(w, "ticker").select("news_id", "ticker", "symbol", "first_seen"))
    store = quotes.store_latest(quotes.resolve_outcomes(t.quote_payloads)) \
        .select("symbol", F.col("timestamp").alias("quote_ts"), "fetch_id", "nse_price")
    out = ordered.asof_latest(probes, store, ["symbol"], "first_seen", "quote_ts", "fetch_id",
                              ["quote_ts", "nse_price"])
    return out.select("news_id", "ticker", "symbol", "first_seen", "quote_ts", "nse_price")


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watch-list company: quotes, price days, tagged stories and verdicts held."""
    t = Tables(spark, data_dir)
    wl = t.watchlist.select("symbol", "news_ticker")
    store = quotes.store_latest(quotes.resolve_outcomes(t.quote_payloads))
    q = store.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_quotes"), F.max("timestamp").alias("last_quote"))
    latest = prices.latest_per_day(prices.price_rows(prices.history_cells(t.history_payloads)))
    p = latest.groupBy(F.col("stock_name").alias("symbol")).agg(F.count(F.lit(1)).alias("n_price_days"))
    # Stories and verdicts per ticker in one pass over the tagged stories: a
    # story's link matches at most one latest verdict, so counting matched rows
    # counts the (verdict, story, ticker) triples of verdict_tickers.
    stories = news.tagged_stories(t.feed_payloads, t.aliases)
    has_verdict = latest_verdicts(t).select(F.col("url").alias("link"), F.lit(True).alias("_v"))
    s = (stories.select("link", F.explode("related_companies").alias("news_ticker"))
         .join(has_verdict, "link", "left")
         .groupBy("news_ticker").agg(F.count(F.lit(1)).alias("n_items"), F.count("_v").alias("n_verdicts")))
    zero = F.lit(0).cast("long")
    return (wl.join(q, "symbol", "left").join(p, "symbol", "left")
            .join(s, "news_ticker", "left")
            .select("symbol", "news_ticker",
                    F.coalesce("n_quotes", zero).alias("n_quotes"),
                    F.coalesce("n_price_days", zero).alias("n_price_days"),
                    F.coalesce("n_items", zero).alias("n_items"),
                    F.coalesce("n_verdicts", zero).alias("n_verdicts"),
                    "last_quote"))


def quote_vs_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last live quote of a day against the stored daily price of that day."""
    from marketpulse.functions.text import decimal_text_value, is_positive_decimal_text
    t = Tables(spark, data_dir)
    close = daily_close_frame(quotes.store_latest(quotes.resolve_outcomes(t.quote_payloads)))
    close = close.where(is_positive_decimal_text(F.col("nse_price"))).select(
        "symbol", F.col("day").alias("date"), decimal_text_value(F.col("nse_price")).alias("nse"))
    hist = prices.latest_per_day(prices.price_rows(prices.history_cells(t.history_payloads))).select(
        F.col("stock_name").alias("symbol"), "date", F.col("price").alias("history_price"))
    j = close.join(hist, ["symbol", "date"])
    return j.select("symbol", "date", "nse", "history_price",
                    F.abs(F.col("nse") - F.col("history_price")).alias("abs_diff"),
                    F.when(F.col("history_price") != 0, F.col("nse") / F.col("history_price") - 1).alias("rel_diff"))


#: Days before a purchase whose sentiment decides it.
SIGNAL_DAYS = 7


def backtest(returns: DataFrame, votes: DataFrame) -> DataFrame:
    """Daily and compounded returns of holding stocks with good sentiment against those with bad.

    ``returns`` has ``ticker``, ``date``, ``prev_date`` and ``daily_return``, ``votes`` is as :func:`daily_votes` gives it.  A stock is
    bought on ``prev_date`` by the votes of the days before it.
    """
    # Each day's votes count for the purchases of the days after it.
    bought = F.explode(F.transform(F.sequence(F.lit(1), F.lit(SIGNAL_DAYS)), lambda i: F.date_add("day", i))).alias("prev_date")
    signals = votes.select("ticker", "_s", bought).groupBy("ticker", "prev_date").agg(F.sum("_s").alias("signal"))
    held, r = returns.join(signals, ["ticker", "prev_date"], "left"), F.col("daily_return")
    long, short = F.when(F.col("signal") > 0, r), F.when(F.col("signal") < 0, r)
    zero = F.lit(0.0)
    daily = held.groupBy("date").agg(
        F.count(long).alias("n_long"), F.count(short).alias("n_short"), F.avg(long).alias("long_return"), F.avg(short).alias("short_return"),
        F.avg(r).alias("market_return")).withColumn("strategy_return", F.coalesce("long_return", zero) - F.coalesce("short_return", zero))
    # One row per trading day, so the calendar bounds what one task compounds.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", "n_long", "n_short", "long_return", "short_return", "strategy_return", "market_return",
                        (F.product(F.col("strategy_return") + 1).over(so_far) - 1).alias("cum_strategy"),
                        (F.product(F.col("market_return") + 1).over(so_far) - 1).alias("cum_market"))


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trading the watch list on its news sentiment would have returned, day by day."""
    t = Tables(spark, data_dir)
    listed = t.watchlist.select(F.col("symbol").alias("stock_name"), F.col("news_ticker").alias("ticker"))
    latest = prices.latest_per_day(prices.price_rows(prices.history_cells(t.history_payloads)))
    returns = daily_returns_frame(latest).where("daily_return is not null").join(listed, "stock_name")
    return backtest(returns, daily_votes(verdict_tickers(t)))


def company_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, quotes, news and sentiment of each listed company and day, in one row.

    Each source gives rows with its own columns, and one aggregation merges them, so a day that only one source knows is there too.
    """
    t = Tables(spark, data_dir)
    companies = t.watchlist.select("symbol", F.col("news_ticker").alias("ticker"))
    latest = prices.latest_per_day(prices.price_rows(prices.history_cells(t.history_payloads)))
    before = F.lag("price").over(Window.partitionBy("stock_name").orderBy("date"))
    priced = latest.select(F.col("stock_name").alias("symbol"), "date", "price", F.when(before != 0, F.col("price") / before - 1).alias("daily_return"))
    quoted = daily_close_frame(quotes.store_latest(quotes.resolve_outcomes(t.quote_payloads))).select(
        "symbol", F.col("day").alias("date"), "nse_price", "n_quotes")
    # Both news sources read the tagged stories: they are computed once, to the checkpoint folder.
    checkpoint_dir(spark)
    stories = news.tagged_stories(t.feed_payloads, t.aliases).select("link", "first_seen", "related_companies").checkpoint()
    told = (stories.select(F.explode("related_companies").alias("ticker"), utc_day(F.col("first_seen")).alias("date"))
            .groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n_items")))
    scored = daily_sentiment_frame(verdict_tickers(t, stories)).select(
        "ticker", F.col("day").alias("date"), "n_articles", "n_positive", "n_negative", "avg_score")
    rows = priced.unionByName(quoted, allowMissingColumns=True).join(companies.select("symbol"), "symbol")
    for source in (told, scored):
        rows = rows.unionByName(source.join(companies, "ticker").drop("ticker"), allowMissingColumns=True)
    counts, values = ["n_quotes", "n_items", "n_articles", "n_positive", "n_negative"], ["price", "daily_return", "nse_price", "avg_score"]
    return rows.groupBy("symbol", "date").agg(*(F.max(c).alias(c) for c in values),
                                              *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts)).select(
        "symbol", "date", "price", "daily_return", "nse_price", *counts, "avg_score")


def pending_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring requests still to be made: each story with each company it names that its article has no verdict for."""
    t = Tables(spark, data_dir)
    same = lambda name: F.regexp_replace(F.lower(name), r"^\p{IsWhite_Space}++|\p{IsWhite_Space}++$", "")
    companies = t.watchlist.select("symbol", F.col("news_ticker").alias("ticker"), "company_name")
    wanted = (news.tagged_stories(t.feed_payloads, t.aliases)
              .select("news_id", F.col("link").alias("url"), "first_seen", F.explode("related_companies").alias("ticker"))
              .join(companies, "ticker").withColumn("_company", same(F.col("company_name"))))
    done = sentiment.scored_requests(t).select("url", same(F.col("company")).alias("_company")).distinct()
    return wanted.join(done, ["url", "_company"], "left_anti").select("news_id", "symbol", "url", F.col("company_name").alias("company"), "first_seen")


def story_sentiment_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from a story's first retrieval to its article's first verdict; stories without one are the backlog."""
    t = Tables(spark, data_dir)
    items = feeds.valid_items(feeds.feed_item_occurrences(t.feed_payloads))
    polled = items.groupBy("news_id").agg(F.first("link").alias("link"), F.min("retrieved_at").alias("_polled"))
    stored = t.seen_news.groupBy("news_id").agg(F.min("retrieved_at").alias("_stored"))
    verdicts = sentiment.scored_requests(t).groupBy(F.col("url").alias("link")).agg(F.min("timestamp").alias("first_verdict"), F.count(F.lit(1)).alias("_n"))
    first = F.least("_polled", "_stored")
    return polled.join(stored, "news_id", "left").join(verdicts, "link", "left").select(
        "news_id", "link", first.alias("first_retrieved"), "first_verdict",
        (seconds_between(F.col("first_verdict"), first) / 3600).alias("lead_hours"), F.coalesce("_n", F.lit(0)).alias("n_verdicts"))
