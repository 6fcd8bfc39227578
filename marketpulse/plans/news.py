"""News jobs over polled RSS payloads: ingest, backfill re-tagging and monitoring.

Each public function taking ``(spark, data_dir)`` reads the landed tables of
``data_dir`` and returns a lazy DataFrame; the ``*_frame`` functions take
DataFrames so the same logic runs on streams' micro-batches and in tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions.arrays import ordered_pairs
from marketpulse.functions.text import alnum_terms, clean_link
from marketpulse.functions.times import utc_day
from marketpulse.operators import feeds
from marketpulse.session import checkpoint_dir
from marketpulse.sources.tables import Tables


def new_news_items(payloads: DataFrame, seen: DataFrame, aliases: DataFrame) -> DataFrame:
    """Items never stored before, first occurrence kept, tagged with listed companies."""
    occ = feeds.feed_item_occurrences(payloads)
    items = feeds.first_occurrences(feeds.valid_items(occ))
    fresh = feeds.unseen(items, seen)
    return feeds.news_records(feeds.tag_items(fresh, aliases))


def news_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New feed items of the polled payloads, tagged; one row per news_id."""
    t = Tables(spark, data_dir)
    return new_news_items(t.feed_payloads, t.seen_news, t.aliases)


def distinct_stories(payloads: DataFrame) -> DataFrame:
    """One row per news_id over all valid occurrences, seen-set ignored.

    Carries the first occurrence's fields, ``first_seen`` (that poll's
    fetched_at), ``n_occurrences`` and ``carried_by`` (the feeds that held it).
    """
    occ = feeds.feed_item_occurrences(payloads)
    items = feeds.first_occurrences(feeds.valid_items(occ), count_name="n_occurrences", feeds_name="carried_by")
    return items.withColumn("first_seen", F.col("retrieved_at"))


def tagged_stories(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct stories tagged with the current alias list."""
    return feeds.tag_items(distinct_stories(payloads), aliases)


def retag_news_archive_frame(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    return tagged_stories(payloads, aliases).select(
        "news_id", "title", "description", "related_companies", "matched_keywords", "n_occurrences")


def retag_news_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct story ever polled, re-tagged with the current aliases."""
    t = Tables(spark, data_dir)
    return retag_news_archive_frame(t.feed_payloads, t.aliases)


def feed_item_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable feed bodies and rejected items, with the reason."""
    t = Tables(spark, data_dir)
    return feeds.quarantine_rows(feeds.feed_contents(t.feed_payloads))


def _valid_occurrences(payloads: DataFrame) -> DataFrame:
    return feeds.valid_items(feeds.feed_item_occurrences(payloads))


def news_volume_by_ticker_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stories per listed company and UTC day of first sighting."""
    t = Tables(spark, data_dir)
    stories = tagged_stories(t.feed_payloads, t.aliases)
    per_ticker = stories.select(F.explode("related_companies").alias("ticker"),
                                utc_day(F.col("first_seen")).alias("day"), "carried_by")
    # Equal feed lists are counted before they are opened.
    lists = per_ticker.groupBy("ticker", "day", F.sort_array("carried_by").alias("f")).agg(F.count(F.lit(1)).alias("n"))
    return (lists.groupBy("ticker", "day")
            .agg(F.sum("n").alias("n_items"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("f")))).cast("long").alias("n_feeds")))


def company_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tickers named by the same story, with counts and first/last day."""
    t = Tables(spark, data_dir)
    return cooccurrence_counts(tagged_stories(t.feed_payloads, t.aliases))


def cooccurrence_counts(stories: DataFrame) -> DataFrame:
    """(ticker_a, ticker_b, n_items, first_day, last_day) over stories naming both tickers.

    Stories are first counted per (ticker list, day), with map-side partial
    counts, so a list shared by many stories is one row before any pair is
    formed; pairs come from each distinct list and carry its story count.
    """
    tick = F.col("related_companies")
    lists = (stories.where(F.size(tick) >= 2)
             .groupBy(tick.alias("tick"), utc_day(F.col("first_seen")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (lists.select(F.explode(ordered_pairs(F.col("tick"))).alias("_p"), "day", "n")
            .groupBy(F.col("_p.a").alias("ticker_a"), F.col("_p.b").alias("ticker_b"))
            .agg(F.sum("n").alias("n_items"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def alias_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories each alias keyword matches, and how many of them also name another company."""
    t = Tables(spark, data_dir)
    stories = distinct_stories(t.feed_payloads)
    matches = feeds.keyword_matches(stories, t.aliases)
    # Distinct non-null symbols per story, to tell whether another company is named.
    syms = matches.where(F.col("symbol").isNotNull()).groupBy("news_id").agg(
        F.collect_set("symbol").alias("_syms"))
    m = matches.join(syms, "news_id", "left")
    others = F.coalesce(F.size(F.array_remove(F.coalesce("_syms", F.array().cast("array<string>")),
                                              F.coalesce(F.col("symbol"), F.lit("\u0000")))), F.lit(0))
    per_kw = m.groupBy("keyword").agg(
        F.countDistinct("news_id").alias("n_items"),
        F.countDistinct(F.when(others > 0, F.col("news_id"))).alias("shared_items"))
    return (t.aliases.select("keyword", "symbol").join(per_kw, "keyword", "left")
            .select("keyword", "symbol",
                    F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("shared_items", F.lit(0)).cast("long").alias("shared_items")))


def untagged_news_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: share of carried stories that mention no listed company."""
    t = Tables(spark, data_dir)
    stories = distinct_stories(t.feed_payloads)
    matches = feeds.keyword_matches(stories, t.aliases)
    kinds = matches.groupBy("news_id").agg(
        F.count(F.lit(1)).alias("_n_kw"), F.count("symbol").alias("_n_sym"))
    j = stories.select("news_id", "carried_by").join(kinds, "news_id", "left")
    return (j.withColumn("feed_ord", F.explode("carried_by")).groupBy("feed_ord").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.when(F.col("_n_kw").isNull(), 1).otherwise(0)).cast("long").alias("n_untagged"),
        F.sum(F.when((F.col("_n_kw") > 0) & (F.col("_n_sym") == 0), 1).otherwise(0)).cast("long")
         .alias("n_null_only"))
        .withColumn("untagged_share", F.col("n_untagged") / F.col("n_items")))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: polls, unreadable bodies, item rows, rejections, distinct and fresh stories.

    Each body is parsed once.  Its items are first counted per feed and story, and all measures follow from these counts.
    """
    t = Tables(spark, data_dir)
    items = feeds.feed_contents(t.feed_payloads)
    first_item, position = F.coalesce("item_pos", F.lit(0)) == 0, F.struct("payload_id", "item_pos")
    is_new = F.col("news_id").isNotNull()
    per_story = items.groupBy("feed_ord", "news_id").agg(
        F.first("feed_url").alias("feed_url"), F.count_if(first_item).alias("n_polls"), F.count_if(first_item & ~F.col("body_ok")).alias("n_bad_body"),
        F.count("item_pos").alias("n_item_rows"), F.count("reason").alias("n_rejected"),
        F.min("fetched_at").alias("first_poll"), F.max("fetched_at").alias("last_poll"), F.min(F.when(is_new, position)).alias("_at"))
    # A story is new in the feed that carried it first.
    earliest = F.min("_at").over(Window.partitionBy("news_id"))
    known = t.seen_news.select("news_id", F.lit(True).alias("_known")).distinct()
    marked = per_story.withColumn("_first", F.col("_at") == earliest).join(known, "news_id", "left")
    return marked.groupBy("feed_ord").agg(
        F.first("feed_url").alias("feed_url"), *(F.sum(c).alias(c) for c in ("n_polls", "n_bad_body", "n_item_rows", "n_rejected")),
        F.count("news_id").alias("n_distinct"), F.count_if(F.col("_first") & F.col("_known").isNull()).alias("n_new"),
        F.min("first_poll").alias("first_poll"), F.max("last_poll").alias("last_poll"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of feeds carrying the same stories, with shared count and Jaccard index."""
    t = Tables(spark, data_dir)
    # Feeds of one story, as a sorted list (bounded by the number of feeds).
    # Stories are counted per distinct list first; pairs come from each list
    # once and carry its story count.
    lists = (distinct_stories(t.feed_payloads).groupBy(F.sort_array("carried_by").alias("f"))
             .agg(F.count(F.lit(1)).alias("n")))
    per_feed = lists.select(F.explode("f").alias("feed_ord"), "n").groupBy("feed_ord").agg(F.sum("n").alias("n"))
    shared = (lists.where(F.size("f") >= 2).select(F.explode(ordered_pairs(F.col("f"))).alias("p"), "n")
              .groupBy(F.col("p.a").alias("feed_a"), F.col("p.b").alias("feed_b"))
              .agg(F.sum("n").alias("n_shared")))
    a = per_feed.select(F.col("feed_ord").alias("feed_a"), F.col("n").alias("n_a"))
    b = per_feed.select(F.col("feed_ord").alias("feed_b"), F.col("n").alias("n_b"))
    return (shared.join(a, "feed_a").join(b, "feed_b")
            .select("feed_a", "feed_b", "n_shared",
                    (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard")))


def title_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories whose headline changed between polls, with the first and latest title."""
    t = Tables(spark, data_dir)
    occ = _valid_occurrences(t.feed_payloads)
    order = F.struct("payload_id", "item_pos")
    agg = occ.groupBy("news_id").agg(
        F.countDistinct("title").alias("n_titles"),
        F.min_by("title", order).alias("first_title"),
        F.max_by("title", order).alias("last_title"),
        F.count(F.lit(1)).alias("n_occurrences"))
    return agg.where(F.col("n_titles") >= 2).select(
        "news_id", "n_titles", "first_title", "last_title", "n_occurrences")


#: Readable pubDate forms, after an English day name and comma are checked and removed.
RFC822_FORMATS = ["dd MMM yyyy HH:mm:ss Z", "dd MMM yyyy HH:mm:ss 'GMT'"]
#: Readable ISO form, in UTC.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), "


def parse_pub_date(text):
    """Instant of a trimmed pubDate in an RFC 822 form (+hhmm offset or GMT) or ISO UTC form, else null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    rest = F.regexp_replace(trimmed, DAY_PREFIX, "")
    rfc = F.when(trimmed.rlike(DAY_PREFIX),
                 F.coalesce(*[F.try_to_timestamp(rest, F.lit(fmt)) for fmt in RFC822_FORMATS]))
    return F.coalesce(rfc, F.try_to_timestamp(trimmed, F.lit(ISO_UTC_FORMAT)))


def news_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed of first sighting: lag from publication to first retrieval, and unreadable dates."""
    t = Tables(spark, data_dir)
    stories = distinct_stories(t.feed_payloads)
    pub = parse_pub_date(F.col("published_date"))
    lag = (F.unix_micros(F.col("first_seen")) - F.unix_micros(pub)) / 1e6
    return (stories.select("feed_ord", pub.alias("_pub"), lag.alias("_lag"))
            .groupBy("feed_ord").agg(
                F.count(F.lit(1)).alias("n_items"),
                F.sum(F.when(F.col("_pub").isNull(), 1).otherwise(0)).cast("long").alias("n_unparsed"),
                F.avg("_lag").alias("avg_lag_s"), F.max("_lag").alias("max_lag_s")))


def story_terms(stories: DataFrame) -> DataFrame:
    """(news_id, day, term): distinct headline terms of at least three code points per story."""
    terms = F.array_distinct(F.filter(alnum_terms(F.col("title")), lambda w: F.length(w) >= 3))
    return stories.select("news_id", utc_day(F.col("first_seen")).alias("day"),
                          F.explode(terms).alias("term"))


def trending_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent headline words of each day's new stories."""
    t = Tables(spark, data_dir)
    counts = story_terms(distinct_stories(t.feed_payloads)).groupBy("day", "term").agg(
        F.count(F.lit(1)).alias("n_items"))
    w = Window.partitionBy("day").orderBy(F.col("n_items").desc(), F.col("term"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
            .select("day", F.col("rank").cast("int").alias("rank"), "term", "n_items"))


def approx_distinct_stories_per_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stories per feed and UTC poll day (theta sketch; exact for small counts, then about 1% off)."""
    t = Tables(spark, data_dir)
    occ = _valid_occurrences(t.feed_payloads)
    return (occ.groupBy("feed_ord", utc_day(F.col("retrieved_at")).alias("day"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("news_id", 14)).cast("double").alias("approx_distinct"),
                 F.count(F.lit(1)).alias("n_occurrences")))


def approx_heavy_hitter_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent headline terms over all stories, counted once per story.

    Counting runs as a partial-then-final aggregation on the term, so the
    counts are exact (a zero-error bound) while each task ships only its
    distinct terms; only the top ``k`` rows are ranked.
    """
    t = Tables(spark, data_dir)
    counts = story_terms(distinct_stories(t.feed_payloads)).groupBy("term").agg(
        F.count(F.lit(1)).alias("est_count"))
    w = Window.orderBy(F.col("est_count").desc(), F.col("term"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("term")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "est_count")


#: Shingles are runs of this many consecutive words.
SHINGLE_WORDS = 3


def shingles(words):
    """Distinct runs of three consecutive words of a word array.

    The array is zipped with itself shifted by one and two places, so the
    lambda only reads its own element (an expression inside a lambda would be
    evaluated once per element).
    """
    big = 1 << 30
    zipped = F.arrays_zip(words, F.slice(words, 2, big), F.slice(words, 3, big))
    full = F.filter(zipped, lambda z: z.getField("2").isNotNull())
    return F.array_distinct(F.transform(full, lambda z: F.concat_ws(
        " ", z.getField("0"), z.getField("1"), z.getField("2"))))


def _rare_first(sets: DataFrame) -> DataFrame:
    """(set_id, n, toks): each set's hashed shingles, those found in the fewest sets first."""
    toks = sets.select("set_id", F.size("sh").alias("n"), F.explode("sh").alias("s")).select(
        "set_id", "n", F.xxhash64("s").alias("tok"))
    found_in = toks.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    return (toks.join(found_in, "tok").groupBy("set_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("df", "tok"))).alias("_t"))
            .select("set_id", "n", F.col("_t.tok").alias("toks")))


def near_duplicate_pairs(stories: DataFrame, threshold_tenths: int = 9) -> DataFrame:
    """Pairs of stories whose description shingle sets have Jaccard >= threshold_tenths / 10.

    ``stories`` holds one row per news_id.  Stories with the same shingle set (repeated copies of one text, however
    many) are first collapsed to one set, named by its smallest news_id, so
    the similarity work grows with the number of distinct texts.  Between
    distinct sets this is an exact all-pairs similarity join by prefix
    filtering: shingles are put in one global order, rarest first, and two sets
    with Jaccard >= t always share one of the first ``n - ceil(t * n) + 1``
    shingles of each.  Candidates come from an equi-join of set ids on those
    shingles; only then are the sets fetched and their Jaccard index computed.
    Set pairs are then expanded to the stories holding them, and stories of
    one set pair with each other at Jaccard 1.
    """
    checkpoint_dir(stories.sparkSession)
    s = (stories.select("news_id", F.sort_array(shingles(alnum_terms(F.col("description")))).alias("sh"))
         .where(F.size("sh") > 0))
    # Each story's set and its set's name are written once to the checkpoint
    # folder; the similarity join and both expansions read them from there.
    keyed = s.join(s.groupBy("sh").agg(F.min("news_id").alias("set_id")), "sh").checkpoint()
    sets = keyed.where(F.col("news_id") == F.col("set_id")).select("set_id", "sh")
    members = keyed.select("news_id", "set_id")
    # n - ceil(t * n) + 1, in integers.
    keep = F.expr(f"int(n - (n * {threshold_tenths} + 9) div 10 + 1)")
    prefix = _rare_first(sets).select("set_id", "n", F.explode(F.slice("toks", F.lit(1), keep)).alias("tok"))
    a = prefix.select(F.col("set_id").alias("set_a"), F.col("n").alias("n_a"), "tok")
    b = prefix.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b"), "tok")
    near_sizes = F.least("n_a", "n_b") * 10 >= F.greatest("n_a", "n_b") * threshold_tenths
    # A pair sharing several prefix shingles is found once per shingle.
    cand = a.join(b, "tok").where((F.col("set_a") < F.col("set_b")) & near_sizes).select("set_a", "set_b").distinct()
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    similar = (cand.join(sets.select(F.col("set_id").alias("set_a"), F.col("sh").alias("sa")), "set_a")
               .join(sets.select(F.col("set_id").alias("set_b"), F.col("sh").alias("sb")), "set_b")
               .select("set_a", "set_b", jac.alias("jaccard"))
               .where(F.col("jaccard") * 10 >= threshold_tenths))
    ma = members.select(F.col("set_id").alias("set_a"), F.col("news_id").alias("_ia"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("news_id").alias("_ib"))
    across = (similar.join(ma, "set_a").join(mb, "set_b")
              .select(F.least("_ia", "_ib").alias("news_id_a"), F.greatest("_ia", "_ib").alias("news_id_b"),
                      "jaccard"))
    within = (ma.join(mb, F.col("set_a") == F.col("set_b")).where(F.col("_ia") < F.col("_ib"))
              .select(F.col("_ia").alias("news_id_a"), F.col("_ib").alias("news_id_b"),
                      F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)


def near_duplicate_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct stories whose descriptions are near copies (Jaccard >= 0.9)."""
    t = Tables(spark, data_dir)
    return near_duplicate_pairs(distinct_stories(t.feed_payloads))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each node's component, over an undirected edge list (src, dst).

    In each round a node takes the smallest label next to it, and then that
    label's own label, so labels cross long chains in few rounds.  They are
    checkpointed every round, and rounds end when no label changes.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = nodes.select(F.col("node"), F.col("node").alias("label"), F.lit(True).alias("changed"))
    while labels.where("changed").limit(1).count():
        offered = (both.join(labels.select(F.col("node").alias("src"), "label"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        near = (labels.join(offered, "node", "left")
                .select("node", F.col("label").alias("old"), F.least("label", "offer").alias("near"))).checkpoint()
        jump = near.select(F.col("node").alias("near"), F.col("near").alias("label"))
        labels = (near.join(jump, "near")
                  .select("node", "label", (F.col("label") != F.col("old")).alias("changed"))).checkpoint()
    return labels.select("node", "label")


def cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed companies grouped into clusters connected by stories naming them together."""
    t = Tables(spark, data_dir)
    stories = tagged_stories(t.feed_payloads, t.aliases)
    nodes = stories.select(F.explode("related_companies").alias("node")).distinct()
    # Edges and nodes are reused by every round: cut their lineage once.
    checkpoint_dir(spark)
    pairs = (cooccurrence_counts(stories)
             .select(F.col("ticker_a").alias("src"), F.col("ticker_b").alias("dst")).checkpoint())
    labels = connected_components(pairs, nodes.checkpoint())
    degree = (pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
              .groupBy("node").agg(F.count(F.lit(1)).alias("degree")))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(size, "label").join(degree, "node", "left")
            .select(F.col("node").alias("ticker"), F.col("label").alias("component"), "component_size",
                    F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def feed_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that differ only by tracking parameters or surrounding white space, with what they share."""
    stories = distinct_stories(Tables(spark, data_dir).feed_payloads).select(
        clean_link(F.col("link")).alias("clean_link"), "link", "news_id", "title", "n_occurrences")
    shared = stories.groupBy("clean_link").agg(F.count(F.lit(1)).alias("n_links")).where("n_links > 1")
    return stories.join(shared, "clean_link").select("clean_link", "link", "news_id", "title", "n_links", "n_occurrences")


def missed_mentions(stories: DataFrame, companies: DataFrame) -> DataFrame:
    """Stories that name a company of the watch list without being tagged with it.

    ``stories`` are tagged stories.  A company is named by its symbol or its full name, in any case.
    """
    names = (companies.select("symbol", F.explode(F.array(F.lower("symbol"), F.lower("company_name"))).alias("keyword"))
             .where(F.col("keyword").rlike(r"[^\p{IsWhite_Space}]")).distinct())
    found = (feeds.keyword_matches(stories, names).groupBy("news_id", "symbol")
             .agg(F.sort_array(F.collect_set("keyword")).alias("found_names")))
    told = found.join(companies.select("symbol", "news_ticker"), "symbol").join(
        stories.select("news_id", "title", "related_companies"), "news_id")
    return (told.where(~F.array_contains("related_companies", F.col("news_ticker")))
            .select("news_id", "symbol", "title", "found_names", (F.size("related_companies") == 0).alias("untagged")))


def missed_company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that the alias list lacks, with the stories that show it."""
    t = Tables(spark, data_dir)
    # Read for the names and again for the titles: written once to the checkpoint folder.
    checkpoint_dir(spark)
    stories = tagged_stories(t.feed_payloads, t.aliases).select("news_id", "title", "description", "related_companies").checkpoint()
    return missed_mentions(stories, t.watchlist)
