"""RSS feed operators: parse polled bodies, validate items, deduplicate, tag.

Parsing runs in the JVM through ``from_xml``; nothing here leaves Spark's
generated code except the regular expressions Spark evaluates natively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.text import keyword_key, keyword_keys_in, keyword_pattern, news_id
from marketpulse.functions.times import iso_micros

#: The parts of an RSS 2.0 body the jobs read.  Children are arrays so that the
#: first of several same-named children can be taken.
FEED_SCHEMA = ("channel STRUCT<item: ARRAY<STRUCT<title: ARRAY<STRING>, link: ARRAY<STRING>, "
               "pubDate: ARRAY<STRING>, description: ARRAY<STRING>>>>")
#: Keep surrounding white space: it is part of the link that gets hashed.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}
#: Second, narrow parse used only to tell a malformed body from one without a channel.
CORRUPT_SCHEMA = "_corrupt_record STRING"
CORRUPT_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record"}
#: What may stand before and after a document's root element: white space, comments and instructions.
_BESIDE_ROOT = r"\s++|<!--[\s\S]*?-->|<\?[\s\S]*?\?>"
#: A document type, which may hold quoted text and an own part in brackets.
_QUOTED = r""" "[^"]*+"|'[^']*+' """.strip()
_DOCTYPE = (r"<!DOCTYPE(?:[^>\[\"']++|" + _QUOTED + r")*+(?:\[(?:<!--[\s\S]*?-->|[^\]\"'<]++|<|" + _QUOTED + r")*+\]\s*+)?>")
#: The root element must be ``rss``.  A byte-order mark may come first.
_PROLOG = r"^\uFEFF?(?:" + _BESIDE_ROOT + "|" + _DOCTYPE + r")*+"
RSS_ROOT = _PROLOG + r"<rss[\s/>]"
#: Nothing else may follow the root element.  (``from_xml`` stops reading at its end.)
RSS_END = r"(?:</rss\s*>|" + _PROLOG + r"<rss[^>]*/>)(?:" + _BESIDE_ROOT + r")*+$"
#: Tags of elements named like the root, and what can hold their text without being a tag.
_ROOT_TAGS = r"""<!\[CDATA\[[\s\S]*?\]\]>|<!--[\s\S]*?-->|<\?[\s\S]*?\?>|</rss\s*+>|<rss(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""

REASON_BAD_BODY = "bad_body"
REASON_NO_LINK = "no_link"
REASON_MISSING_FIELD = "missing_field"

PAYLOAD_COLUMNS = ["payload_id", "feed_ord", "feed_url", "fetched_at"]


def _root_ends_last(body: Column) -> Column:
    """Whether the first ``rss`` element closes with the last tag of that name."""
    tags = F.filter(F.regexp_extract_all(body, F.lit(_ROOT_TAGS), F.lit(0)), lambda t: t.rlike("^</?rss") & ~t.endswith("/>"))
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed"))

    def step(at: Column, tag: Column) -> Column:
        depth = at["depth"] + F.when(tag.startswith("</"), -1).otherwise(1)
        return F.struct(depth.alias("depth"), (at["closed"] + (depth <= 0).cast("int")).alias("closed"))

    return F.aggregate(tags, start, step, lambda at: (at["closed"] == 1) & (at["depth"] == 0))


def is_rss(body: Column) -> Column:
    """Whether the body is one document whose root element is ``rss``, followed by nothing but comments and instructions."""
    # Nearly all bodies have one closing tag, and need no closer look.
    one = F.when(F.regexp_count(body, F.lit(r"</rss\s*+>")) > 1, _root_ends_last(body)).otherwise(True)
    return body.rlike(RSS_ROOT) & body.rlike(RSS_END) & one


def feed_contents(payloads: DataFrame) -> DataFrame:
    """Every item of every body, and a row without an item for each body that has none.

    ``body_ok`` says whether the body is not null, well-formed and rooted at ``rss``; ``item_pos`` is the 0-based position
    among the body's ``channel/item`` elements.  ``reason`` is null for a valid item, ``no_link`` when the link is missing or
    empty, else ``missing_field`` when a title, pubDate or description element is missing.  ``news_id`` is null unless the
    item is valid.  A body with a channel is well-formed; only bodies without one get a second, narrow parse that tells a
    malformed document from one that has no channel.
    """
    body = F.col("body")
    read = payloads.select(*PAYLOAD_COLUMNS, "body", F.when(is_rss(body), F.from_xml(body, FEED_SCHEMA, XML_OPTIONS)["channel"]).alias("_channel"))
    malformed = F.from_xml(body, CORRUPT_SCHEMA, CORRUPT_OPTIONS)["_corrupt_record"].isNotNull()
    body_ok = F.when(F.col("_channel").isNotNull(), F.lit(True)).otherwise(F.coalesce(is_rss(body) & ~malformed, F.lit(False)))
    items = read.select(*PAYLOAD_COLUMNS, body_ok.alias("body_ok"), F.posexplode_outer("_channel.item").alias("item_pos", "_it"))
    title, link, pub, desc = (F.get(F.col("_it")[name], 0)
                              for name in ("title", "link", "pubDate", "description"))
    is_item = F.col("item_pos").isNotNull()
    reason = (F.when(link.isNull() | (link == ""), F.lit(REASON_NO_LINK))
              .when(title.isNull() | pub.isNull() | desc.isNull(), F.lit(REASON_MISSING_FIELD)))
    return items.select(*PAYLOAD_COLUMNS, "body_ok", F.col("item_pos").cast("int").alias("item_pos"),
                        title.alias("title"), link.alias("link"), pub.alias("pub_date_raw"),
                        desc.alias("description"), F.when(is_item, reason).alias("reason"),
                        F.when(is_item & reason.isNull(), news_id(link)).alias("news_id"))


def parse_feed_bodies(payloads: DataFrame) -> DataFrame:
    """One row per payload with ``body_ok`` (see :func:`feed_contents`)."""
    one = feed_contents(payloads).where(F.coalesce("item_pos", F.lit(0)) == 0)
    return one.select(*PAYLOAD_COLUMNS, "body_ok")


def items_of(contents: DataFrame) -> DataFrame:
    """The items among the rows of :func:`feed_contents`."""
    return contents.where(F.col("item_pos").isNotNull()).drop("body_ok", "news_id")


def feed_item_occurrences(payloads: DataFrame) -> DataFrame:
    """Every item of every readable body, valid or not, with its rejection ``reason`` (see :func:`feed_contents`)."""
    return items_of(feed_contents(payloads))


def valid_items(occurrences: DataFrame) -> DataFrame:
    """Valid item occurrences as news records (not yet deduplicated or tagged)."""
    published = F.when(F.col("pub_date_raw") == "", iso_micros(F.col("fetched_at"))) \
        .otherwise(F.col("pub_date_raw"))
    return (occurrences.where(F.col("reason").isNull())
            .select(news_id(F.col("link")).alias("news_id"), "title", "link",
                    published.alias("published_date"), "description",
                    F.col("fetched_at").alias("retrieved_at"),
                    "payload_id", "item_pos", "feed_ord"))


def quarantine_rows(contents: DataFrame) -> DataFrame:
    """Unreadable bodies (item_pos -1) and rejected items of :func:`feed_contents`, each with a reason."""
    bad = ~F.col("body_ok")
    return contents.where(bad | F.col("reason").isNotNull()).select(
        "payload_id", F.when(bad, -1).otherwise(F.col("item_pos")).alias("item_pos"), "feed_ord",
        F.when(bad, F.lit(REASON_BAD_BODY)).otherwise(F.col("reason")).alias("reason"), "link")


_RECORD_FIELDS = ["title", "link", "published_date", "description", "retrieved_at",
                  "payload_id", "item_pos", "feed_ord"]


def first_occurrences(items: DataFrame, count_name: str | None = None, feeds_name: str | None = None) -> DataFrame:
    """One row per ``news_id``: its first occurrence by payload_id, then item position.

    Runs as a partial-then-final aggregation on ``news_id``, so a story that
    recurs in every poll is combined map-side before the shuffle.
    ``count_name`` adds the number of occurrences, ``feeds_name`` the set of
    feeds (``feed_ord``) that carried the story.
    """
    order = F.struct("payload_id", "item_pos")
    extra = {}
    if count_name:
        extra[count_name] = F.count(F.lit(1))
    if feeds_name:
        extra[feeds_name] = F.collect_set("feed_ord")
    out = items.groupBy("news_id").agg(F.min_by(F.struct(*_RECORD_FIELDS), order).alias("_r"),
                                       *[measure.alias(name) for name, measure in extra.items()])
    return out.select("news_id", *[F.col(f"_r.{f}").alias(f) for f in _RECORD_FIELDS], *extra)


def unseen(items: DataFrame, seen: DataFrame) -> DataFrame:
    """Items whose ``news_id`` is not in the seen-set (an anti join)."""
    return items.join(seen.select("news_id"), "news_id", "left_anti")


def tag_text(title: Column, description: Column) -> Column:
    """The text tags are matched in: lower-cased title, a space, and description."""
    return F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit(""))))


def keyword_matches(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """All (news_id, keyword, symbol) where the keyword occurs as a whole word.

    Every keyword has a key that each text naming it must hold (see
    :func:`~marketpulse.functions.text.keyword_key`), so candidates come from
    an equi-join of the texts' distinct keys with the keywords' keys.  The
    exact match is then checked with a boundary-anchored literal pattern.
    Spark picks a broadcast or a shuffled join from the alias table's measured
    size.
    """
    text = items.select("news_id", tag_text(F.col("title"), F.col("description")).alias("_text"))
    kw = aliases.select("keyword", "symbol", keyword_key(F.col("keyword")).alias("_key"),
                        keyword_pattern(F.col("keyword")).alias("_pat"))
    keys = text.select("news_id", F.explode(keyword_keys_in(F.col("_text"))).alias("_key"))
    candidates = keys.join(kw, "_key").drop("_key")
    # The text rejoins the few candidates by news_id; both sides keep the
    # news_id partitioning of the deduplicated items, so no text is shuffled per key.
    return (candidates.join(text, "news_id")
            .where(F.regexp_like(F.col("_text"), F.col("_pat")))
            .select("news_id", "keyword", "symbol"))


def collect_tags(matches: DataFrame) -> DataFrame:
    """Per news_id: sorted distinct non-null symbols and sorted distinct keywords."""
    return matches.groupBy("news_id").agg(
        F.sort_array(F.collect_set("symbol")).alias("related_companies"),
        F.sort_array(F.collect_set("keyword")).alias("matched_keywords"))


def tag_items(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``related_companies`` and ``matched_keywords`` (empty arrays when nothing matches)."""
    tags = collect_tags(keyword_matches(items, aliases))
    empty = F.array().cast("array<string>")
    return (items.join(tags, "news_id", "left")
            .withColumn("related_companies", F.coalesce("related_companies", empty))
            .withColumn("matched_keywords", F.coalesce("matched_keywords", empty)))


NEWS_COLUMNS = ["news_id", "title", "link", "published_date", "description", "retrieved_at",
                "related_companies", "matched_keywords"]


def news_records(tagged: DataFrame) -> DataFrame:
    """The eight-column news record."""
    return tagged.select(*NEWS_COLUMNS)
