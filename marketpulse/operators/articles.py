"""Article pages: pick each url's latest download and extract its main text.

Text extraction runs in a vectorized (Arrow) pandas UDF built on the
standard library's ``html.parser``: each task parses its batch of pages, and
Spark distributes the pages.  Everything around it (page choice, joins,
metrics) stays in the JVM.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.session import short_batches

#: Containers tried in this order; the first one matching anything wins.
#: ``div.x`` means a div having class ``x`` among its classes.
SELECTORS = ["div.article_content", "div.content_wrapper", "div.article-body", "article", "div.story-content"]
#: Elements removed from the container before its paragraphs are read.
DROPPED = {"script", "style", "iframe"}
#: Elements that never hold content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
SOURCE_TITLE = "title"
SOURCE_NONE = "none"


class _Node:
    __slots__ = ("tag", "classes", "children")

    def __init__(self, tag, classes):
        self.tag = tag
        self.classes = classes
        self.children = []


#: Elements that can't stand inside a paragraph: their start closes an open ``p``.
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                             "main nav ol p pre section table ul".split())


class _TreeBuilder(HTMLParser):
    """Lenient tree: unmatched end tags are ignored, and a new block element closes an open ``p``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node(None, ())
        #: The elements still open, outermost first.  Nodes don't refer to their parents, so a page's tree is freed at once.
        self.within = [self.root]

    def _open(self, tag, attrs):
        cls = ()
        for k, v in attrs:
            if k == "class" and v:
                cls = tuple(v.split())
                break
        node = _Node(tag, cls)
        self.within[-1].children.append(node)
        return node

    def _close_to(self, tag):
        at = len(self.within) - 1
        while at and self.within[at].tag != tag:
            at -= 1
        if at:
            del self.within[at:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._close_to("p")
        node = self._open(tag, attrs)
        if tag not in VOID:
            self.within.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._close_to("p")
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        self._close_to(tag)

    def handle_data(self, data):
        self.within[-1].children.append(data)


def _matches(node: _Node, selector: str) -> bool:
    if "." in selector:
        tag, cls = selector.split(".", 1)
        return node.tag == tag and cls in node.classes
    return node.tag == selector


def _first(root: _Node, pred):
    stack = [root]
    while stack:
        n = stack.pop()
        for child in reversed(n.children):
            if isinstance(child, _Node):
                if pred(child):
                    return child
                stack.append(child)
    return None


def _text(node: _Node, skip=frozenset()) -> str:
    out = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            out.append(n)
        elif n.tag not in skip:
            stack.extend(reversed(n.children))
    return "".join(out)


def _paragraphs_in_order(container: _Node):
    found = []
    stack = [container]
    while stack:
        n = stack.pop()
        if n is not container and n.tag == "p":
            found.append(n)
        for child in reversed(n.children):
            if isinstance(child, _Node) and child.tag not in DROPPED:
                stack.append(child)
    return found


def extract_text(html: str | None) -> tuple[str, str]:
    """(source, text) of one page, ``source`` being the winning selector, ``title`` or ``none``."""
    if html is None:
        return SOURCE_NONE, ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.root
    for selector in SELECTORS:
        container = _first(root, lambda n, s=selector: _matches(n, s))
        if container is not None:
            paras = _paragraphs_in_order(container)
            return selector, " ".join(_text(p, DROPPED).strip() for p in paras)
    title = _first(root, lambda n: n.tag == "title")
    if title is not None:
        return SOURCE_TITLE, _text(title).strip()
    return SOURCE_NONE, ""


_EXTRACTED = T.StructType([T.StructField("source", T.StringType()), T.StructField("text", T.StringType())])


@F.pandas_udf(_EXTRACTED)
def extract_text_udf(html: pd.Series) -> pd.DataFrame:
    """Vectorized :func:`extract_text` over a batch of pages."""
    pairs = [extract_text(h) for h in html]
    return pd.DataFrame({"source": [p[0] for p in pairs], "text": [p[1] for p in pairs]})


def download_ok(pages: DataFrame) -> Column:
    """A download that can be read: status 200, html present, no error."""
    return (F.col("status_code") == 200) & F.col("html").isNotNull() & F.col("error").isNull()


def extracted_pages(pages: DataFrame) -> DataFrame:
    """Every successful download with ``source``, ``text`` and ``text_length``."""
    ok = pages.where(download_ok(pages)).select("page_id", "url", "html")
    return with_text(ok)


def with_text(pages: DataFrame) -> DataFrame:
    """Add the extracted ``source``, ``text`` and ``text_length`` (code points)."""
    short_batches(pages.sparkSession)
    x = pages.withColumn("_x", extract_text_udf(F.col("html")))
    return (x.withColumn("source", F.col("_x.source")).withColumn("text", F.col("_x.text"))
            .withColumn("text_length", F.length("text").cast("int")).drop("_x", "html"))


def latest_downloads(pages: DataFrame) -> DataFrame:
    """The latest download (by fetched_at, then page_id) of each exact url, with ``ok``."""
    order = F.struct("fetched_at", "page_id")
    row = F.struct("page_id", "status_code", "html", "error")
    latest = (pages.groupBy("url").agg(F.max_by(row, order).alias("_p"))
              .select("url", "_p.page_id", "_p.status_code", "_p.html", "_p.error"))
    return latest.withColumn("ok", F.coalesce(download_ok(latest), F.lit(False)))


def latest_texts(pages: DataFrame) -> DataFrame:
    """Per url: whether the latest download is readable, and if so its text.

    Extraction runs once per url, before any join to requests, so a popular
    article requested many times is parsed once.
    """
    latest = latest_downloads(pages)
    readable = with_text(latest.where("ok").select("url", "page_id", "html"))
    failed = latest.where(~F.col("ok")).select(
        "url", "page_id", F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("text"), F.lit(None).cast("int").alias("text_length"))
    return (readable.withColumn("ok", F.lit(True))
            .unionByName(failed.withColumn("ok", F.lit(False))))
