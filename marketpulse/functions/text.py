"""Text helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number and nothing else.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


#: Put behind a text before it is parsed: the parser only reaches it when the text is one whole value.
_AFTER_JSON = "after the value"


def strict_json(text: Column) -> Column:
    """The JSON value that the whole text is, or null.  (``try_parse_json`` ignores what follows a value.)"""
    framed = F.concat(F.lit("["), text, F.lit(f', "{_AFTER_JSON}"]'))
    values = F.try_variant_get(F.try_parse_json(framed), "$", "array<variant>")
    whole = (F.size(values) == 2) & (F.try_variant_get(F.get(values, 1), "$", "string") == _AFTER_JSON)
    return F.when(whole, F.get(values, 0))


#: One character that counts as part of a word: a Unicode letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
#: A maximal run of word characters.
WORD_RUN = r"[\p{L}\p{N}_]+"
#: A maximal run of Unicode letters and digits (no underscore).
ALNUM_RUN = r"[\p{L}\p{N}]+"


def news_id(link: Column) -> Column:
    """Lower-case hex MD5 of the link's UTF-8 bytes, with no normalisation."""
    return F.md5(link)


def keyword_pattern(keyword: Column) -> Column:
    """Regex that finds ``keyword`` literally where no word character adjoins it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(keyword, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(r"(?<!" + WORD_CHAR + ")"), quoted, F.lit(r"(?!" + WORD_CHAR + ")"))


def keyword_key(keyword: Column) -> Column:
    """What every text that names ``keyword`` holds: its first run of word characters, else its first character."""
    run = F.regexp_extract(keyword, WORD_RUN, 0)
    return F.when(run != "", run).otherwise(F.substring(keyword, 1, 1))


def keyword_keys_in(text: Column) -> Column:
    """The distinct keyword keys that ``text`` holds ("", the key of an empty keyword, is in every text)."""
    found = F.regexp_extract_all(text, F.lit(WORD_RUN + r"|[^\p{L}\p{N}_]"), F.lit(0))
    return F.array_distinct(F.array_append(found, F.lit("")))


def alnum_terms(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(ALNUM_RUN), F.lit(0))


def prefix_code_points(text: Column, n: int) -> Column:
    """The first ``n`` code points of ``text`` (Spark counts characters as code points)."""
    return F.substring(text, 1, n)


def snippet_with_ellipsis(text: Column, n: int) -> Column:
    """The first ``n`` code points, plus ``...`` only when the text is longer."""
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit("..."))).otherwise(text)


def is_positive_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number above zero ("0.0", "-" and null are not)."""
    plain = text.rlike(r"^\s*[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
    return F.coalesce(plain & (F.trim(text).try_cast("double") > 0), F.lit(False))


def decimal_text_value(text: Column) -> Column:
    """The number a usable price text holds, as a double."""
    return F.trim(text).try_cast("double")


#: Names of query parameters that only track where a reader came from.
TRACKING_PARAMETER = r"(?is)^(utm_.*|gclid|fbclid)$"


def clean_link(link: Column) -> Column:
    """``link`` without surrounding white space and tracking parameters; all else stays as it is.

    The query runs from the first ``?`` to the first ``#``; a ``?`` after a ``#`` starts none.
    """
    bare = F.regexp_replace(link, r"^\p{IsWhite_Space}++|\p{IsWhite_Space}++$", "")
    part = lambda i: F.regexp_extract(bare, r"(?s)^([^?#]*+)\?([^#]*+)(.*+)$", i)
    kept = F.filter(F.split(part(2), "&"), lambda p: (p != "") & ~F.substring_index(p, "=", 1).rlike(TRACKING_PARAMETER))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(bare.rlike(r"^[^?#]*+\?"), F.concat(part(1), query, part(3))).otherwise(bare)
