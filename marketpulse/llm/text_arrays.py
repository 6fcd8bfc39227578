"""Texts of a batch as flat arrays of code points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters that are handled at once, whatever the texts' lengths.
CHARACTERS_AT_ONCE = 1 << 20


def code_points(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased texts, each after a line break, in groups of bounded size.

    Yields the texts' indexes, where each starts, and the code points.  A text longer than
    the bound comes in several pieces, cut at a space if there is one near.
    """
    owners, parts, size = [], [], 0

    def group():
        lengths = np.array([len(p) + 1 for p in parts])
        return (np.array(owners), np.cumsum(lengths) - lengths,
                np.frombuffer(("\n" + "\n".join(parts)).encode("utf-32-le", "replace"), np.uint32))

    for i, text in enumerate(texts):
        text, at = (text or "").lower(), 0
        while True:
            end = at + CHARACTERS_AT_ONCE
            if end < len(text) and (space := text.rfind(" ", end - 1000, end)) > at:
                end = space
            owners.append(i)
            parts.append(text[at:end])
            size += len(parts[-1]) + 1
            at = end
            if size >= CHARACTERS_AT_ONCE:
                yield group()
                owners, parts, size = [], [], 0
            if at >= len(text):
                break
    if parts:
        yield group()


def drawn(rows: DataFrame, label: str, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows (``doc_id``, ``label``) of each label, the same in each run.

    Rows are drawn in the order of a hash.  Counts by slices of the hashes tell which slices can hold the first rows, so
    only these few are ranked, however many rows a label has.
    """
    chance = F.xxhash64("doc_id", F.lit(seed))
    sliced = rows.withColumn("slice", F.shiftright(chance, 52))
    before = F.sum("n").over(Window.partitionBy(label).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    first = (sliced.groupBy(label, "slice").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
             .where(F.col("before") < most).select(label, "slice"))
    by_chance = Window.partitionBy(label).orderBy(chance, "doc_id")
    return (sliced.join(first, [label, "slice"]).withColumn("drawn", F.row_number().over(by_chance)).where(F.col("drawn") <= most)
            .select(rows.columns))
