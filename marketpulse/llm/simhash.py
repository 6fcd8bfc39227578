"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is 64 majority votes over the hashes of a text's word shingles.
Two documents are linked when their fingerprints differ in few bits.  All linked
pairs are found exactly: vantage-point trees deal the distinct fingerprints into
shards, and a fingerprint near a boundary also visits the shards beyond it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.components import component_roots
from marketpulse.llm.storage import sized, stored
from marketpulse.session import short_batches
from marketpulse.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
#: Fingerprints that a shard should hold, besides those that visit it.
SHARD_SIZE = 4000
#: A shard of so many times that size is split again.
LARGE_SHARD = 4
#: Fingerprints from which the trees' vantage points and radii are chosen.
TREE_SAMPLE = 100_000
#: Hashes whose bits are counted at once.
VOTES_AT_ONCE = 1 << 16
#: Distances computed at once.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text; zero if it has no words.

    A-Z are lower-cased.  Words are parted by ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    # Lower-casing and splitting bytes touches ASCII characters only.
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTES_AT_ONCE):
        part = hashes[at:at + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (its 64 bits as a signed long) of every row."""

    def of_batches(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    short_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, "doc_id long, fp long")


class VantageTree:
    """Deals fingerprints into shards by their Hamming distance to vantage points.

    Only the bits in ``mask`` count.  Fingerprints within ``reach`` of each other
    under the mask share at least the shard that is home to one of them.
    """

    def __init__(self, sample: np.ndarray, mask: int, reach: int, leaf_size: int, seed: int = 7):
        self.mask, self.reach = np.uint64(mask), reach
        self.nodes: list[tuple[int, int, int, int]] = []  # vantage point, radius, inner child, outer child
        self.leaves = 0
        self._random = np.random.default_rng(seed)
        self.root = self._grow(np.unique(sample & self.mask), leaf_size)

    def _distance(self, points: np.ndarray, vantage: int) -> np.ndarray:
        return np.bitwise_count((points ^ np.uint64(vantage)) & self.mask)

    def _grow(self, points: np.ndarray, leaf_size: int) -> int:
        """Returns a node's index, or a shard's number n as -1 - n."""
        best = (0.9, 0, 0)  # a split must save a tenth of the comparisons
        if len(points) > leaf_size:
            for vantage in self._random.choice(points, min(8, len(points)), replace=False):
                share = np.cumsum(np.bincount(self._distance(points, vantage), minlength=65)) / len(points)
                for radius in range(self.reach, 64):
                    band = share[radius] - share[radius - self.reach]
                    work = share[radius] ** 2 + (1 - share[radius]) * (1 - share[radius] + band)
                    best = min(best, (work, int(vantage), radius))
        if best[0] == 0.9:
            self.leaves += 1
            return -self.leaves
        _, vantage, radius = best
        at, inside = len(self.nodes), self._distance(points, vantage) <= radius
        self.nodes.append((vantage, radius, 0, 0))
        self.nodes[at] = (vantage, radius, self._grow(points[inside], leaf_size), self._grow(points[~inside], leaf_size))
        return at

    def shards(self, points: np.ndarray, home: np.ndarray | None = None):
        """Yields shard, indexes of ``points`` that belong to it, and whether it is their home.

        Points that are not at ``home`` here only visit, and so find no home further down.
        """
        todo = [(self.root, np.arange(len(points)), np.ones(len(points), bool) if home is None else home)]
        while todo:
            node, index, home = todo.pop()
            if not len(index):
                continue
            if node < 0:
                yield -1 - node, index, home
                continue
            vantage, radius, inner, outer = self.nodes[node]
            d = self._distance(points[index], vantage).astype(np.int64)
            # By the triangle inequality, only points this near to the boundary can have partners beyond it.
            # A home point inside visits the outer child; that finds each pair once.
            go_in = (d <= radius) | (~home & (d - self.reach <= radius))
            go_out = (d > radius) | (d + self.reach > radius)
            todo.append((inner, index[go_in], (home & (d <= radius))[go_in]))
            todo.append((outer, index[go_out], (home & (d > radius))[go_out]))


def linked(points: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a shard that chains of near pairs connect.

    Finds every pair with at least one fingerprint at home, but returns one link for
    each connected fingerprint, not one for each pair.
    """
    order = np.argsort(~home, kind="stable")
    points, n_home = points[order], int(home.sum())
    near = np.zeros(len(points), bool)
    step = max(1, PAIRS_AT_ONCE // max(1, n_home))
    for at in range(0, len(points), step):
        close = np.bitwise_count(points[at:at + step, None] ^ points[None, :n_home]) <= max_bits
        near[at:at + step] |= close.sum(axis=1) > (np.arange(at, at + len(close)) < n_home)  # besides itself
        near[:n_home] |= close[max(0, n_home - at):].any(axis=0)
    points = points[near]
    group = np.arange(len(points))

    def merge(members: np.ndarray) -> None:
        groups = np.unique(group[members])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]

    # Hubs first: each joins all that is near it, so a dense cloud becomes one group in few steps.
    hub, covered = np.zeros(len(points), bool), np.zeros(len(points), bool)
    for i in range(len(points)):
        if not covered[i]:
            members = np.flatnonzero(np.bitwise_count(points ^ points[i]) <= max_bits)
            covered[members] = hub[i] = True
            merge(members)
    # What is left are pairs without a hub whose groups still differ.
    rest = np.flatnonzero(~hub)
    rest = rest[np.argsort(group[rest], kind="stable")]
    at = 0
    while at < len(rest):
        others = rest[at + 1:][group[rest[at + 1:]] != group[rest[at]]]
        step = max(1, PAIRS_AT_ONCE // max(1, len(others)))
        block = rest[at:at + step]
        other = np.flatnonzero(group[block] != group[rest[at]])
        block = block[:other[0]] if len(other) else block
        left, right = np.nonzero(np.bitwise_count(points[block, None] ^ points[None, others]) <= max_bits)
        for i, j in zip(block[left], others[right]):
            if group[i] != group[j]:
                merge(np.array([i, j]))
        at += len(block)
    return points, points[group]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    ``distinct`` is a written table without repeats.  Two fingerprints that differ in k
    bits differ in at most k / 2 bits of one half, so one tree is grown for each half:
    the smaller reach keeps visits to other shards few.  The trees' sample is bounded, so with many
    fingerprints shards grow; a task splits a large shard again by a tree of its own.
    """
    n = distinct.count()
    part = min(1.0, TREE_SAMPLE / max(1, n))
    drawn = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) < int(part * (1 << 20))).toPandas()["fp"]
    sample = np.sort(drawn.to_numpy(np.int64).view(np.uint64))
    leaf_size = max(16, int(shard_size * part))
    halves = (0xFFFFFFFF, 0xFFFFFFFF << 32)
    trees = [VantageTree(sample, half, max_bits // 2, leaf_size) for half in halves]
    first = [0, trees[0].leaves]

    def deal(batches):
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for tree, offset in zip(trees, first):
                for shard, index, home in tree.shards(points):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(index), shard + offset, np.int32)), pa.array(points[index].view(np.int64)),
                         pa.array(home)], ["shard", "fp", "home"])

    def link(table: pa.Table) -> pa.Table:
        points, home = table["fp"].to_numpy().view(np.uint64), table["home"].to_numpy()
        parts = [(points, home)]
        if len(points) > LARGE_SHARD * shard_size:
            step = -(-len(points) // TREE_SAMPLE)
            half = halves[table["shard"][0].as_py() >= first[1]]
            tree = VantageTree(np.sort(points)[::step], half, max_bits // 2, max(16, shard_size // step))
            parts = [(points[index], at_home) for _, index, at_home in tree.shards(points, home)]
        a, b = map(np.concatenate, zip(*(linked(*part, max_bits) for part in parts)))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fp").mapInArrow(deal, "shard int, fp long, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that chains of links reach.  Null, empty and
    blank texts have the fingerprint zero and are linked like any other.  Rows that repeat
    a text or an id keep a row each; a null ``doc_id`` gets a component but never names one
    unless its whole component has no id.  Columns besides ``doc_id`` and ``text`` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = component_roots(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp").select("fp", "root", "least_id")
    least = named.groupBy("root").agg(F.min("least_id").alias("linked_id"))
    of_linked = sized(stored(named.join(least, "root").select("fp", "linked_id"), "linked-fingerprints"))
    alone = distinct.join(of_linked, "fp", "left").select("fp", F.coalesce("linked_id", "least_id").alias("component_id"))
    return (prints.join(alone, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each near-duplicate group.

    Rows without an id can't be told apart and stay.
    """
    groups = near_duplicates(docs)
    dropped = sized(stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
