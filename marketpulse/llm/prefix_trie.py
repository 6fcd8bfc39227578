"""The trie of what conversations have in common, and what storing shared beginnings once would save.

Each different beginning of a conversation is a node.  The tour that walks round the whole trie
enters and leaves each node once.  Spark links these arcs, ranks the list that they form, and reads
every subtree's totals from running sums: a subtree is what lies between its two arcs.  No task ever
holds a node's children, its conversations or one long conversation.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored
from marketpulse.operators.ordered import in_ranges

#: Names a beginning: its number of turns and 128 bits of hashes of these turns.
KEY = ["depth", "hash1", "hash2"]
#: Neighbours on the tour that are summed up together, and ids that are joined to one text.
ROWS_AT_ONCE = 100_000
IDS_AT_ONCE = 10_000


class PrefixTrie(NamedTuple):
    """``nodes`` has a row for each node, ``ends`` (``KEY`` and ``conv_id``) one for each conversation, at its last turn's node."""

    nodes: DataFrame
    ends: DataFrame


def before(df: DataFrame, key: list[str], value: Column) -> Column:
    """``value`` over the ranges of a key before a row's own; ``df`` has one row for each key and range."""
    return value.over(Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))


def running(rows: DataFrame, order: list[str], values: dict[str, Column], total, join) -> DataFrame:
    """Adds running totals of ``values`` along each conversation, whose turns may lie in many ranges.

    ``total`` sums up a column, and ``join`` two totals.
    """
    along = Window.partitionBy("conv_id", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = rows.groupBy("conv_id", "_range").agg(*(total(v).alias(f"_{c}") for c, v in values.items()))
    earlier = ranges.select("conv_id", "_range", *(F.coalesce(before(ranges, ["conv_id"], total(f"_{c}")), F.lit(0)).alias(f"_{c}") for c in values))
    return (rows.withColumns({c: total(v).over(along) for c, v in values.items()}).join(earlier, ["conv_id", "_range"])
            .withColumns({c: join(F.col(c), F.col(f"_{c}")) for c in values}).drop(*(f"_{c}" for c in values)))


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, ``KEY``, ``own1`` and ``own2`` (the last turn's hashes) and ``size`` (its text's bytes).

    A beginning's hashes are those of its turns, each hashed with its place, joined by exclusive or; so taking the
    last turn's away gives the beginning before it.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("text1"), F.xxhash64(text, F.lit(1), role).alias("text2"),
        F.octet_length(text).cast("long").alias("size"))
    order = ["turn", "text1", "text2"]
    rows = running(in_ranges(hashed, ["conv_id"], order), order, {"depth": F.lit(1).cast("long")}, F.sum, lambda a, b: a + b)
    rows = rows.withColumns({"own1": F.xxhash64("depth", "text1", "text2"), "own2": F.xxhash64("text2", "text1", "depth")})
    return running(rows, ["depth"], {"hash1": F.col("own1"), "hash2": F.col("own2")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b)).select(
        "conv_id", *KEY, "own1", "own2", "size")


def linked_arcs(nodes: DataFrame) -> DataFrame:
    """The tour as a list: ``arc``, the arc ``before`` it, and the smallest conversation of the node's ``parent``.

    A node's arcs are twice its number, and one more for leaving it.  Sorted by node, with its arrival first, then its
    children and then its departure, each row follows the arc before its own.
    """
    own, above = [F.col(c) for c in KEY], [F.col("depth") - 1, F.col("hash1").bitwiseXOR(F.col("own1")), F.col("hash2").bitwiseXOR(F.col("own2"))]

    def rows(key: list[Column], kind: int) -> DataFrame:
        return nodes.select(*(c.alias(name) for c, name in zip(key, KEY)), F.lit(kind).alias("kind"), "conv_id", "node")

    placed = in_ranges(rows(own, 0).unionByName(rows(above, 1).where("depth >= 0")).unionByName(rows(own, 2)), KEY, ["kind", "conv_id"])
    along = Window.partitionBy(*KEY, "_range").orderBy("kind", "conv_id")
    last = placed.groupBy(*KEY, "_range").agg(F.max_by(F.struct("kind", "node"), F.struct("kind", "conv_id")).alias("last"),
                                              F.min(F.when(F.col("kind") == 0, F.col("conv_id"))).alias("above"))
    edges = last.select(*KEY, "_range", F.lag("last").over(Window.partitionBy(*KEY).orderBy("_range")).alias("edge"),
                        F.coalesce("above", before(last, KEY, F.min("above"))).alias("above"))
    previous = F.coalesce("previous", "edge")
    return (placed.withColumn("previous", F.lag(F.struct("kind", "node")).over(along)).join(edges, [*KEY, "_range"]).where("kind > 0").select(
        (F.col("node") * 2 + F.col("kind") - 1).alias("arc"), (previous["node"] * 2 + previous["kind"]).alias("before"),
        F.when(F.col("kind") == 1, F.col("above")).alias("parent")))


def chains(batches):
    """Joins the neighbours on the list that lie in one task: each arc's ``head``, the steps from there, and the arc before the head."""
    batches = [b for b in batches if len(b)]
    if batches:
        arc, before_it = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(2))
        order = np.argsort(arc)
        arc, before_it = arc[order], before_it[order]
        at = np.minimum(np.searchsorted(arc, before_it), len(arc) - 1)
        here = arc[at] == before_it
        back, steps = np.where(here, at, np.arange(len(arc))), here.astype(np.int64)
        while (back[back] != back).any():
            steps, back = steps + steps[back], back[back]
        table = pa.table({"arc": arc, "head": arc[back], "steps": steps, "before": before_it[back]})
        yield from table.to_batches(max_chunksize=ROWS_AT_ONCE)


def ranked(links: DataFrame) -> DataFrame:
    """The ``place`` of every arc on the list, from 1; the first arc has no link and place 0.

    Arcs are dealt to tasks by number, so most neighbours meet and form chains.  The chains are ranked by doubling:
    each round joins every chain to the steps of the one it points to, so rounds grow with the logarithm of their number.
    """
    arcs = stored(links.select("arc", "before").repartitionByRange("arc").mapInArrow(chains, "arc long, head long, steps long, before long"), "arcs")
    heads = arcs.where("arc = head").select(F.col("head").alias("chain"), F.col("before").alias("arc"))
    # Where the list starts, nothing is found before the chain, and one step leads from the first arc to its head.
    lists = stored(heads.join(arcs.select("arc", "head", "steps"), "arc", "left")
                   .select("chain", F.col("head").alias("next"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps")), "chains")
    while not lists.where("next is not null").isEmpty():
        further = lists.select(F.col("chain").alias("next"), F.col("next").alias("after"), F.col("steps").alias("more"))
        lists = stored(lists.where("next is not null").join(further, "next").select("chain", F.col("after").alias("next"), (F.col("steps") + F.col("more")).alias("steps"))
                       .unionByName(lists.where("next is null")), "chains")
    return arcs.join(lists.select(F.col("chain").alias("head"), F.col("steps").alias("start")), "head").select("arc", (F.col("start") + F.col("steps")).alias("place"))


def subtree_sums(places: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """For each ``node`` of ``values``, the sums of ``columns`` over its subtree."""
    # What a node adds counts where the tour enters it, so the running sums at its two arcs differ by what lies below it.
    tour = stored(places.select(F.expr("arc div 2").alias("node"), (F.col("arc") % 2 == 1).alias("leaves"), "place")
                  .join(values, "node").select("node", "leaves", "place", F.expr(f"place div {ROWS_AT_ONCE}").alias("part"),
                                               *(F.when(F.col("leaves"), 0).otherwise(F.col(c)).alias(c) for c in columns)), "tour")
    parts = tour.groupBy("part").agg(*(F.sum(c).alias(f"_{c}") for c in columns))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns))
    along = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tour.select("node", "leaves", "part", *(F.col(c).alias(f"own_{c}") for c in columns), *(F.sum(c).over(along).alias(c) for c in columns)).join(parts, "part")
    return summed.groupBy("node").agg(*(F.sum(F.when(F.col("leaves"), F.col(c) + F.col(f"_{c}")).otherwise(F.col(f"own_{c}") - F.col(c) - F.col(f"_{c}"))).alias(c)
                                        for c in columns))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all beginnings of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further conversations (``conv_id``) without
    turns.  A conversation's turns are ordered by ``turn``, null first; turns that share one follow each other in a fixed order.
    Null roles and texts are empty, and repeated rows are turns of their own.  Rows without a conversation are left out, and other columns are not read.

    A node is named by ``conv_id``, its smallest conversation, and its ``depth`` in turns; the root has none.  Its other
    columns are ``parent_conv_id`` (the parent's, null for the root), ``n_convs`` (conversations that begin with it), ``n_children``, ``n_leaves`` (nodes of
    its subtree without children) and ``saved_bytes`` (what its subtree saves if each node's last text is stored once).
    Without any conversation there are no nodes.
    """
    found = stored(beginnings(turns), "beginnings")
    ids = found.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    root = [F.lit(0).cast("long").alias(c) for c in (*KEY, "own1", "own2", "size")]
    ids = stored(ids, "conversations")
    all_ids = found.unionByName(ids.select("conv_id", *root))
    ends = stored(all_ids.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*"), "ends")
    nodes = stored(all_ids.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("own1", "own2", "size")))
                   .repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth").withColumn("node", F.monotonically_increasing_id()), "nodes")
    links = stored(linked_arcs(nodes), "links")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("hash1").bitwiseXOR(F.col("own1")).alias("hash1"), F.col("hash2").bitwiseXOR(F.col("own2")).alias("hash2")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .join(links.where("arc % 2 = 0").select(F.expr("arc div 2").alias("node"), F.col("parent").alias("parent_conv_id")), "node", "left"), "nodes")
    # The list has no link to its first arc, which enters the root.
    first = nodes.where("depth = 0").select((F.col("node") * 2).alias("arc"), F.lit(0).cast("long").alias("place"))
    sums = subtree_sums(ranked(links).unionByName(first), nodes.select(
        "node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")), ["n_leaves", "saved_bytes"])
    return PrefixTrie(nodes.join(sums, "node").select(*KEY, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends)


def joined_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node: ascending decimals, joined by commas.

    Ids are joined to longer texts first, so the task that reads a node's texts in order has few rows, one batch at a time.
    """
    placed = in_ranges(ends, KEY, ["conv_id"])
    place = F.row_number().over(Window.partitionBy(*KEY, "_range").orderBy("conv_id"))
    texts = (placed.withColumn("part", F.floor((place - 1) / IDS_AT_ONCE)).groupBy(*KEY, "_range", "part")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digests(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if own != key:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield rows(done)
        yield rows([(*key, digest.hexdigest())] if key else [])

    def rows(done):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], pa.string() if i == 3 else pa.int64()) for i in range(4)], [*KEY, "ends_sha256"])

    return (texts.repartition(*KEY).sortWithinPartitions(*KEY, "_range", "part").select(*KEY, "ids")
            .mapInArrow(digests, "depth long, hash1 long, hash2 long, ends_sha256 string"))


def node_digests(trie: PrefixTrie) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end at each; without any, that of an empty text."""
    none = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(joined_digests(trie.ends), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
