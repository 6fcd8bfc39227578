"""Chat texts for training from trees of replies.

A message can have several replies.  Iterative self-joins list the path from every last
reply back to the first message, branches are ranked by the scores of their messages, and
each chosen branch becomes one formatted conversation with a loss mask.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored
from marketpulse.session import short_batches

#: Strings that control a chat, with any backslashes before their last sign.
CONTROL = re.compile(r"(</?s|\[/?INST)(\\*)([>\]])")
TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)
LEARNED_ROLE = "assistant"


def escaped(text: str) -> str:
    """One backslash more in each control string, so that none is left and all can be restored."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescaped(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def formatted(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where the texts to learn from start and end in it.

    Each turn is ``<s>``, its role, a line break, its text and ``</s>``.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = escaped((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
        parts += [f"<s>{name}\n", escaped(text or ""), "</s>"]
        start = at + len(parts[-3])
        at = start + len(parts[-2]) + len(parts[-1])
        if role == LEARNED_ROLE:
            spans.append((start, start + len(parts[-2])))
    return "".join(parts), spans


def read_turns(conversation: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation; null ones are empty."""
    role = lambda name: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(name))
    return [(role(m[1]), unescaped(m[2])) for m in TURN.finditer(conversation)]


def branches(messages: DataFrame) -> DataFrame:
    """The messages of each branch: ``tree``, ``leaf`` (its last message), ``message`` and ``back`` (steps from the leaf).

    ``messages`` has ``tree``, ``message`` and ``parent``.  A message whose parent is null or missing begins its tree.
    Each round doubles the steps that are taken at once, so long conversations need few rounds.
    """
    nodes = stored(messages.select("tree", "message", "parent"), "messages")
    parents = nodes.select("tree", F.col("parent").alias("message")).distinct()
    paths = stored(nodes.join(parents, ["tree", "message"], "left_anti")
                   .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("back")), "paths")
    jumps = stored(nodes.join(nodes.select("tree", F.col("message").alias("parent")), ["tree", "parent"]).select(
        "tree", "message", F.col("parent").alias("up")), "jumps")
    step, most = 1, nodes.count()
    while not jumps.isEmpty():
        if step > most:
            raise ValueError("some messages reply to each other in a circle")
        further = paths.join(jumps, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), (F.col("back") + step).alias("back"))
        paths = stored(paths.unionByName(further), "paths")
        onward = jumps.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        jumps = stored(jumps.join(onward, ["tree", "up"]).select("tree", "message", F.col("next").alias("up")), "jumps")
        step *= 2
    return paths


def format_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each reply tree as conversations.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``, ``role``, ``text`` and ``score``.  Branches rank by
    the mean score of their messages (null: 0), then by their last message.  Returns ``tree``, ``rank``, ``conversation`` and
    ``learned``, the spans (``start``, ``stop``, in characters) of the texts to learn from.  Null roles and texts are empty,
    messages without a tree or an id are left out, and of messages that repeat an id one stays.
    """
    columns = ["parent", "role", "text", "score"]
    known = stored(messages.where("tree is not null and message is not null").groupBy("tree", "message")
                   .agg(F.min(F.struct(*columns)).alias("m")).select("tree", "message", *(F.col(f"m.{c}").alias(c) for c in columns)), "reply-trees")
    paths = branches(known)
    ranked = (paths.join(known.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf")
              .agg(F.avg(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("mean"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))).where(F.col("rank") <= best))
    turns = (paths.join(ranked.select("tree", "leaf", "rank"), ["tree", "leaf"]).join(known, ["tree", "message"])
             .groupBy("tree", "rank").agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("place"), "role", "text"))).alias("turns")))

    def write(batches):
        for batch in batches:
            found = [formatted([(t["role"], t["text"]) for t in turns]) for turns in batch.column(2).to_pylist()]
            spans = pa.array([[{"start": a, "stop": b} for a, b in x[1]] for x in found],
                             pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x[0] for x in found], pa.string()), spans],
                                             ["tree", "rank", "conversation", "learned"])

    short_batches(messages.sparkSession)
    return turns.select("tree", "rank", F.col("turns")).mapInArrow(
        write, "tree long, rank int, conversation string, learned array<struct<start:long,stop:long>>")


def as_trees(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each row replies to the one before it.

    Rows that share a turn, or have none, follow each other in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").cast("long").alias("tree"), F.row_number().over(order).alias("message"),
                                "role", "text", F.lit(0.0).alias("score")).withColumn("parent", F.col("message") - 1)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations, reads them back from the formatted text, and describes what was read.

    Returns one row per ``conv_id``: ``conv_id``, ``n_turns``, ``turns_sha256`` (of each role and text, each with a line break
    behind it), ``loss_chars`` and ``loss_sha256`` (of the texts under the loss mask), and ``formatted_chars``.
    """

    def read(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["conversation"], read_turns(row["conversation"])
                learned = "".join(unescaped(text[s["start"]:s["stop"]]) for s in row["learned"])
                rows.append((row["tree"], len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return format_trees(as_trees(conversations)).mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
