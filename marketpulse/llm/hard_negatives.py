"""Hard negatives for contrastive training: rows that score close to an anchor's positives but have another label.

Anchors meet all rows in blocks.  A task takes one block of anchors and one of rows, multiplies
them tile by tile by Strassen's recursion on whole numbers, and keeps the best rows of each anchor
in small heaps.  The heaps of all blocks merge into the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored

#: Vector components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score is between these hundredths of its positive's score.
WINDOW = (50, 95)
#: Rows of one block: as many as there are anchors, within these bounds.
BLOCK_ROWS = (4096, 65536)
#: Anchors and rows of one tile.
TILE = (256, 4096)
#: Matrices with a side of at most this length are multiplied directly.
DIRECT = 32
#: Vectors at least this long (squared) have scores that 64 bits can't hold a hundred times.
MAX_SQUARE = 2.0 ** 56
#: Below every score.
NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion.

    Sums may wrap around on the way; the result is exact wherever it fits 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * k
        # Doubles hold such small sums exactly, and multiply much faster.
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if bound < 2 ** 53 else a @ b
    if m % 2 or k % 2 or n % 2:
        return product(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    a11, a12, a21, a22 = a[:m // 2, :k // 2], a[:m // 2, k // 2:], a[m // 2:, :k // 2], a[m // 2:, k // 2:]
    b11, b12, b21, b22 = b[:k // 2, :n // 2], b[:k // 2, n // 2:], b[k // 2:, :n // 2], b[k // 2:, n // 2:]
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    out = np.empty((m, n), np.int64)
    out[:m // 2, :n // 2] = p1 + p4 - p5 + p7
    out[:m // 2, n // 2:] = p3 + p5
    out[m // 2:, :n // 2] = p2 + p4
    out[m // 2:, n // 2:] = p1 - p2 + p3 + p6
    return out


def best_columns(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the places of its ``most`` highest scores and these scores; of equal ones the first.  Changes ``scores``."""
    places, found = (np.zeros((len(scores), most), np.int64) for _ in range(2))
    rows = np.arange(len(scores))
    for i in range(most):
        places[:, i] = scores.argmax(1)
        found[:, i] = scores[rows, places[:, i]]
        scores[rows, places[:, i]] = NONE
    return places, found


class Heaps:
    """The best ids and scores of each anchor so far: higher scores first, equal ones by smaller id."""

    def __init__(self, n: int, most: int):
        self.ids, self.scores = np.zeros((n, most), np.int64), np.full((n, most), NONE)

    def merge(self, rows: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.hstack([self.ids[rows], ids]), np.hstack([self.scores[rows], scores])
        # The complement turns the order round and, unlike a minus sign, can't overflow.
        order = np.lexsort((ids, ~scores))[:, :self.ids.shape[1]]
        self.ids[rows], self.scores[rows] = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def scored_tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For each tile: which anchors, the ids of its rows in order, whether labels are equal, and all scores."""
    rows = rows.sort_by("id")
    a, b, ids = matrix(anchors["vector"]), matrix(rows["vector"]), rows["id"].to_numpy()
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    own, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
    for i in range(0, len(a), TILE[0]):
        for j in range(0, len(b), TILE[1]):
            some, others = slice(i, i + TILE[0]), slice(j, j + TILE[1])
            yield some, ids[others], own[some, None] == labels[others], product(a[some], np.ascontiguousarray(b[others].T))


def positives_of_block(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """The best rows of the block that share an anchor's label."""
    heaps, anchor_ids = Heaps(anchors.num_rows, most), anchors["id"].to_numpy()
    for some, ids, same, scores in scored_tiles(anchors, rows):
        places, found = best_columns(np.where(same & (ids != anchor_ids[some, None]), scores, NONE), most)
        heaps.merge(some, ids[places], found)
    kept = heaps.scores > NONE
    return pa.table({"anchor_id": np.repeat(anchor_ids, most)[kept.ravel()], "positive_id": heaps.ids[kept], "positive_score": heaps.scores[kept]})


def negatives_of_block(anchors: pa.Table, rows: pa.Table, most: int, window: tuple[int, int]) -> pa.Table:
    """For each positive of an anchor, the best rows of the block with another label and a score in the positive's window."""
    n_positives = pc.list_value_length(anchors["positives"]).to_numpy()
    pairs, place = pc.list_flatten(anchors["positives"]).combine_chunks(), np.cumsum(n_positives) - n_positives
    positive_ids, positive_scores = (pairs.field(c).to_numpy() for c in ("positive_id", "positive_score"))
    heaps = Heaps(len(pairs), most)
    for some, ids, same, scores in scored_tiles(anchors, rows):
        scores = np.where(same, NONE, scores)
        for k in range(n_positives[some].max(initial=0)):
            which = np.flatnonzero(n_positives[some] > k)
            pair = place[some][which] + k
            low, high = (w * positive_scores[pair, None] for w in window)
            # In hundredths; a bound in whole scores saves multiplying every score.
            theirs = scores[which]
            places, found = best_columns(np.where((theirs >= -(-low // 100)) & (theirs <= high // 100), theirs, NONE), most)
            heaps.merge(pair, ids[places], found)
    kept = heaps.scores > NONE
    repeated = lambda values: np.repeat(values, most)[kept.ravel()]
    return pa.table({"anchor_id": repeated(np.repeat(anchors["id"].to_numpy(), n_positives)), "positive_id": repeated(positive_ids),
                     "positive_score": repeated(positive_scores), "negative_id": heaps.ids[kept], "negative_score": heaps.scores[kept]})


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and the vector in whole numbers, of the rows that can take part."""
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < MAX_SQUARE ** 0.5, F.lit(False)))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double"), 2))
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
            .where(finite).select(F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector")).where(square < MAX_SQUARE))


def best(rows: DataFrame, key: list[str], kind: str, most: int) -> DataFrame:
    """Merges the blocks' heaps: the first ``most`` rows of each key, with their ``rank``.

    Spark cuts each task's rows to ``most`` of a key before it shuffles them.
    """
    order = Window.partitionBy(*key).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """The best rows of other labels for each anchor and positive.

    ``rows`` has ``id``, ``label`` (whole numbers) and ``vector``; ``is_anchor`` is a condition on ``id``.  A score is the inner product of two vectors in
    whole numbers.  An anchor's positives are the ``positives`` best other rows of its label; a positive's negatives are the
    ``negatives`` best rows of other labels whose score is within ``window``, in hundredths of the positive's.  Equal scores
    go by smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part, nor do vectors whose scores
    could exceed 64 bits.  Short vectors count as filled up with zeros.  A repeated row counts each time, and ids are taken to name one row.
    Columns other than these three are not read.
    """
    known = stored(whole_vectors(rows.select("id", "label", "vector"), scale), "vectors")
    anchors = stored(known.where(is_anchor), "anchors")
    n_anchors, low, high = anchors.count(), *BLOCK_ROWS
    anchor_blocks = max(1, -(-n_anchors // high))
    row_blocks = max(1, -(-known.count() // min(high, max(low, n_anchors))))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row goes to a block by its id and meets every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    def in_blocks(of_anchors: DataFrame, of_block: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return (dealt(of_anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("anchor_block", "row_block")
                .cogroup(dealt(known, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block"))
                .applyInArrow(of_block, schema))

    pairs = best(in_blocks(anchors, lambda a, b: positives_of_block(a, b, positives), "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive", positives)
    of_anchor = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = in_blocks(stored(anchors.join(of_anchor, "id"), "positives"), lambda a, b: negatives_of_block(a, b, negatives, window),
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
