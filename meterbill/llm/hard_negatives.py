"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill.llm.shared import durable

#: Anchors and rows that one task compares. Blocks are cut by hash, so no label or repeated vector makes one larger.
BLOCK_ANCHORS, BLOCK_ROWS = 512, 4096

KEYS = ["anchor_block", "row_block"]
_Choice = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """The shortest tree that links all points: each with its parent (-1 for the first) and distance, parents first."""
    n = len(points)
    squares = (points**2).sum(axis=1)
    nearest, parent = np.full(n, np.inf), np.full(n, -1)
    left, tree = np.ones(n, dtype=bool), []
    at = 0
    for _ in range(n):
        tree.append((at, int(parent[at]), float(np.sqrt(nearest[at])) if parent[at] >= 0 else 0.0))
        left[at] = False
        apart = np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0)
        closer = left & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], at
        at = int(np.argmin(np.where(left, nearest, np.inf)))
    return tree


def scores_in_window(anchors: np.ndarray, rows: np.ndarray, may_count: _Choice) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that may count and their scores.

    A row's score differs from that for the anchor's parent in the tree by no more than
    the distance of the two anchors times the length of the row. So each row has a
    range of scores before it is scored. ``may_count`` gets the anchor and the ends of
    the ranges; only the rows that it picks are scored, the others keep their range.
    """
    lengths = np.sqrt((rows**2).sum(axis=1))
    score, unsure = np.zeros((len(anchors), len(rows))), np.zeros((len(anchors), len(rows)), dtype=np.float32)
    for at, parent, distance in spanning_tree(anchors):
        if parent < 0:
            score[at] = rows @ anchors[at]
        else:
            score[at], unsure[at] = score[parent], unsure[parent] + distance
        margin = unsure[at] * lengths * 1.000001 + 0.5  # scores are whole; this covers rounding
        near = np.flatnonzero(may_count(at, score[at] - margin, score[at] + margin))
        score[at, near] = rows[near] @ anchors[at]
        unsure[at, near] = 0
        yield at, near, score[at, near]


def _vectors(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(set(lengths.tolist())) == 1:
        return values.reshape(len(lengths), -1)
    padded = np.zeros((len(lengths), max(lengths, default=0)))
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded


class _Block:
    """The anchors and rows of one task as arrays."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, scale: float) -> None:
        labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        self.anchor_labels, self.labels = labels[: len(anchors)], labels[len(anchors) :]
        self.anchor_ids, self.ids = (x["id"].to_numpy() for x in (anchors, rows))
        one, two = _vectors(anchors["vector"], scale), _vectors(rows["vector"], scale)
        width = max(one.shape[1], two.shape[1])
        self.anchors, self.rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (one, two))

    def others(self, anchor: int, same_label: bool) -> np.ndarray:
        return ((self.labels == self.anchor_labels[anchor]) == same_label) & (self.ids != self.anchor_ids[anchor])


def _find_positives(scale: float, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "score": [], "id": []}
        if len(anchors) and len(rows):
            block = _Block(anchors, rows, scale)

            def may_count(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                others = block.others(at, True)
                sure = low[others]
                # So many rows score this much at least; a row that can't reach it isn't among the best.
                return others & (high >= (np.partition(sure, -most)[-most] if len(sure) > most else -np.inf))

            for at, near, score in scores_in_window(block.anchors, block.rows, may_count):
                best = np.lexsort((block.ids[near], -score))[:most]
                found["anchor_id"] += [block.anchor_ids[at]] * len(best)
                found["score"] += score[best].tolist()
                found["id"] += block.ids[near[best]].tolist()
        return pa.table(found, pa.schema([("anchor_id", pa.int64()), ("score", pa.float64()), ("id", pa.int64())]))

    return run


def _find_negatives(scale: float, most: int, low_percent: int, high_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            block, positives = _Block(anchors, rows, scale), anchors["positives"].to_pylist()

            def may_count(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                scores = [x["score"] for x in positives[at]]
                return block.others(at, False) & (100 * high >= low_percent * min(scores)) & (100 * low <= high_percent * max(scores))

            for at, near, score in scores_in_window(block.anchors, block.rows, may_count):
                order = np.lexsort((block.ids[near], -score))
                ids, score = block.ids[near[order]], score[order]
                for positive in positives[at]:
                    # Scores descend, so those in the window stand together.
                    first = np.searchsorted(-100 * score, -high_percent * positive["score"])
                    inside = [x for x in range(first, min(first + most, len(ids))) if 100 * score[x] >= low_percent * positive["score"]]
                    found += [(block.anchor_ids[at], positive["id"], ids[x], int(positive["score"]), int(score[x])) for x in inside]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else [[]] * 5)], names)

    return run


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: float = 256,
    n_positives: int = 5,
    n_negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a window of scores.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down. An anchor's positives are the ``n_positives`` best other
    rows of its label. Negatives score from ``low_percent`` to ``high_percent`` of the
    positive; the best ``n_negatives`` of them are returned. Higher scores come first,
    then smaller ids.

    Anchors and rows are compared in blocks: all anchors meet all rows, but within a
    block, anchors are linked to a tree, and only rows whose possible scores overlap
    the window are scored (``scores_in_window``). The tree saves work if anchors lie
    closer to each other than to most rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows without an id, label or vector, or with a component that is null or not finite,
    take no part. Of rows that share an id, the one with the smallest label and vector
    counts. Shorter vectors are filled up with zeros. Scores have to stay below 2^53. An
    empty table gives no rows. Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    plain = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"), is_anchor.alias("is_anchor"))
    usable = plain.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    points = durable(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")

    n_rows, n_anchors = points.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1
    hashed = F.xxhash64("id")
    anchors = points.where("is_anchor").drop("is_anchor").withColumn("anchor_block", F.pmod(hashed, F.lit(anchor_blocks)))
    anchors = anchors.withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))))
    others = points.drop("is_anchor").withColumn("row_block", F.pmod(hashed, F.lit(row_blocks)))
    others = others.withColumn("anchor_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_blocks - 1).cast("long"))))

    def compare(some: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
        renamed = some.select(*(F.col(x).alias(x) for x in some.columns))  # both sides come from one table; Spark tells them apart by this
        return renamed.groupBy(*KEYS).cogroup(others.groupBy(*KEYS)).applyInArrow(task, result)

    near = compare(anchors, _find_positives(scale, n_positives), "anchor_id long, score double, id long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = near.withColumn("place", place).where(F.col("place") <= n_positives)
    positives = durable(near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", F.col("id").alias("id"))).alias("positives")), "positives")

    task = _find_negatives(scale, n_negatives, low_percent, high_percent)
    found = compare(anchors.join(positives, "id"), task, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n_negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
