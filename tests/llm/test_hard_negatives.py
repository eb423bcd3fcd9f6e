"""Hard negatives against scoring all pairs, with ties, repeated rows, odd vectors and clashing column names."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from meterbill.llm import hard_negatives
from meterbill.llm.hard_negatives import mine_hard_negatives, scores_in_window, spanning_tree


def expected(rows, is_anchor):
    """Positives and negatives of each anchor from the scores of all rows."""
    points = {}
    for i, label, vector in sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])), reverse=True):
        points[i] = (label, [math.floor(256 * x) for x in vector])
    result = []
    for a, (label, vector) in points.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, (other, v) in points.items() if i != a)
        for p_score, p, _ in [x for x in scored if x[2] == label][:5]:
            inside = [x for x in scored if x[2] != label and 30 * -p_score <= 100 * -x[0] <= 90 * -p_score][:10]
            result += [(a, p, rank, n, -p_score, -n_score) for rank, (n_score, n, _) in enumerate(inside, 1)]
    return sorted(result)


def rows_of(seed, n, near):
    """Made-up vectors, in groups of close ones if ``near``, with many exact ties and some unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, 0.05 if near else 1) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, i % 3, rows[0][2]) for i in range(40)]
    rows += [(None, 1, rows[0][2]), (5000, None, rows[0][2]), (5010, 1, None), (5020, 1, [1.0, None]), (5030, 1, [float("nan")]), (5040, 1, [float("inf")]), (5050, 1, []), (5060, 1, [0.5])]
    return rows + [rows[3], (20, 2, rows[4][2])]


def test_made_up_vectors_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    for near in (True, False):
        rows = rows_of(1, 400, near)
        table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumns({"id": F.lit(1), "score": F.lit(2), "anchor_block": F.lit(3)})
        found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_close_anchors_spare_most_rows():
    rng = np.random.default_rng(2)
    anchors = np.floor(256 * (np.ones(8) + rng.normal(0, 0.01, (30, 8))))
    rows = np.floor(256 * rng.normal(0, 1, (1000, 8)))
    picked = 0
    for at, near, score in scores_in_window(anchors, rows, lambda at, low, high: (high >= 200_000) & (low <= 250_000)):
        exact = rows @ anchors[at]
        assert set(np.flatnonzero((exact >= 200_000) & (exact <= 250_000))) <= set(near)
        assert (score == exact[near]).all()
        picked += len(near)
    assert picked < 0.5 * 30 * 1000


def test_tree_links_nearest_points():
    tree = spanning_tree(np.array([[0.0], [10.0], [1.0], [12.0]]))
    assert [(a, p) for a, p, _ in tree] == [(0, -1), (2, 0), (1, 2), (3, 1)]
    assert [round(d, 9) for _, _, d in tree] == [0, 1, 9, 2]


def test_empty_table_gives_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.col("vec_id") % 10 == 0).isEmpty()
