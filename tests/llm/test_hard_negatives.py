"""Hard negatives against a plain search over all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from pricetrail.llm.hard_negatives import hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


def plain(rows, every=5):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v, strict=True)) for i, (_, v) in usable.items() if len(v) == len(vector)}
        ranked = sorted((i for i in scores if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if usable[i][0] == label][:5]:
            top = scores[positive]
            hard = [i for i in ranked if usable[i][0] != label and 50 * top <= 100 * scores[i] <= 95 * top][:3]
            found += [(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(hard, 1)]
    return sorted(found)


def test_equals_a_search_over_all_pairs(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 8))
    rows = []
    for i in range(400):
        vector = centres[i % 6] + random.normal(size=8) * (0.2 if i % 2 else 1.0)
        rows.append((i, (vector / np.linalg.norm(vector)).tolist(), (i // 2) % 4, "aside"))
    rows += [(400 + i, rows[5][1], i % 3, "equal vectors") for i in range(30)]
    rows += [
        (1000, None, 1, ""), (1005, [1.0] * 8, None, ""), (1010, [float("nan")] * 8, 1, ""), (1015, [None] * 8, 1, ""),
        (1020, [float("inf")] * 8, 1, ""), (1025, [0.0] * 8, 9, "zero"), (1030, [1.0, 0.5], 1, "short"), (1031, [1.0, 0.4], 1, "short"),
        (1032, [0.7, 0.4], 2, "short"), (1035, [], 2, "no component"), (1040, [-0.5] * 8, 77, "alone in its label"),
    ]
    result = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, anchors_at_once=16, candidates_at_once=50)
    assert sorted(map(tuple, result.collect())) == plain(rows)


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_spanning_tree_is_least():
    points = np.array([[0.0, 0.0], [10.0, 0.0], [1.0, 0.0], [9.0, 0.0], [5.0, 0.0]])
    order, parent, edge = spanning_tree(points)
    assert edge.sum() == 10 and sorted(order.tolist()) == [0, 1, 2, 3, 4] and parent[0] == -1
    assert all(order.tolist().index(parent[i]) < order.tolist().index(i) for i in range(1, 5))
