"""Hard negatives: vectors of other labels that score nearly as high as an
anchor's best matches.

Anchors and candidates meet block by block.  The anchors of a block form a
spanning tree of short edges.  A candidate's score with an anchor differs from
its score with the anchor above by at most the length of the edge times the
candidate's norm, so going down the tree gives bounds for every score, and only
candidates whose bounds reach into the wanted range are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.operators.numbering import number_rows
from pricetrail.settings import checkpoint_root

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # range of a hard negative's score, in percent of the positive's
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 512, 8192
SLACK = 1e-9  # share added to bounds for rounding; scores are whole numbers


def _vectors(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["vector"]), dtype="<f8").reshape(len(rows), -1)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parent and edge length of a least spanning tree grown from the
    first vector; each vector comes after its parent (-1 for the first)."""
    count = len(vectors)
    parent, edge = np.full(count, -1), np.full(count, np.inf)
    order, outside = np.zeros(count, dtype=int), np.ones(count, dtype=bool)
    squares = (vectors**2).sum(axis=1)
    edge[0] = 0.0
    for place in range(count):
        nearest = int(np.where(outside, edge, np.inf).argmin()) if place else 0
        order[place], outside[nearest] = nearest, False
        away = np.sqrt(np.maximum(squares + squares[nearest] - 2 * vectors @ vectors[nearest], 0))
        nearer = outside & (away < edge)
        parent[nearer], edge[nearer] = nearest, away[nearer]
    return order, parent, edge


def scores_in_range(
    anchors: np.ndarray, candidates: np.ndarray, least: np.ndarray, most: np.ndarray, allowed
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places of the ``allowed(anchor)`` candidates whose
    score lies between ``least`` and ``most`` of that anchor, and their scores."""
    order, parent, edge = spanning_tree(anchors)
    norms = np.sqrt((candidates**2).sum(axis=1))
    waiting = np.bincount(parent[parent >= 0], minlength=len(anchors))  # children that still need a node's bounds
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i in order.tolist():
        above = int(parent[i])
        if above < 0:
            low = high = candidates @ anchors[i]
        else:
            reach = edge[i] * norms * (1 + SLACK) + SLACK * SCALE
            low, high = bounds[above][0] - reach, bounds[above][1] + reach
            waiting[above] -= 1
            if not waiting[above]:
                del bounds[above]
        near = np.flatnonzero((low <= most[i]) & (high >= least[i]))
        scores = low[near] if above < 0 else candidates[near] @ anchors[i]
        if waiting[i]:
            if above >= 0:
                low[near] = high[near] = scores
            bounds[i] = (low, high)
        found = (scores >= least[i]) & (scores <= most[i]) & allowed(i)[near]
        yield i, near[found], scores[found]


def _best_positives(anchors: pd.DataFrame, candidates: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best candidates of each anchor's own label in two blocks."""
    names = ["anchor_id", "positive_id", "positive_score"]
    if anchors.empty or candidates.empty:
        return pd.DataFrame([], columns=names).astype("int64")
    candidates = candidates.sort_values("vec_id", ignore_index=True)
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label_no"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label_no"].to_numpy()
    every = np.full(len(anchors), np.inf)
    allowed = lambda i: (labels == own_labels[i]) & (ids != own_ids[i])
    found = []
    for i, places, scores in scores_in_range(_vectors(anchors), _vectors(candidates), -every, every, allowed):
        best = np.argsort(-scores, kind="stable")[:count]
        found.append(np.stack([np.full(len(best), own_ids[i]), ids[places[best]], scores[best].astype("int64")], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=names)


def _best_negatives(anchors: pd.DataFrame, candidates: pd.DataFrame, count: int, percents: tuple[int, int]) -> pd.DataFrame:
    """The ``count`` best negatives in two blocks for each anchor and positive."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if anchors.empty or candidates.empty:
        return pd.DataFrame([], columns=names).astype("int64")
    candidates = candidates.sort_values("vec_id", ignore_index=True)
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label_no"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label_no"].to_numpy()
    # Whole numbers, so that borders are exact: the least is rounded up, the most down.
    ranges = [
        [(-(-percents[0] * p["positive_score"] // 100), percents[1] * p["positive_score"] // 100, p) for p in positives]
        for positives in anchors["positives"]
    ]
    least = np.array([min((low for low, high, _ in rows if low <= high), default=np.inf) for rows in ranges])
    most = np.array([max((high for low, high, _ in rows if low <= high), default=-np.inf) for rows in ranges])
    found = []
    for i, places, scores in scores_in_range(
        _vectors(anchors), _vectors(candidates), least, most, lambda i: labels != own_labels[i]
    ):
        best_first = np.argsort(-scores, kind="stable")
        falling = -scores[best_first]
        for low, high, positive in ranges[i]:
            start = int(np.searchsorted(falling, -high))
            for place in best_first[start : start + count]:
                if scores[place] >= low:
                    found.append((own_ids[i], positive["positive_id"], positive["positive_score"], ids[places[place]], int(scores[place])))
    return pd.DataFrame(found, columns=names).astype("int64")


def _in_cells(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """``rows`` once for each block of the other side from ``first`` to ``last``."""
    return rows.where(first <= last).withColumn(name, F.explode(F.sequence(first, last)))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percents: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
    anchors_at_once: int = ANCHORS_AT_ONCE,
    candidates_at_once: int = CANDIDATES_AT_ONCE,
) -> DataFrame:
    """The hardest negatives of each anchor and positive: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id (distinct), embedding and label.  Components are cut to
    whole multiples of 1/256; a score is the inner product of these multiples, exact
    below 2^53.  An anchor's positives are the ``positives`` best other rows of its
    label; a positive's negatives are the ``negatives`` best rows of other labels
    that score within ``percents`` of it.  Ties go to the smaller vec_id.

    Rows with a null id, label, vector or component, or one that is not finite, take
    no part.  Vectors are compared only with those of equal length.  Anchors without
    positives or negatives give no rows.  Other columns are left aside.
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = valid.select("vec_id", "label", F.size("embedding").alias("length"), is_anchor.alias("is_anchor"), _packed(whole).alias("vector"))
    order = [F.col("length"), F.col("label"), F.col("vec_id")]
    placed = number_rows(rows, order, "place").withColumn("block", F.floor((F.col("place") - 1) / candidates_at_once)).checkpoint()
    anchors = number_rows(placed.where("is_anchor").drop("place"), order, "place")
    anchors = anchors.withColumn("anchor_block", F.floor((F.col("place") - 1) / anchors_at_once)).checkpoint()
    # Rows of one label and length are neighbours, so they fill a span of blocks.
    label = ["length", "label"]
    spans = placed.groupBy(*label).agg(F.min("place").alias("label_no"), F.min("block").alias("first"), F.max("block").alias("last"))
    own = anchors.groupBy(*label).agg(F.min("anchor_block").alias("first_anchors"), F.max("anchor_block").alias("last_anchors"))
    lengths = placed.groupBy("length").agg(F.min("block").alias("length_first"), F.max("block").alias("length_last"))
    of_length = anchors.groupBy("length").agg(F.min("anchor_block").alias("length_first_anchors"), F.max("anchor_block").alias("length_last_anchors"))
    blocks = spans.join(own, label, "left").join(lengths, "length").join(of_length, "length").checkpoint()
    candidates = placed.select("vec_id", *label, "block", "vector").join(blocks, label)
    anchors = anchors.select("vec_id", *label, "anchor_block", "vector").join(blocks, label)
    cell, columns = ["length", "anchor_block", "block"], ["vec_id", "label_no", "vector"]
    none = F.lit(None).cast("array<struct<positive_id: long, positive_score: long>>").alias("positives")

    near = _in_cells(anchors, F.col("first"), F.col("last"), "block").select(*cell, *columns, F.lit(True).alias("asks"))
    same = _in_cells(candidates, F.col("first_anchors"), F.col("last_anchors"), "anchor_block").select(*cell, *columns, F.lit(False).alias("asks"))
    matches = near.union(same).groupBy(*cell).applyInPandas(
        lambda rows: _best_positives(rows[rows["asks"]], rows[~rows["asks"]], positives), "anchor_id long, positive_id long, positive_score long"
    )
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = (
        matches.withColumn("rank", best)
        .where(F.col("rank") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
        .checkpoint()
    )

    wanting = _in_cells(anchors.join(chosen, "vec_id"), F.col("length_first"), F.col("length_last"), "block")
    every = _in_cells(candidates, F.col("length_first_anchors"), F.col("length_last_anchors"), "anchor_block")
    meeting = wanting.select(*cell, *columns, "positives").union(every.select(*cell, *columns, none))
    found = meeting.groupBy(*cell).applyInPandas(
        lambda rows: _best_negatives(rows[rows["positives"].notna()], rows[rows["positives"].isna()], negatives, percents),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    hardest = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        found.withColumn("rank", hardest)
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _packed(values: Column) -> Column:
    """An array of doubles as little-endian bytes."""

    def pack(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda values: np.asarray(values, dtype="<f8").tobytes())

    return F.pandas_udf(pack, "binary")(values)
