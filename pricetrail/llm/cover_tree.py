"""Near-duplicate embeddings: all pairs above a cosine threshold by cover trees.

On unit vectors the cosine orders pairs as the distance does, so the triangle
inequality applies.  Vectors are dealt to balls around pivots; two balls further
apart than their radii and the threshold allow are never compared.  For the
others one task builds a cover tree of each, whose levels halve the radius, and
walks both at once: node pairs are dropped when too far apart and taken as a
whole when certainly near enough.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.operators.components import connected_components
from pricetrail.settings import checkpoint_root

THRESHOLD = 0.93
BLOCK_ROWS = 2048  # vectors of one ball that a task takes from either side
MOST_PIVOTS = 64  # per label
SLACK = 1e-9  # distances are rounded; cosines decide in doubt


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


@dataclass
class Node:
    """A centre, the rows it covers, and how far they lie from it at most."""

    centre: int
    rows: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(units: np.ndarray) -> Node:
    """The tree of all rows of ``units`` (unit vectors).

    The children of a node cover its rows with balls of half its radius;
    their centres are further apart than that half.  Rows are compared with the
    centres chosen above them only.
    """
    everything = np.arange(len(units))
    root = Node(0, everything, float(_distance(units @ units[0]).max()))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        if node.radius == 0:
            continue
        left, half = node.rows, node.radius / 2
        while len(left):
            # The node's centre comes first, so that every child is smaller.
            centre = node.centre if not node.children else int(left[0])
            away = _distance(units[left] @ units[centre])
            near = away <= half
            near |= left == centre
            child = Node(centre, left[near], float(away[near].max()) if near.sum() > 1 else 0.0)
            node.children.append(child)
            left = left[~near]
        open_nodes += [child for child in node.children if len(child.rows) > 1]
    return root


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` (unit vectors) have a cosine of at
    least ``threshold``, as a matrix."""
    found = np.zeros((len(left), len(right)), dtype=bool)
    reach = float(_distance(np.array(threshold)))
    tree = cover_tree(left)
    pairs = [(tree, tree if right is left else cover_tree(right))]
    while pairs:
        one, other = pairs.pop()
        ones, others = one.children or [one], other.children or [other]
        cosines = left[[n.centre for n in ones]] @ right[[n.centre for n in others]].T
        apart = _distance(cosines)
        widths = np.add.outer([n.radius for n in ones], [n.radius for n in others])
        single = np.logical_and.outer([len(n.rows) == 1 for n in ones], [len(n.rows) == 1 for n in others])
        inside = np.where(single, cosines >= threshold, apart + widths <= reach - SLACK)
        for i, j in zip(*np.nonzero(inside), strict=True):
            found[np.ix_(ones[i].rows, others[j].rows)] = True
        for i, j in zip(*np.nonzero(~single & ~inside & (apart - widths <= reach + SLACK)), strict=True):
            if ones[i].children or others[j].children:
                pairs.append((ones[i], others[j]))
            else:  # copies up to rounding
                rows = np.ix_(ones[i].rows, others[j].rows)
                found[rows] = left[ones[i].rows] @ right[others[j].rows].T >= threshold
    return found


def _least_linked(found: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides the least id that links within the matrix reach."""
    far = np.iinfo(np.int64).max
    while True:
        new_others = np.minimum(others, np.where(found, ids[:, None], far).min(axis=0, initial=far))
        new_ids = np.minimum(ids, np.where(found, new_others[None, :], far).min(axis=1, initial=far))
        if (new_ids == ids).all() and (new_others == others).all():
            return ids, others
        ids, others = new_ids, new_others


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two sides of a pair of blocks, or within one block."""
    rows = rows.sort_values("vec_id")
    one = rows[rows["side"] == 0]
    within = not (rows["side"] == 1).any()
    other = one if within else rows[rows["side"] == 1]
    result = []
    if len(one) and len(other):
        units = np.stack(one["unit"])
        found = linked(units, units if within else np.stack(other["unit"]), threshold)
        if within:
            np.fill_diagonal(found, False)
        ids, others = one["vec_id"].to_numpy(), other["vec_id"].to_numpy()
        least, least_others = _least_linked(found, ids, others)
        result.append(pd.DataFrame({"vec_id": ids, "links": found @ other["copies"].to_numpy(), "near": least}))
        if not within:
            result.append(pd.DataFrame({"vec_id": others, "links": one["copies"].to_numpy() @ found, "near": least_others}))
    found_links = pd.concat(result) if result else pd.DataFrame({"vec_id": [], "links": [], "near": []})
    return found_links[found_links["links"] > 0].astype("int64")


def _nearest_pivot(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Add ``ball`` (the nearest pivot of the label), ``away`` (the distance to
    it) and ``pivot``.  Labels of at most ``block_rows`` vectors have one pivot.

    A label's vectors are dealt to chunks, each of which meets all its pivots.
    """
    rows = F.count(F.lit(1))
    sizes = vectors.groupBy("label").agg(
        F.least(F.ceil(rows / block_rows), F.lit(MOST_PIVOTS)).alias("wanted"), F.ceil(rows / (4 * block_rows)).alias("chunks")
    ).checkpoint()
    order = F.struct(F.xxhash64("vec_id"), "vec_id", "unit")
    drawn = vectors.groupBy("label", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(MOST_PIVOTS)).alias("draw")).agg(
        F.min(order)["unit"].alias("pivot")
    )
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw")) - 1  # of at most 64 draws
    pivots = drawn.withColumn("ball", place).join(sizes, "label").where(F.col("ball") < F.col("wanted"))
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    pivots = pivots.select(F.col("label").alias("pivot_label"), every_chunk.alias("pivot_chunk"), "ball", "pivot")
    dealt = vectors.join(sizes.select("label", "chunks"), "label").select(
        *vectors.columns, F.pmod(F.xxhash64("vec_id", F.lit(3)), "chunks").alias("chunk")
    )

    def nearest(rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        pivots = pivots.sort_values("ball", ignore_index=True)
        if rows.empty:
            return rows.assign(ball=[], away=[], pivot=[]).drop(columns="chunk")
        cosines = np.stack(rows["unit"]) @ np.stack(pivots["pivot"]).T
        balls = cosines.argmax(axis=1)
        found = rows.assign(ball=balls, away=_distance(cosines.max(axis=1)), pivot=pivots["pivot"].to_numpy()[balls])
        return found.drop(columns="chunk")

    schema = "vec_id long, label string, unit array<double>, copies long, ball int, away double, pivot array<double>"
    return dealt.groupBy("label", "chunk").cogroup(pivots.groupBy("pivot_label", "pivot_chunk")).applyInPandas(nearest, schema)


def near_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``
    (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at
    least ``threshold``.  Null, zero and partly null or non-finite vectors and
    rows without label are linked with nothing.  Equal vectors of a label are
    compared once and counted as often as they occur.  Vectors of different
    lengths are never linked.
    """
    checkpoint_root(vectors.sparkSession)
    wide = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("wide", F.lit(0.0), lambda total, x: total + x * x))
    finite = (norm > 0) & (norm < float("inf"))  # null when an element is null
    usable = vectors.where(F.col("label").isNotNull()).select("vec_id", "label", wide.alias("wide")).where(finite)
    label = F.concat_ws(":", F.size("wide").cast("string"), F.col("label").cast("string")).alias("label")
    keyed = usable.select(
        "vec_id", label, F.transform("wide", lambda x: x / norm).alias("unit"),
        F.xxhash64("wide").alias("key"), F.xxhash64(F.lit(1), "wide").alias("key2"),
    )
    key = ["label", "key", "key2"]
    copies = keyed.groupBy(*key).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    firsts = keyed.join(copies.select(F.col("first").alias("vec_id"), "copies"), "vec_id").select("vec_id", "label", "unit", "copies")
    balls = _nearest_pivot(firsts.checkpoint(), block_rows).checkpoint()

    sizes = balls.groupBy("label", "ball").agg(
        F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"), F.max("away").alias("radius"), F.any_value("pivot").alias("pivot")
    )
    blocks = sizes.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).checkpoint()
    dealt = balls.join(sizes.select("label", "ball", "blocks"), ["label", "ball"]).withColumn(
        "block", F.pmod(F.xxhash64("vec_id", F.lit(2)), "blocks")
    )
    place = F.struct("ball", "block")
    ones = blocks.select("label", place.alias("one"), F.col("pivot").alias("p"), F.col("radius").alias("r"))
    others = blocks.select("label", place.alias("other"), F.col("pivot").alias("q"), F.col("radius").alias("s"))
    between = F.aggregate(F.zip_with("p", "q", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    reach = float(_distance(np.array(threshold))) + SLACK
    near = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * between)) <= F.col("r") + F.col("s") + reach
    pairs = ones.join(others, "label").where((F.col("one") <= F.col("other")) & near)
    pairs = pairs.select("label", "one", "other", F.xxhash64("label", "one", "other").alias("pair"))
    sides = pairs.select("label", F.col("one.*"), "pair", F.lit(0).alias("side")).union(
        pairs.where(F.col("one") != F.col("other")).select("label", F.col("other.*"), "pair", F.lit(1))
    )
    compared = (
        dealt.join(sides, ["label", "ball", "block"])
        .select("pair", "side", "vec_id", "unit", "copies")
        .groupBy("pair")
        .applyInPandas(lambda rows: _compare(rows, threshold), "vec_id long, links long, near long")
        .checkpoint()
    )
    links = compared.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    known = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    found = (
        copies.join(links, "first", "left")
        .join(known.withColumnRenamed("node", "first"), "first", "left")
        .select(
            *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
        .checkpoint()
    )
    members = keyed.select("vec_id", *key).join(found, key).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all vectors of ``embeddings``, label by label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
