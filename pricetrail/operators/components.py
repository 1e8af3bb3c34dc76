"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of
    ``links`` (columns a and b); nodes without a link are not in the result.

    In each round a node takes the least label among its neighbours, then the
    label of that label, so the rounds grow with the logarithm of the longest
    chain.  Labels are checkpointed every round: lineage stays short, and joins
    on a hub or on a large component's label stay open to being split.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = both.union(both.select("other", "node")).where(F.col("node") != F.col("other")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        offers = (
            both.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("offer"))
        )
        nearer = labels.join(offers, "node").select("node", "label", F.least("label", "offer").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        found = F.least("near", "far")
        after = nearer.join(further, "near").select("node", found.alias("label"), (found < F.col("label")).alias("moved")).checkpoint()
        if after.where("moved").isEmpty():
            return after.select("node", F.col("label").alias("component"))
        labels = after.drop("moved")
