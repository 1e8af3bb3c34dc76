"""Shards of near equal bytes by k-d tree partitioning.

The tree is split level by level.  Every node of a level is cut at the
weighted median of the dimension that is widest within it; the medians of all
nodes are found together by a few histogram passes over a narrow table.  Nodes
and their sums stay in tables, so the driver sees totals only and no task sees a
whole node.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.settings import checkpoint_root

STEP = 10  # bits settled by one histogram pass
GROUP_PASSES = 4  # passes over the dimension (20 bits) and the text's hash (20 bits)
ALL_PASSES = 6  # then over the row's own hash, for groups too heavy to stay whole
SHARDS = 8
FEW_NODES = 1024  # tables of more tree nodes are joined without a broadcast


def _medians(rows: DataFrame, tolerance: float, nodes: int) -> DataFrame:
    """Per ``node`` the ``cut`` of ``cut_key`` that halves its bytes.

    A pass narrows each median to one of 1,024 bins.  Rows with one text share
    all but the last 20 bits, so a cut between texts is taken as soon as the
    text it would divide weighs no more than ``tolerance``.
    """
    by_node = Window.partitionBy("node")  # at most 1,024 bins
    part = rows.select("node", "cut_key", "size", F.lit(0).cast("long").alias("before"), F.lit(None).cast("double").alias("half"))
    settled = []
    for step in range(1, ALL_PASSES + 1):
        shift = STEP * (ALL_PASSES - step)
        bins = part.groupBy("node", "before", "half", F.shiftright("cut_key", shift).alias("bin")).agg(F.sum("size").alias("size"))
        upto = F.col("before") + F.sum("size").over(by_node.orderBy("bin"))
        sums = bins.select(
            "node", "bin", "size", upto.alias("upto"), F.coalesce("half", F.sum("size").over(by_node) / 2).alias("half")
        )
        # The first bin that reaches half of the node's bytes holds the median.
        found = sums.where(F.col("upto") >= F.col("half")).groupBy("node").agg(F.min(F.struct("bin", "size", "upto", "half")).alias("at"))
        found = found.select("node", "at.*").withColumn("before", F.col("upto") - F.col("size"))
        if step >= GROUP_PASSES:
            found = found.checkpoint()
            done = F.lit(step == ALL_PASSES) | (F.col("size") <= tolerance)
            past = F.col("upto") - F.col("half") < F.col("half") - F.col("before")
            settled.append(found.where(done).select("node", F.shiftleft(F.col("bin") + past.cast("long"), shift).alias("cut")))
            found = found.where(~done)
            if found.isEmpty():
                break
        leads = found.select("node", "before", "half", F.col("bin").alias("lead"))
        part = rows.join(_if_few(leads, nodes), "node").where(F.shiftright("cut_key", shift) == F.col("lead"))
    return reduce(DataFrame.union, settled)


def _if_few(table: DataFrame, nodes: int) -> DataFrame:
    """``table``, with a row per tree node, sent to every task only if it is small."""
    return F.broadcast(table) if nodes <= FEW_NODES else table


def kd_shards(
    docs: DataFrame,
    row_key: str,
    group_key: Column,
    size: Column,
    dimensions: Mapping[str, Column],
    target_bytes: int | None = None,
    shards: int = SHARDS,
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``row_key``, ``size``, ``shard``, ``slot`` and the ``carried`` columns
    of every row.

    Nodes are halved until a leaf holds at most ``target_bytes`` on average
    (by default the total over ``shards``), so the number of shards is a power
    of two.  Rows of one ``group_key`` share a shard when the ``dimensions``
    are equal for them too; a group is divided only where keeping it whole
    would move more than a 16th of a shard's bytes.  Null dimensions count as
    the least value, null sizes as 0.  An empty table gives an empty result.
    ``slot`` numbers a shard's rows from 0 by blocks of keys.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    names = [f"dim_{i}" for i in range(len(dimensions))]
    table = docs.select(
        F.col(row_key).alias("row_key"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(group_key).alias("group_hash"),
        F.lit(0).alias("node"),
        *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values(), strict=True)],
        F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in (carried or {}).items()]).alias("carried"),
    ).checkpoint()
    ends = table.agg(
        F.sum("size").alias("total"), *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]
    ).first()
    total = ends["total"] or 0
    target = target_bytes or max(1, math.ceil(total / shards))
    levels = math.ceil(math.log2(max(1.0, total / target)))

    def scaled(name: str) -> Column:
        low, high = ends[f"min_{name}"] or 0.0, ends[f"max_{name}"] or 0.0
        share = (F.coalesce(F.col(name), F.lit(low)) - low) / ((high - low) or 1.0)
        return F.floor(share * ((1 << 20) - 1)).cast("long").alias(name)

    low20 = (1 << 20) - 1
    placed = table.select(
        "row_key", "size", "carried", F.col("group_hash").bitwiseAND(low20).alias("group_bits"),
        F.xxhash64("row_key").bitwiseAND(low20).alias("row_bits"), *[scaled(n) for n in names], "node",
    )
    for level in range(levels):
        nodes = 1 << level
        spans = placed.groupBy("node").agg(F.array(*[F.max(n) - F.min(n) for n in names]).alias("spans"))
        widest = spans.select("node", F.array_position("spans", F.array_max("spans")).cast("int").alias("dim")).checkpoint()
        along = F.element_at(F.array(*names), F.col("dim"))
        keyed = placed.join(_if_few(widest, nodes), "node").withColumn(
            "cut_key", F.shiftleft(along, 40) + F.shiftleft("group_bits", 20) + F.col("row_bits")
        )
        cuts = _medians(keyed, target / 16, nodes)
        placed = (
            keyed.join(_if_few(cuts, nodes), "node")
            .withColumn("node", F.col("node") * 2 + (F.col("cut_key") >= F.col("cut")).cast("int"))
            .drop("dim", "cut", "cut_key")
        )
        if nodes > FEW_NODES:
            placed = placed.checkpoint()
    numbered = _numbered(placed.select("row_key", "size", "carried", F.col("node").alias("shard")))
    return numbered.select("row_key", "size", "shard", "slot", *[F.col(f"carried.{n}") for n in carried or {}])


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``: rows are numbered within hashed blocks of a shard, and a
    block starts where the shard's earlier blocks end."""
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row_key"), F.lit(blocks)).cast("int")).checkpoint()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    index = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row_key")) - 1
    # The rows already lie by shard and block, so this join moves none of them again.
    return (
        rows.withColumn("index", index)
        .join(starts, ["shard", "block"])
        .select("row_key", "size", "carried", "shard", (F.col("start") + F.col("index")).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """All of ``documents`` in ``shards`` shards of near equal bytes.

    A document's size is its text's UTF-8 bytes plus one; a null text has
    none.  The tree's dimensions follow from the text alone (its length, its
    bytes per character and its bytes per line), so equal texts meet in one
    shard.  ``law`` names what is kept equal; ``grown_shard`` is null, as more
    shards move any row.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text") + 1
    lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    placed = kd_shards(
        docs,
        "doc_id",
        F.col("text"),
        size,
        {"length": F.log2(size), "width": size / (F.length("text") + 1), "line": F.log2(size / lines)},
        shards=shards,
        carried={"text_crc32": F.crc32("text")},
    )
    return placed.select(
        F.col("row_key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
