"""Mixing sources to target weights by entropy balancing.

Every source has a number of words to reach.  A document's rate, the expected
number of its copies, is tilted exponentially from one copy until its source
reaches that number, changing the rates as little as possible in relative
entropy.  The rates are the optimum of a convex dual problem with one unknown
per source, which Newton steps over all sources at once solve.  They are then
rounded into whole copies.

Documents of one source and size have one rate, so all of this runs on the counts
of documents per source and size, and only the last step touches documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.changes import repeated
from pricetrail.operators.numbering import number_rows
from pricetrail.settings import checkpoint_root

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
CLOSE = 1e-6  # share of its target that a source may be off before rounding
SATURATED = 64.0  # tilts at which every rate is 0 or the most copies in double precision


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words each source is to give, to ``sources`` (source,
    source_size and others).

    Sources in code point order, null last, take the ``weights`` in turn and share
    all words by them.  A target stops at ``most_copies`` times the source's size;
    the rest shares what is left over, again by weight, until no target is above.
    """
    order = number_rows(sources, [F.col("source").asc_nulls_last()], "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = order.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size")).checkpoint()
    words = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    per_weight, full = 0.0, -1
    while True:  # each round fills at least one more source
        is_full = F.col("most") <= F.col("weight") * per_weight
        state = weighted.agg(
            F.count(F.when(is_full, 1)), F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)), F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0))
        ).first()
        if state[0] == full or not state[2]:
            break
        full, per_weight = state[0], (words - state[1]) / state[2]
    return weighted.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * per_weight)).drop("weight", "most")


def _rate(most_copies: int) -> Column:
    """Copies expected at a tilt: 1 without one, never below 0 or above the most.

    A change costs a document its own words and the source's mean, so the tilt
    works fully on long documents and less on short ones.
    """
    pull = F.col("tilt") * F.col("size") / (F.col("size") + F.col("mean_size"))
    return most_copies / (1 + (most_copies - 1) * F.exp(-pull))


def balanced_rates(counts: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``rate`` to ``counts`` (source_no, size, documents) such that each
    source of ``targets`` (source_no, source_size, documents, target) meets its target.

    Newton steps stay within bounds known to hold the solution and halve them
    where a step would leave them.  Sums are taken in decimals, so their order does
    not matter and reruns agree to the last bit.
    """
    mean = F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0))
    edge = SATURATED * (1 + F.col("mean_size"))
    is_full = F.col("target") >= most_copies * F.col("source_size")
    tilts = targets.withColumn("mean_size", mean).select(
        "source_no", "mean_size", "target", F.when(is_full, edge).otherwise(0.0).alias("tilt"), (-edge).alias("low"), edge.alias("high")
    )
    exact = lambda value: F.sum(value.cast("decimal(38,6)")).cast("double")
    while True:
        rate, words = _rate(most_copies), F.col("documents") * F.col("size")
        slope = words * rate * (1 - rate / most_copies) * F.col("size") / (F.col("size") + F.col("mean_size"))
        sums = counts.join(tilts, "source_no").groupBy("source_no").agg(exact(words * rate).alias("taken"), exact(slope).alias("slope"))
        at = tilts.join(sums, "source_no").withColumn("short", F.col("target") - F.col("taken"))
        at = at.withColumn("is_open", (F.abs("short") > F.greatest(CLOSE * F.col("target"), F.lit(0.01))) & (F.col("high") - F.col("low") > 1e-9))
        at = at.withColumn("low", F.when(F.col("short") > 0, F.col("tilt")).otherwise(F.col("low")))
        at = at.withColumn("high", F.when(F.col("short") < 0, F.col("tilt")).otherwise(F.col("high")))
        step = F.col("tilt") + F.try_divide("short", "slope")
        inside = F.coalesce((step > F.col("low")) & (step < F.col("high")), F.lit(False))
        tilt = F.when(~F.col("is_open"), F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        tilts = at.select("source_no", "mean_size", "target", tilt.alias("tilt"), "low", "high", "is_open").checkpoint()
        if tilts.where("is_open").isEmpty():
            return counts.join(tilts, "source_no").withColumn("rate", _rate(most_copies)).select(*counts.columns, "rate")
        tilts = tilts.drop("is_open")


def _whole_copies(rows: pd.DataFrame, most_copies: int) -> pd.DataFrame:
    """Copies of each size of one source, longest first.

    What rounding leaves over or short at one size is carried to the next
    shorter one, so a source ends within about one short document of its target.
    """
    rows = rows.sort_values("size", ascending=False)
    carried, copies = 0.0, []
    for size, documents, rate in zip(rows["size"].tolist(), rows["documents"].tolist(), rows["rate"].tolist(), strict=True):
        wanted = rate * documents + (carried / size if size else 0.0)
        given = min(max(round(wanted), 0), most_copies * documents)
        carried = (wanted - given) * size if size else carried
        copies.append(given)
    return rows.assign(copies=copies)[["source_no", "size", "copies"]]


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text):
    doc_id, size (words), source_size, target, taken (words) and copies.

    No row has more than ``most_copies``.  Which documents of one source and size
    get a copy more than others is settled by a hash of ``doc_id``.  A null text has
    no words; a null source is one of its own; repeated rows each count; an empty
    table gives no rows.  Other columns of ``docs`` are left aside.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    counts = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("documents"))
    targets = source_targets(sizes, weights, most_copies).checkpoint()
    named = targets.select("source_no", F.col("source").alias("name"), "source_size", "target")
    numbered = counts.join(named, F.col("source").eqNullSafe(F.col("name"))).select("source_no", "size", "documents").checkpoint()
    rates = balanced_rates(numbered, targets, most_copies)
    # A source with n words has at most sqrt(2 n) different sizes.
    copies = rates.groupBy("source_no").applyInPandas(lambda rows: _whole_copies(rows, most_copies), "source_no long, size long, copies long")
    order = [F.col("source_no"), F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")]
    placed = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    placed = number_rows(placed, order, "place")
    groups = placed.groupBy("source_no", "size").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("documents"))
    shares = groups.join(copies, ["source_no", "size"])
    extra = F.col("place") - F.col("first") < F.pmod("copies", "documents")
    own = F.floor(F.col("copies") / F.col("documents")) + extra.cast("long")
    return placed.join(shares, ["source_no", "size"]).select(
        "doc_id", "size", "source_size", "target", (own * F.col("size")).alias("taken"), own.alias("copies")
    )


def mixed(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``docs`` (with distinct doc_id) as the mix takes them: each row as often as
    it has copies, numbered from 0 in ``copy``."""
    copies = mix(docs, weights, most_copies).where("copies > 0").select("doc_id", F.col("copies").alias("copies_taken"))
    return repeated(docs.join(copies, "doc_id"), "copies_taken", "copy").drop("copies_taken")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
