"""Document fingerprints by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, weighted by how often they
occur.  Gamma and uniform draws that depend on the term alone decide which term
of each of 128 bins is kept, and at which step of its weight.  Two texts keep
the same sample in a bin with a chance equal to the generalised Jaccard
similarity of the bin's weights, so the share of common samples estimates that
of the texts.  Drawing a sample per bin costs one draw per term instead of one
per term and sample.

Everything is built from DataFrame expressions.  Texts are shuffled once, by
ranges of document ids, and counted where they are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.settings import checkpoint_root

BINS = 128
RANGE_ROWS = 256  # rows of one range of ids; a task takes about four ranges
MOST_RANGES = 1 << 16  # their bounds travel with every task, half a megabyte at most
# Scripts written without spaces (Thai to Myanmar, Khmer, kana and Han): each character is a word.
WORD_BREAK = r"\s+|(?<=[\u0E00-\u109F\u1780-\u17FF\u3040-\u9FFF])"
HEX_PART = 15  # a long holds 15 hexadecimal digits of a digest


def _sample(term: Column, count: Column) -> Column:
    """The term's standing in its bin (less is better) above 16 bits that name
    the sample: the term and the step its weight reached."""

    def uniform(seed: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(term, F.lit(seed)), 11) + 1) / F.lit(float((1 << 53) + 1))

    rate = -F.log(uniform(1) * uniform(2))  # gamma of shape 2
    scale = -F.log(uniform(3) * uniform(4))
    shift = uniform(5)
    step = F.floor(F.log(count.cast("double")) / rate + shift)
    standing = F.log(scale) - rate * (step - shift) - rate
    ranked = F.greatest((standing + 1024) * F.lit(float(1 << 34)), F.lit(0.0)).cast("long")
    return F.shiftleft(ranked, 16) + F.xxhash64(term, step).bitwiseAND(0xFFFF)


def fingerprints(texts: DataFrame, keys: Sequence[str], sides: Mapping[str, str], carried: Mapping[str, Column]) -> DataFrame:
    """``keys``, the long columns ``carried``, and for every item of ``sides``
    (new name: text column) an array of samples.

    A sample is bin * 2^16 plus the sample's name.  A null text counts as
    empty; an empty text has the one sample of the empty word.  Rows must be
    partitioned by the first of ``keys``, which together name a row.
    """
    fixed = len(carried)
    names = list(sides)
    words = F.split(F.coalesce("_text", F.lit("")), WORD_BREAK)
    listed = texts.select(
        *keys,
        F.array(*[c.cast("long") for c in carried.values()]).alias("_carried"),
        F.posexplode(F.array(*sides.values())).alias("_side", "_text"),
    ).select(*keys, "_side", "_carried", words.alias("_words"))
    pairs = F.zip_with("_words", F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: F.xxhash64(a, b))
    # Carried values travel as the first elements, so that all rows stay narrow.
    terms = listed.select(*keys, "_side", F.posexplode(F.concat("_carried", pairs)).alias("_at", "_term"))
    counted = terms.groupBy(*keys, "_side", F.least("_at", F.lit(fixed)).alias("_at"), "_term").count()
    is_term = F.col("_at") == fixed
    bins = counted.groupBy(
        *keys, "_side", F.when(is_term, F.pmod(F.col("_term"), F.lit(BINS)) + fixed).otherwise(F.col("_at")).cast("int").alias("_bin")
    ).agg(F.min(F.when(is_term, _sample(F.col("_term"), F.col("count"))).otherwise(F.col("_term"))).alias("_value"))
    sample = (F.col("_bin") - fixed) * (1 << 16) + F.col("_value").bitwiseAND(0xFFFF).cast("int")
    return bins.groupBy(*keys).agg(
        *[F.min(F.when(F.col("_bin") == i, F.col("_value"))).alias(name) for i, name in enumerate(carried)],
        *[
            F.sort_array(F.collect_list(F.when((F.col("_side") == i) & (F.col("_bin") >= fixed), sample))).alias(name)
            for i, name in enumerate(names)
        ],
    )


def likeness(one: Column, other: Column) -> Column:
    """The share of common samples among the bins that either text fills."""
    filled = lambda samples: F.transform(samples, lambda s: F.shiftright(s, 16))
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(filled(one), filled(other)))


def as_text(samples: Column) -> Column:
    """Six hexadecimal digits per sample."""
    return F.lower(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 6, "0")), ""))


def _numbers(values: list[int], kind: str = "bigint") -> Column:
    """One constant array, however long the list is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add next_id and next_text: the document with the next smaller doc_id,
    after the smallest that with the largest.

    Rows (doc_id, text) are dealt to ranges of ids.  The first document of a
    range is also sent to the range before it in that order, where it follows
    the last one.
    """
    ids = docs.select("doc_id")
    rows = ids.count()
    bits = min(int(math.log2(MOST_RANGES)), max(0, math.ceil(math.log2(max(1, rows / RANGE_ROWS)))))
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = ids.agg(F.percentile_approx("doc_id", shares or [0.5], max(100_000, 8 << bits))).first()[0] or [0]
    bounds = _numbers([*bounds[: len(shares)], (1 << 63) - 1])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))]) if bits else F.array().cast("array<int>")
    # Binary search: how many bounds are not above the id.
    place = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.element_at(bounds, at + step) <= F.col("doc_id"), at + step).otherwise(at)
    ).alias("range")
    tops = {r["range"]: r["top"] for r in ids.groupBy(place).agg(F.max("doc_id").alias("top")).collect()}
    filled = sorted(tops)
    after = dict(zip(filled, [*filled[1:], *filled[:1]], strict=True))
    # Empty ranges are never looked up.
    top = _numbers([tops.get(i, 0) for i in range(1 << bits)])
    guest_at = _numbers([after.get(i, 0) for i in range(1 << bits)], "int")
    here = F.struct(F.col("range"), F.lit(False).alias("guest"))
    there = F.struct(F.element_at(guest_at, F.col("range") + 1).alias("range"), F.lit(True).alias("guest"))
    sent = docs.select("doc_id", "text", place).select(
        "doc_id",
        "text",
        F.inline(F.when(F.col("doc_id") == F.element_at(top, F.col("range") + 1), F.array(here, there)).otherwise(F.array(here))),
    )
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"))
    parts = max(1, min(1 << bits, (4 + rows // RANGE_ROWS) // 4))
    return (
        sent.repartition(parts, "range")
        .select("*", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"))
        .where(~F.col("guest"))
        .drop("guest")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every text of ``documents`` and an edited version of it.

    The edited text has its last third replaced by the beginning of the next
    document (in descending doc_id, after the last the first).  The result
    compares each fingerprint with that of the edited text and with that of
    the next document.  Null texts count as empty.
    """
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - cut), F.substring("next_text", F.lit(1), cut))
    pairs = (
        with_next_text(docs)
        .withColumn("n_chars", F.length("text"))
        .select("range", "doc_id", "next_id", "n_chars", "text", edited.alias("edited"))
        .withColumn("sha", F.sha2("edited", 256))
    )
    parts = {f"sha_{i}": F.conv(F.substring("sha", i + 1, HEX_PART), 16, 10) for i in range(0, 64, HEX_PART)}
    digits = {name: min(HEX_PART, 64 - int(name[4:])) for name in parts}
    marks = fingerprints(
        pairs,
        ["range", "doc_id"],
        {"samples": "text", "edited_samples": "edited"},
        {"next_id": F.col("next_id"), "n_chars": F.col("n_chars")} | parts,
    ).checkpoint()
    following = marks.select(F.col("doc_id").alias("next_id"), F.col("samples").alias("next_samples"))
    sha = F.lower(F.concat(*[F.lpad(F.hex(name), size, "0") for name, size in digits.items()]))
    return marks.join(following, "next_id").select(
        "doc_id", "n_chars", sha.alias("edited_sha256"),
        as_text(F.col("samples")).alias("fingerprint"), as_text(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"),
    )
