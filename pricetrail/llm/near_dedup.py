"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is its set of word shingles.  Equal sets are one entry from the
start.  Entries that share a band of their MinHash signatures are candidates,
and what shared bands connect forms a cluster.  Each entry is first compared with
one hub of its cluster, which settles most copies of one text.  Where parts of a
cluster are left apart, the smaller ones are compared with everything, block by
block: a pair's signatures are read batch by batch, and it is dropped as soon as
its similarity is hardly likely to reach the threshold.  What is left is compared
shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.components import connected_components
from pricetrail.settings import checkpoint_root

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 40, 5  # misses a pair of similarity 0.8 once in ten million
HASHES = BANDS * BAND_ROWS
BATCH = 25  # signature positions compared at a time
MISS = 1e-6  # chance of dropping a similar pair in a batch
BLOCK_ROWS = 512  # entries of a cluster that a task compares with as many others

_random = np.random.default_rng(20200203)
FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)
PLACES = _random.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    Words are what ASCII white space separates, with A-Z in lower case.  Fewer
    words than that are one shingle; without a word there is none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    size = min(words, len(found))
    sums = sum(hashes[i : len(hashes) - size + i + 1] * PLACES[i] for i in range(size)) + np.uint64(size)
    return np.unique((sums ^ (sums >> np.uint64(31))) * PLACES[-1])


def signature(entry: np.ndarray, block: int = 4096) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for begin in range(0, len(entry), block):
        part = entry[None, begin : begin + block] * FACTORS[:, None] + OFFSETS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least >> np.uint64(24)


def bands(least: np.ndarray) -> np.ndarray:
    """One number per band; equal numbers stand for equal rows of that band."""
    rows = least.reshape(BANDS, BAND_ROWS) * PLACES[:BAND_ROWS]
    return ((rows.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)) * PLACES[-2]).view(np.int64)


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.iloc[begin : begin + 1000]
                sets = [shingles(text, words) for text in part["text"]]
                least = [signature(entry) for entry in sets]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(entry) for entry in sets],
                        "set_key": [xxhash.xxh3_128_digest(entry.tobytes()) for entry in sets],
                        "bands": [bands(x) for x in least],
                        "signature": [x.astype(np.uint16).tobytes() for x in least],
                    }
                )

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"
    return docs.select("doc_id", "text").mapInPandas(rows, schema)


def least_matches(percent: int = PERCENT, miss: float = MISS) -> dict[int, int]:
    """After each number of compared positions, the matches a pair needs.

    With a uniform prior, the chance that the similarity reaches t after m
    matches in n is that of at most m hits in n + 1 draws of chance t.
    """
    t, needed = percent / 100, {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed[n] = m
    return needed


def _likely_pairs(one: pd.DataFrame, other: pd.DataFrame, needed: dict[int, int], step: int = 32) -> np.ndarray:
    """Places (i, j) of the candidates that stay likely, best matches first."""
    sides = [(np.stack(x["bands"]), np.frombuffer(b"".join(x["signature"]), dtype=np.uint16).reshape(-1, HASHES)) for x in (one, other)]
    (bands_i, left), (bands_j, right) = sides
    found = []
    for begin in range(0, len(one), step):
        i, j = np.nonzero((bands_i[begin : begin + step, None] == bands_j[None]).any(axis=2))
        i += begin
        if one is other:  # each pair once
            i, j = i[i < j], j[i < j]
        matches = np.zeros(len(i), dtype=int)
        for n, least in needed.items():
            matches += (left[i, n - BATCH : n] == right[j, n - BATCH : n]).sum(axis=1)
            on = matches >= least
            i, j, matches = i[on], j[on], matches[on]
        found.append(np.stack([-matches, i, j], axis=1))
    pairs = np.concatenate(found)
    return pairs[np.lexsort(pairs.T[::-1])][:, 1:]


def _links(rows: pd.DataFrame, percent: int, needed: dict[int, int]) -> pd.DataFrame:
    """Confirmed links (a, b) between two blocks of a cluster, or within one.

    Pairs of one ``part``, or that earlier links connect already, are passed over,
    so the links found are no more than the entries.
    """
    rows = rows.sort_values("doc_id")
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    one = rows[rows["block"] == low]
    other = one if low == high else rows[rows["block"] == high]
    if one.empty or other.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    ids, others = one["doc_id"].tolist(), other["doc_id"].tolist()
    packed = dict(zip(ids + others, [*one["shingles"], *other["shingles"]], strict=True))
    sets: dict[int, set[int]] = {}
    first = rows.groupby("part")["doc_id"].transform("first")
    above = dict(zip(rows["doc_id"].tolist(), first.tolist(), strict=True))

    def top(doc: int) -> int:
        while above[doc] != doc:
            above[doc] = doc = above[above[doc]]
        return doc

    def entry(doc: int) -> set[int]:
        if doc not in sets:
            sets[doc] = set(np.frombuffer(packed[doc], dtype=np.uint64).tolist())
        return sets[doc]

    links = []
    for i, j in _likely_pairs(one, other, needed).tolist():
        a, b = ids[i], others[j]
        if top(a) != top(b):
            common = len(entry(a) & entry(b))
            if 100 * common >= percent * (len(entry(a)) + len(entry(b)) - common):
                above[top(a)] = top(b)
                links.append((a, b))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _candidates(slots: DataFrame) -> DataFrame:
    """Links (a, b) that connect what shared bands connect (doc_id, band).

    Each entry is linked with the least of its bands' first entries, its hub, and the
    other first entries with that one: about a link per entry, however many share a band.
    """
    shared = slots.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = slots.join(shared.select("band", "first").checkpoint(), "band").groupBy("doc_id").agg(F.collect_set("first").alias("firsts"))
    ends = F.explode(F.array_union("firsts", F.array("doc_id")))
    return firsts.select(ends.alias("a"), F.array_min("firsts").alias("b")).where("a <> b").distinct()


def _is_near(one: bytes, other: bytes, percent: int) -> bool:
    a, b = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _with_hubs(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) of each member with its cluster's least one."""

    def near(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([_is_near(one, other, percent) for one, other in zip(ones, others, strict=True)], dtype=bool)

    hubs = members.where("doc_id = cluster").select("cluster", F.col("shingles").alias("hub"))
    pairs = members.where("doc_id <> cluster").join(hubs, "cluster")
    return pairs.where(F.pandas_udf(near, "boolean")("shingles", "hub")).select(F.col("doc_id").alias("a"), F.col("cluster").alias("b"))


def _between_parts(members: DataFrame, links: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Confirmed links (a, b) between parts of a cluster that ``links``, each
    with the cluster's hub, leave apart.

    The largest part of a cluster is settled in itself.  Its entries meet only the
    rest, which is cut into blocks of its own, so a cluster that is nearly one part
    takes work in proportion to its size.
    """
    settled = members.join(links.select(F.col("a").alias("doc_id"), F.col("b").alias("hub")), "doc_id", "left")
    parts = settled.withColumn("part", F.coalesce("hub", "doc_id")).drop("hub")
    in_hub = F.count(F.when(F.col("part") == F.col("cluster"), 1))
    blocks = lambda count: F.ceil(count / block_rows)
    sizes = parts.groupBy("cluster").agg(blocks(in_hub).alias("hub_blocks"), blocks(F.count(F.lit(1)) - in_hub).alias("other_blocks")).where("other_blocks > 0")
    hashed, is_hub = F.xxhash64("doc_id"), F.col("part") == F.col("cluster")
    block = F.when(is_hub, F.col("other_blocks") + F.pmod(hashed, F.col("hub_blocks"))).otherwise(F.pmod(hashed, F.col("other_blocks")))
    last = F.when(is_hub, F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("hub_blocks")) - 1
    meeting = (
        parts.join(sizes.checkpoint(), "cluster")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
        .drop("with", "hub_blocks", "other_blocks")
    )
    needed = least_matches(percent)
    return meeting.groupBy("cluster", "low", "high").applyInPandas(lambda rows: _links(rows, percent, needed), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``
    (doc_id, text; other columns are left aside).

    Documents are linked when 100 * common shingles >= ``percent`` * all
    shingles of the two; a component is what links reach, and its least doc_id
    is kept.  Null texts and texts without words are linked with nothing.
    """
    checkpoint_root(docs.sparkSession)
    sketches = _sketch(docs, words).checkpoint()
    groups = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("entry")).checkpoint()
    entries = sketches.join(groups.select(F.col("entry").alias("doc_id")), "doc_id", "left_semi")
    candidates = _candidates(entries.select("doc_id", F.explode("bands").alias("band")))
    clusters = connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).checkpoint()

    def shingle_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, words).tobytes() for text in texts])

    members = (
        docs.select("doc_id", "text")
        .join(clusters, "doc_id")
        .select("doc_id", "cluster", F.pandas_udf(shingle_bytes, "binary")("text").alias("shingles"))
        .join(sketches.select("doc_id", "bands", "signature"), "doc_id")
        .checkpoint()
    )
    near_hubs = _with_hubs(members, percent).checkpoint()
    links = near_hubs.union(_between_parts(members, near_hubs, percent, block_rows))
    known = connected_components(links).withColumnRenamed("node", "entry")
    named = groups.join(known, "entry", "left").select("set_key", F.coalesce("component", "entry").alias("component")).checkpoint()
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``documents``, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near
    duplicates, with all its columns; shingles have five words."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
