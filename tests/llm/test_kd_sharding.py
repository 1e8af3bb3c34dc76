import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from pricetrail.llm.kd_sharding import document_shards, kd_shards


def write_docs(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, size int, node string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_shards_are_even_and_keep_equal_texts_together(spark, tmp_path):
    texts = [f"text number {i} " * (1 + i % 37) for i in range(3000)] + ["the same line"] * 60 + [None, "", "é" * 50]
    folder = write_docs(spark, tmp_path, [(i, text, 1, "x") for i, text in enumerate(texts)])
    rows = document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    weight, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        weight[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[data].add(r.shard)
    assert sorted(weight) == list(range(8))
    assert max(weight.values()) < 1.03 * min(weight.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in places.values())


def test_a_text_too_heavy_for_a_shard_is_divided(spark):
    docs = spark.range(1600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 900, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    rows = kd_shards(docs, "doc_id", F.col("text"), F.lit(10), {"length": F.length("text")}).groupBy("shard").count().collect()
    assert len(rows) == 8 and max(r["count"] for r in rows) < 1.1 * min(r["count"] for r in rows)


def test_empty_and_tiny_tables(spark, tmp_path):
    assert document_shards(spark, write_docs(spark, tmp_path / "none", [])).count() == 0
    one = document_shards(spark, write_docs(spark, tmp_path / "one", [(7, None, 1, "x")])).collect()
    assert [(r.doc_id, r.size, r.slot) for r in one] == [(7, 1, 0)]


def halves(rows, levels):
    """Shards of (key, size, place) by sorting and cutting at half the bytes."""
    if not levels:
        return [rows]
    rows, half, upto = sorted(rows, key=lambda r: r[2]), sum(r[1] for r in rows) / 2, 0
    for at, (_, size, _) in enumerate(rows):
        if upto + size >= half:
            at += upto + size - half < half - upto
            return halves(rows[:at], levels - 1) + halves(rows[at:], levels - 1)
        upto += size
    return [rows]


def test_splits_are_those_of_sorting_and_halving(spark):
    rows = [(i, 1 + i * 7919 % 50, i * 104729 % 100_003) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, bytes long, place long")
    for shards in (8, 32):
        found = defaultdict(set)
        for r in kd_shards(docs, "doc_id", F.col("doc_id"), F.col("bytes"), {"place": F.col("place")}, shards=shards).collect():
            found[r.shard].add(r.row_key)
        assert [found[i] for i in range(shards)] == [{r[0] for r in part} for part in halves(rows, shards.bit_length() - 1)]


def test_many_leaves_without_broadcasts(spark, monkeypatch):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") * 37 % 600).alias("place"))
    take = lambda: kd_shards(docs, "doc_id", F.col("doc_id"), F.lit(10), {"place": F.col("place")}, shards=16).orderBy("row_key").collect()
    usual = take()
    monkeypatch.setattr("pricetrail.llm.kd_sharding.FEW_NODES", 1)
    assert take() == usual
