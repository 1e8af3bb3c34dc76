import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from pricetrail.llm.weighted_sampling import document_fingerprints, fingerprints, likeness


def words(rng, n):
    return " ".join(rng.choice("abcdefghijklmnopqrst") + rng.choice("abcdefghijklmnopqrst") for _ in range(n))


def test_edited_texts_and_their_likeness(spark, tmp_path):
    rng = random.Random(3)
    texts = {i * 3: words(rng, rng.randint(0, 300)) for i in range(700)}
    texts |= {2101: None, 2102: "", 2103: "é中 x", 2104: texts[0], 2105: texts[0]}
    spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, next_id string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts, reverse=True)
    for doc_id, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following, r = texts[doc_id] or "", texts[after] or "", rows[doc_id]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.near_edited == 1 if edited == text else len(text) < 100 or 0.25 < r.near_edited < 0.85
        assert (r.fingerprint == rows[after].fingerprint) == (r.near_next == 1)
    assert len({rows[i].fingerprint for i in (0, 2104, 2105)}) == 1
    assert rows[2105].near_next == 1


def test_likeness_estimates_the_generalised_jaccard_similarity(spark):
    rng = random.Random(5)
    pairs = []
    for i in range(60):
        one = words(rng, 400).split()
        keep = int(400 * i / 60)
        pairs.append((i, " ".join(one + one[:80]), " ".join(one[:keep] + words(rng, 400 - keep).split() + one[:40])))

    def weights(text):
        found = text.split()
        return Counter(zip(found, [*found[1:], None], strict=True))

    df = spark.createDataFrame(pairs, "id long, a string, b string").repartition(4, "id")
    marks = fingerprints(df, ["id"], {"x": "a", "y": "b"}, {"n": F.length("a")})
    found = {r.id: r for r in marks.select("id", "n", likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    errors = []
    for i, a, b in pairs:
        one, other = weights(a), weights(b)
        errors.append(found[i].near - sum((one & other).values()) / sum((one | other).values()))
        assert found[i].n == len(a)
    assert max(map(abs, errors)) < 0.17 and abs(sum(errors)) / len(errors) < 0.02


def test_texts_without_spaces_are_compared_by_character_pairs(spark):
    rng = random.Random(9)
    draw = lambda n: "".join(chr(rng.randint(0x4E00, 0x6E00)) for _ in range(n))
    one = draw(900)
    df = spark.createDataFrame([(1, one, one[:600] + draw(300)), (2, one, draw(900))], "id long, a string, b string").repartition(2, "id")
    marks = fingerprints(df, ["id"], {"x": "a", "y": "b"}, {})
    near = {r.id: r.near for r in marks.select("id", likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert 0.35 < near[1] < 0.65 and near[2] < 0.05  # 600 of 1,200 pairs are common


def test_empty_and_single_tables(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(5, "just one text")])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = document_fingerprints(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(rows) and all(r.near_next == 1 for r in found)
