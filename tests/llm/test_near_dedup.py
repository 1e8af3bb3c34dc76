import random

import pytest

from pricetrail.llm.near_dedup import keep_one_of_each, near_duplicates


def shingle_set(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_components(texts, words, percent):
    sets = {i: shingle_set(text, words) for i, text in texts.items()}
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return sets, label


def documents(seed=4):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts, doc_id = {}, 0
    for _ in range(25):
        base = [word() for _ in range(rng.randint(30, 150))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts[doc_id] = " ".join(copy)
            doc_id += 1
    chain = [word() for _ in range(200)]
    for _ in range(12):  # each is near the one before, the ends are far apart
        texts[doc_id] = " ".join(chain)
        chain = chain[8:] + [word() for _ in range(8)]
        doc_id += 1
    odd = [None, "", " \t\n", "One", "one", "one two", "ONE\x0btwo", "É é", "é É", "a\x1cb", "x " * 5000, "x " * 4000]
    return texts | {doc_id + i: text for i, text in enumerate(odd)}


@pytest.mark.parametrize("words", [4, 5])
def test_components_are_those_of_comparing_all_pairs(spark, words):
    texts = documents(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component string")
    sets, label = brute_components(texts, words, 80)
    found = {r.doc_id: r for r in near_duplicates(docs, words).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == label
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_clusters_are_compared_block_by_block(spark):
    texts = documents(9)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates(docs, block_rows=3).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(texts, 5, 80)[1]


def test_stage_keeps_one_of_each_group(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", 1), (1, "a b c d e f", 2), (2, None, None), (4, "other words", 4)], "doc_id long, text string, kept int")
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert keep_one_of_each(spark, docs.limit(0), "").count() == 0
