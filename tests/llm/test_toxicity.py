import random

from hypothesis import given
from hypothesis import strategies as st

from pricetrail.llm.toxicity import LevenshteinTrie, ToxicityModel, document_toxicity, keep_civil

# Invented words stand for insults and for everything else.
INSULTS = ["zorgwit", "blefnarg", "quimpod"]
PLAIN = ["road", "lamp", "river", "seven", "green", "table", "wind", "paper", "stone", "cloud"]


def edits(a, b):
    """Restricted edit distance with swaps, by its definition."""
    d = [[i + j if i * j == 0 else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


@given(st.text(alphabet="abcd", max_size=9), st.lists(st.text(alphabet="abcd", min_size=4, max_size=8), max_size=4))
def test_trie_finds_what_comparing_with_every_term_finds(word, terms):
    near = [min(edits(term, word[:n]) for n in range(len(word) + 1)) for term in terms]
    fits = [d for term, d in zip(terms, near, strict=True) if d <= (len(term) >= 5)]
    found = LevenshteinTrie(terms).find(word)
    assert (found[1] if found else None) == min(fits, default=None)


def tables(spark, folder, n=900):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        words, toxic = rng.choices(PLAIN, k=rng.randint(5, 60)), int(rng.random() < 0.2)
        if toxic:
            for _ in range(3):
                words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        docs.append((i, " ".join(words), "s"))
        labels.append((i, toxic if i % 10 else None))
    more = ["you are a zorgwitt and a blfenarg", 'then "zorgwit" was the word he quoted', None, "", "road " * 30000]
    docs += [(n + i, text, None) for i, text in enumerate(more)]
    spark.createDataFrame(docs, "doc_id long, text string, score string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, labels


def test_held_out_texts_and_misspelled_terms(spark, tmp_path):
    docs, labels = tables(spark, tmp_path)
    found = {r.doc_id: r for r in document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted != toxic for i, toxic in labels if toxic is not None and found[i].held_out) <= 2
    assert [found[900 + i].predicted for i in range(5)] == [1, 0, 0, 0, 0]


def test_terms_of_a_rare_language_are_learned():
    """Six of 240 toxic texts are in another language, which has its own insult (made up, as all words here)."""
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(1200):
        rare, bad = i % 200 < 4, i % 5 == 0
        words = [word[::-1] if rare else word for word in rng.choices(PLAIN, k=40)]
        if bad:
            words[7] = words[21] = "vunkelmor" if rare else rng.choice(INSULTS)
        texts.append(" ".join(words))
        toxic.append(int(bad))
    model = ToxicityModel.fit(texts, toxic)
    assert any("vunkelmor".startswith(term) for term in model.evidence)
    civil, abusive = model.score(["daor pmal revir neves neerg", "daor pmal vunkelmor neves vunkelmor"])
    assert civil < 0.5 and abusive >= 0.7


def test_stage_keeps_civil_documents(spark, tmp_path):
    docs, _ = tables(spark, tmp_path)
    frame = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = keep_civil(spark, frame, str(tmp_path))
    assert kept.columns == frame.columns
    clean = {i for i, text, _ in docs if not any(word[:5] in (text or "") for word in INSULTS)}
    ids = {r.doc_id for r in kept.collect()}
    assert clean <= ids and len(ids - clean) <= 3


def test_no_labels(spark, tmp_path):
    spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {(r.score, r.predicted) for r in document_toxicity(spark, str(tmp_path)).collect()} == {(0.5, 0)}
