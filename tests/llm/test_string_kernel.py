import random

from pricetrail.llm.string_kernel import StringKernelModel, document_languages, keep_identified, learn

# Invented syllables stand for three languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ción", "ado", "que", "ñ"]}


def sentence(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(6, 60)))


def rows(n, seed=1):
    rng = random.Random(seed)
    return [(i, sentence(rng, lang), lang, "src") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=n))]


def test_held_out_texts_get_their_language(spark, tmp_path):
    data = [*rows(400), (400, None, "aa", "s"), (401, "123 !?", "bb", "s"), (402, "", None, None), (403, rows(1, 9)[0][1] * 3000, None, None)]
    spark.createDataFrame(data, "doc_id long, text string, lang string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(data)
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in data[:400]) >= 396
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (400, 401, 402))
    assert found[403].lang_pred == rows(1, 9)[0][2]
    assert 60 < sum(r.held_out for r in found.values()) < 140


def test_stage_drops_texts_without_a_language_only(spark, tmp_path):
    data = [*rows(200), (400, None, "aa", "s"), (401, "12 34", "bb", "s"), (402, "Ωμέγα ψυχή", None, "s")]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, _x string")
    kept = keep_identified(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_nothing_to_learn_from(spark):
    model = learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict(["some text", None]) == (["und", "und"], [0.0, 0.0])
    assert StringKernelModel.fit(["abc abc"], ["aa"]).predict(["abc"])[0] == ["aa"]
