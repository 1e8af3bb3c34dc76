import random

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, language string, toxicity int, gone string, split_lines int"


def test_stages_run_one_after_the_other(spark, folder_small):
    pieces = run(spark, folder_small)
    assert [name for name, _ in STAGES] == ["language", "toxicity", "line_dedup", "near_dedup", "packing"]
    documents = spark.read.parquet(f"{folder_small}/documents.parquet").count()
    assert 0.6 * documents < pieces.select("doc_id").distinct().count() < documents


def test_odd_rows_without_any_label(spark, tmp_path):
    # Texts made up for this test.
    pick = random.Random(2)
    texts = {i: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(30)) for i in range(12)}
    texts |= {20: texts[3], 21: None, 22: "", 23: "12 34", 24: texts[4] + " " * 1000}
    docs = spark.createDataFrame([(i, t, None, None, None, "x", 1, None, 2) for i, t in texts.items()], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["doc_id"] for r in run(spark, str(tmp_path)).select("doc_id").collect()} == set(range(12))
    for _, stage in STAGES[:4]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
