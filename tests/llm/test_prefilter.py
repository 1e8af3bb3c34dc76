"""Bit maps of values."""

from pricetrail.llm.prefilter import possibly_in, unused_name, value_map


def test_values_are_always_found_and_others_seldom(spark):
    rows = spark.range(20_000).selectExpr("id", "id AS bits", "'x' AS bucket").unionByName(spark.sql("SELECT NULL AS id, 1L AS bits, 'null' AS bucket"))
    mapped = value_map(spark.range(0, 20_000, 7), "id")
    inside = {r["id"] for r in possibly_in(rows, mapped, "id").collect()}
    assert {i for i in range(0, 20_000, 7)} <= inside and len(inside) < 2900
    outside = possibly_in(rows, mapped, "id", inside=False)
    assert {r["id"] for r in outside.collect()} == {None, *range(20_000)} - inside
    assert outside.columns == rows.columns


def test_unused_name(spark):
    assert unused_name(spark.range(1).selectExpr("id", "id AS Gone", "id AS _gone"), "gone") == "__gone"
