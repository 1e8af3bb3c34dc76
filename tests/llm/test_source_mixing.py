"""Mixing sources, against a plain resharing loop and the optimum's conditions."""

import math

import pytest

from pricetrail.llm.source_mixing import mix, mixed


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string")


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    for _ in range(10_000):
        free = [n for n in names if target[n] < most * sizes[n] - 1e-9]
        if left < 1e-9 or not free:
            break
        total = sum(weight[n] for n in free)
        shares = {n: min(left * weight[n] / total, most * sizes[n] - target[n]) for n in free}
        left -= sum(shares.values())
        for n in free:
            target[n] += shares[n]
    return target


@pytest.fixture(scope="module")
def rows():
    # Texts made up for this test: repeated words of varying number.
    made = []
    for i in range(900):
        source = ["web", "web", "web", "books", "code", "notes", None, "é"][i % 8]
        made.append((i, source, " ".join(["word"] * (1 + (i * 37) % 211)) if i % 50 else None, "kept aside"))
    made += [(900, "tiny", "one\t two\n", ""), (901, "empty", " \n", ""), (902, "long", "x " * 30_000, "")]
    return made


def test_targets_are_met_and_reruns_agree(spark, rows):
    result = {r["doc_id"]: r for r in mix(table(spark, rows)).collect()}
    assert len(result) == len(rows)
    sizes, taken = {}, {}
    for doc_id, source, text, _ in rows:
        r = result[doc_id]
        assert r["size"] == len((text or "").split())
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
    targets = plain_targets(sizes)
    for doc_id, source, *_ in rows:
        assert result[doc_id]["source_size"] == sizes[source]
        assert math.isclose(result[doc_id]["target"], targets[source], rel_tol=1e-6, abs_tol=1e-3)
    for source in set(sizes) - {"long"}:  # the only document of that source is taken whole or not at all
        assert abs(taken[source] - targets[source]) <= 2 + 0.001 * targets[source]
    assert abs(taken["long"] - targets["long"]) <= 15_000
    again = mix(table(spark, rows[::-1]).repartition(7)).collect()
    assert {r["doc_id"]: r for r in again} == result


def test_longer_documents_are_tilted_further(spark):
    rows = [(i, "a" if i % 3 else "b", "w " * (5 if i % 2 else 200), "") for i in range(1200)]
    found = mix(table(spark, rows)).where("source_size > 0").groupBy("target", "size").avg("copies").collect()
    rates = {(round(r["target"]), r["size"]): r["avg(copies)"] for r in found}
    more, less = sorted({t for t, _ in rates})[::-1][:2]
    for target in (more, less):
        short, long = rates[target, 5], rates[target, 200]
        assert abs(long - 1) >= abs(short - 1) > 0 or short == long == 1


def test_mixed_repeats_rows(spark):
    docs = table(spark, [(1, "a", "one two", "x"), (2, "b", "three", "y"), (3, "b", None, "z")])
    copies = {r["doc_id"]: r["copies"] for r in mix(docs).collect()}
    rows = mixed(docs).collect()
    assert {i: sum(r["doc_id"] == i for r in rows) for i in copies} == copies
    assert mixed(docs).columns == [*docs.columns, "copy"]


def test_empty_table_and_repeated_rows(spark):
    assert mix(table(spark, [])).collect() == []
    same = mix(table(spark, [(1, "a", "one two", "")] * 5)).collect()
    assert len(same) == 5 and sum(r["taken"] for r in same) == 10
