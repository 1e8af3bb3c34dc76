"""File names and spelling variants."""

from collections import Counter, defaultdict

from pricetrail.functions.names import safe_file_name, simple_file_name, spelling_key_of
from pricetrail.operators import names
from pricetrail.sources import read_ledger
from tests import brute


def test_file_names(spark):
    # Made-up item names covering punctuation, accents (composed and
    # decomposed) and a tab.
    cases = [
        ("Q&K Amber Btl", "QK_Amber_Btl.csv", "Q&K_Amber_Btl.csv"),
        ("Thornhill / Btl", "Thornhill__Btl.csv", "Thornhill_/_Btl.csv"),
        ("Valdora Btl.", "Valdora_Btl..csv", "Valdora_Btl..csv"),
        ("Rosé Btl", "Rosé_Btl.csv", "Rosé_Btl.csv"),
        ("Rosé Btl", "Rose_Btl.csv", "Rosé_Btl.csv"),
        ("A&B / Btl", "AB__Btl.csv", "A&B_/_Btl.csv"),
        ("Tab\tBtl", "TabBtl.csv", "Tab\tBtl.csv"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "item string")
    got = {r[0]: (r[1], r[2]) for r in df.select("item", safe_file_name("item"), simple_file_name("item")).collect()}
    assert got == {c[0]: (c[1], c[2]) for c in cases}


def test_collisions_keep_both_items(spark):
    df = spark.createDataFrame([("A&B Btl",), ("AB Btl",), ("C Btl",)], "item string")
    got = sorted(tuple(r) for r in names.file_name_collisions(df, "Btl").collect())
    assert got == [("AB_Btl.csv", "A&B Btl", 2), ("AB_Btl.csv", "AB Btl", 2)]


def test_variants_and_clusters_match_brute_force(spark, folder_odd):
    led = read_ledger(spark, folder_odd)
    counts = Counter(r[0] for r in led.select("item").collect() if r[0] is not None)
    groups = defaultdict(list)
    for n in counts:
        if spelling_key_of(n):
            groups[spelling_key_of(n)].append(n)
    want = Counter((k, n, counts[n], len(g)) for k, g in groups.items() if len(g) > 1 for n in g)
    assert Counter(tuple(r) for r in names.name_variants(led).collect()) == want
    want = brute.spelling_clusters(counts, spelling_key_of)
    assert Counter(tuple(r) for r in names.spelling_clusters(led).collect()) == want


def test_clusters_chain_through_one_edit_links(spark):
    # Made-up names: a chain of single edits links all four; short keys never
    # link by edits, only by equal keys.
    rows = [("Merlot Glass",), ("Merlot Glas",), ("Merlo Glas",), ("merlot  glass.",), ("Ale",), ("Ales",)]
    df = spark.createDataFrame(rows, "item string")
    got = {r[0]: (r[1], r[2]) for r in names.spelling_clusters(df).collect()}
    assert got == {n: ("Merlo Glas", 4) for n in ["Merlot Glass", "Merlot Glas", "Merlo Glas", "merlot  glass."]}
