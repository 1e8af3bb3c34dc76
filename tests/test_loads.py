"""Load comparison, receipt archives and the merged sales file."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.loads import day_digests, load_differences
from pricetrail.operators.receipts import ledger_rows, read_receipts
from pricetrail.plans.reports import master_sales, price_history_from_csv
from pricetrail.plans.sales import receipt_archive
from pricetrail.sources import read_export_lines, read_ledger
from pricetrail.sources.exports import ledger_rows as export_rows
from tests.oracle import spark_rows


def counted(df):
    return Counter(spark_rows(df)[1])


def test_differences_equal_those_of_all_rows(spark, folder_odd):
    old = read_ledger(spark, folder_odd)
    day = old.where("business_date IS NOT NULL").agg(F.min("business_date")).first()[0]
    changed = F.coalesce(F.col("business_date") == F.lit(day), F.lit(True))
    # Made for this test: one day and the rows without a date are altered.
    new = old.where(~changed).union(old.where(changed).withColumn("payment", F.when(F.col("payment").isNotNull(), F.lit("Card")))).union(old.where(changed).limit(3))
    found = load_differences(old, new)
    before, after = counted(old), counted(new)
    assert {tuple(r)[:-2]: tuple(r)[-2:] for r in map(tuple, spark_rows(found)[1])} == {
        row: (before[row], after[row]) for row in before | after if before[row] != after[row]
    }
    differ = day_digests(old).exceptAll(day_digests(new)).select("business_date").collect()
    assert {r[0] for r in differ} <= {day, None}


def test_a_load_equals_itself(spark, folder_odd):
    ledger = read_ledger(spark, folder_odd)
    assert load_differences(ledger, ledger.repartition(3)).isEmpty()


def test_receipts_restore_the_ledger(spark, folder_odd, tmp_path):
    archive = receipt_archive(spark, folder_odd, str(tmp_path / "receipts"))
    ledger = read_ledger(spark, folder_odd)
    assert counted(ledger_rows(read_receipts(spark, str(tmp_path / "receipts")))) == counted(ledger)
    for receipt in archive.limit(200).collect():
        order = [(line["sold_at"] is None, line["sold_at"], line["line_id"]) for line in receipt["lines"]]
        assert order == sorted(order, key=lambda o: (o[0], str(o[1]), o[2]))


@pytest.fixture(scope="module")
def master(spark, folder_odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("master"))
    return out, master_sales(spark, folder_odd, out).collect()


def test_each_sale_of_overlapping_exports_is_kept_once(spark, folder_odd, master):
    groups = defaultdict(lambda: defaultdict(list))
    kept = []
    for r in export_rows(read_export_lines(spark, folder_odd)).collect():
        if r["sold_at"] is None:
            kept.append((r["export_file"], r["line_no"]))
        else:
            groups[r["export_file"].split("_")[0], r["sold_at"], r["item"], r["price"]][r["export_file"]].append(r["line_no"])
    for files in groups.values():
        best = max(files, key=lambda name: (len(files[name]), name))
        kept += [(best, line) for line in files[best]]
    assert sorted((r["export_file"], r["line_no"]) for r in master[1]) == sorted(kept)


def test_merged_file_can_be_read_as_sales(spark, master, tmp_path):
    out, sales = master
    price_history_from_csv(spark, f"{out}/master_sales/*.csv", str(tmp_path))
    fields = ["sold_at", "business_date", "item", "price", "table_no", "payment"]
    again = spark.read.parquet(str(tmp_path / "sales")).select(*fields)
    assert Counter(map(tuple, again.collect())) == Counter(tuple(r[f] for f in fields) for r in sales)


def test_missing_exports_fail(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        master_sales(spark, str(tmp_path), str(tmp_path / "out"))
