"""Physical plans keep the properties the jobs rely on at scale."""

import re

from pricetrail.operators import changes, explore
from pricetrail.operators.filters import containing
from pricetrail.sources import read_ledger


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_scan_is_pruned_and_filtered(spark, folder_odd):
    text = plan_text(changes.collapse_copies(containing(read_ledger(spark, folder_odd), "Btl")))
    (scan,) = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert "StringContains(item,Btl)" in scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert {f.split(":")[0] for f in schema.split(",")} == {"item", "sold_at", "line_id", "price"}


def test_windows_run_within_ranges_or_over_their_summaries(spark, folder_odd):
    text = plan_text(changes.flag_changes(read_ledger(spark, folder_odd)))
    windows = [line for line in text.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and all("_range" in w for w in windows)


def test_rows_are_never_gathered_into_one_partition(spark, folder_odd):
    led = read_ledger(spark, folder_odd)
    for df in (changes.flag_changes(led), explore.item_day_counts(led), explore.top_items_per_day(led)):
        assert "Exchange SinglePartition" not in plan_text(df)
