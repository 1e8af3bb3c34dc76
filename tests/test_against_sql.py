"""Jobs compared with DuckDB SQL stating the same results, on the odd tables and sf0.001."""

import pytest

from pricetrail.operators import daily, names, stored
from tests.oracle import assert_same


def test_upsert_matches_duckdb_sql(spark, folder_odd):
    from pricetrail.sources import read_ledger, read_stored_history

    merged = stored.upsert_history(
        read_stored_history(spark, folder_odd), read_ledger(spark, folder_odd), "Btl", "2023-06-30"
    )
    assert_same(merged, stored.PRICE_HISTORY_UPSERT_SQL, folder_odd)


def test_item_price_report_matches_duckdb_sql(spark, folder_odd):
    from pricetrail.sources import read_ledger

    df = daily.item_price_report(read_ledger(spark, folder_odd), "Btl")
    assert_same(df, daily.ITEM_PRICE_REPORT_SQL, folder_odd)
