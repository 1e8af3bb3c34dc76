"""Price histories on small ledgers built here (made-up sales for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrail.operators import changes
from pricetrail.operators.filters import excluding

LEDGER = (
    "line_id bigint, receipt_no bigint, sold_at timestamp_ntz, business_date date, item string, "
    "price double, table_no int, payment string, exported_at timestamp_ntz"
)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def ledger(spark, rows):
    """rows: (line_id, sold_at, business_date, item, price, table_no, payment)."""
    data = [
        (lid, 1, ts(s), dt.date.fromisoformat(d) if d else None, item, price, table, pay, ts("2030-01-01 00:00:00"))
        for lid, s, d, item, price, table, pay in rows
    ]
    return spark.createDataFrame(data, LEDGER)


# A small made-up bar ledger: one soup sale, an item with same-day dips and
# house-table sales, a name with '&' and '/', and a lower-case 'btl'.
SMALL = [
    (1, "2024-03-01 18:00:00", "2024-03-01", "Soup", 4.0, 5, "Cash"),
    (2, "2024-03-02 19:00:00", "2024-03-02", "Oak Btl", 80.0, 5, "Cash"),
    (3, "2024-03-02 20:00:00", "2024-03-02", "Oak Btl", 80.0, None, None),
    (4, "2024-03-03 19:00:00", "2024-03-03", "Oak Btl", 90.0, 7, "Card"),
    (5, "2024-03-04 18:00:00", "2024-03-04", "Oak Btl", 32.5, 7, "Cash"),
    (6, "2024-03-04 21:00:00", "2024-03-04", "Oak Btl", 90.0, 7, "Cash"),
    (7, "2024-03-04 22:00:00", "2024-03-04", "Oak Btl", 90.0, 8, "Cash"),
    (8, "2024-03-05 19:00:00", "2024-03-05", "Oak Btl", 30.0, 100, "Cash"),
    (9, "2024-03-05 20:00:00", "2024-03-05", "Oak Btl", 30.0, 200, "Cash"),
    (10, "2024-03-05 21:00:00", "2024-03-05", "Oak Btl", 30.0, 9, "Credit"),
    (11, "2024-03-06 19:00:00", "2024-03-06", "Oak Btl", 90.0, 9, "Cash"),
    (12, "2024-03-06 20:00:00", "2024-03-06", "A&B / Btl", 12.0, 9, "Cash"),
    (13, "2024-03-07 01:00:00", "2024-03-06", "small btl", 3.0, 9, "Cash"),
]


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def d(text):
    return dt.date.fromisoformat(text)


def test_exclusions_keep_unknown_tables_and_payments(spark):
    kept = excluding(ledger(spark, SMALL)).where(F.col("item") == "Oak Btl")
    assert [r[0] for r in kept.orderBy("line_id").select("line_id").collect()] == [2, 3, 4, 5, 6, 7, 11]


def test_a_line_loaded_very_often_keeps_all_its_copies(spark, monkeypatch):
    monkeypatch.setattr(changes, "COPIES_AT_ONCE", 7)
    rows = spark.createDataFrame([("a", 20), ("b", 1), ("c", 7), ("d", 8)], "item string, copies long")
    found = changes.repeated(rows, "copies", "k").groupBy("item").agg(F.count("k"), F.min("k"), F.max("k"), F.countDistinct("k")).collect()
    assert sorted(tuple(r) for r in found) == [("a", 20, 0, 19, 20), ("b", 1, 0, 0, 1), ("c", 7, 0, 6, 7), ("d", 8, 0, 7, 8)]


def test_day_price_pivot_fills_zeros_after_exclusions(spark):
    from pricetrail.operators.explore import day_price_pivot

    df = day_price_pivot(ledger(spark, SMALL), "Oak Btl")
    assert df.columns == ["sale_date", "p_32_5", "p_80_0", "p_90_0"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        (d("2024-03-02"), 0, 2, 0),
        (d("2024-03-03"), 0, 0, 1),
        (d("2024-03-04"), 1, 0, 2),
        (d("2024-03-06"), 0, 0, 1),
    ]
