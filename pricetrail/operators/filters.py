"""Row filters of the ledger.  All are narrow and push down to the scan where
Parquet can use them (equality, comparison and ``contains`` on the item)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.settings import EXCLUDED_PAYMENT, HOUSE_TABLES


def for_item(sales: DataFrame, item: str) -> DataFrame:
    """Sales of exactly one item name, compared verbatim."""
    return sales.where(F.col("item") == F.lit(item))


def containing(sales: DataFrame, token: str) -> DataFrame:
    """Sales whose item name contains ``token`` as a literal, case-sensitive
    substring.  Null names never match; an empty token matches every name."""
    return sales.where(F.col("item").isNotNull() & F.col("item").contains(F.lit(token)))


def below_price(sales: DataFrame, item: str, threshold: float) -> DataFrame:
    """One item's sales strictly below ``threshold``; null and NaN never match."""
    p = F.col("price")
    return sales.where((F.col("item") == F.lit(item)) & (p < F.lit(threshold)) & ~F.isnan(p))


def on_day(sales: DataFrame, day: dt.date | str) -> DataFrame:
    """All sales of one business day; null business dates never match."""
    return sales.where(F.col("business_date") == F.lit(day).cast("date"))


def on_day_for_items(
    sales: DataFrame, day: dt.date | str, items: Iterable[str] | DataFrame
) -> DataFrame:
    """Sales of a set of items on one business day, in a single pass.

    ``items`` is a list of names or a one-column DataFrame of names (``item``).
    A DataFrame is joined as a semi join; it is expected to be small, such as a
    top-k list, and Spark's adaptive execution broadcasts it when it is.
    """
    day_rows = on_day(sales, day)
    if isinstance(items, DataFrame):
        names = items.select("item").where(F.col("item").isNotNull()).distinct()
        return day_rows.join(names, "item", "left_semi").select(*sales.columns)
    names = [n for n in items if n is not None]
    return day_rows.where(F.col("item").isin(names))


def exclusion_flags(
    tables: Iterable[int] = HOUSE_TABLES, payment: str = EXCLUDED_PAYMENT
) -> tuple[Column, Column]:
    """(on a house table, paid by the excluded payment) as null-safe booleans:
    an unknown table or payment never excludes a row."""
    tabs = [int(t) for t in tables]
    house = F.col("table_no").isin(tabs) if tabs else F.lit(False)
    return F.coalesce(house, F.lit(False)), F.coalesce(
        F.col("payment") == F.lit(payment), F.lit(False)
    )


def excluding(
    sales: DataFrame,
    tables: Iterable[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Drop sales on the given tables and sales paid exactly by ``payment``.

    Rows whose table or payment is unknown stay unless the other column
    excludes them (SQL ``<>`` or ``NOT IN`` would drop them silently).
    """
    house, paid = exclusion_flags(tables, payment)
    return sales.where(~house & ~paid)


# DuckDB SQL stating the same results, used by the tests, over a view ``till_ledger``.
_COLUMNS = "line_id, receipt_no, sold_at, business_date, item, price, table_no, payment, exported_at"

FILTER_DAY_SQL = f"SELECT {_COLUMNS} FROM till_ledger WHERE business_date = DATE '2023-05-06'"

FILTER_EXCLUSIONS_SQL = f"""
SELECT {_COLUMNS} FROM till_ledger
WHERE (table_no IS NULL OR table_no NOT IN (100, 200)) AND (payment IS NULL OR payment <> 'Credit')
"""

FILTER_PRICE_BELOW_SQL = f"""
SELECT {_COLUMNS} FROM till_ledger
WHERE item = 'House Lager Btl 33cl' AND price < 80 AND NOT isnan(price)
"""

FILTER_ITEM_DAY_SQL = f"""
WITH top AS (
  SELECT item FROM till_ledger WHERE item IS NOT NULL AND business_date = DATE '2023-05-06'
  GROUP BY item ORDER BY count(*) DESC, item LIMIT 18
)
SELECT {_COLUMNS} FROM till_ledger
WHERE business_date = DATE '2023-05-06' AND item IN (SELECT item FROM top)
"""
