"""Jobs over the ledger's price histories and change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import history as H
from pricetrail.settings import DEFAULT_ITEM, DEFAULT_TOKEN, EXCLUDED_PAYMENT, HOUSE_TABLES
from pricetrail.sources import read_ledger


def price_history(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Type-2 price history of every item containing ``token``."""
    return H.price_history(read_ledger(spark, folder), token)


def item_price_history(
    spark: SparkSession, folder: str, item: str = DEFAULT_ITEM, type_value: str = DEFAULT_TOKEN
) -> DataFrame:
    """Type-2 price history of one named item."""
    return H.item_price_history(read_ledger(spark, folder), item, type_value)


def price_history_every_item(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 price history of every item of the ledger (empty token)."""
    return H.price_history(read_ledger(spark, folder), "")


def multi_token_history(
    spark: SparkSession, folder: str, tokens: Sequence[str] = ("Btl", "Pint", "Glass")
) -> DataFrame:
    """Histories for several tokens, appended with the token as type."""
    return H.multi_token_history(read_ledger(spark, folder), tokens)


def inverted_intervals(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """History runs superseded on the day they began."""
    return H.inverted_intervals(read_ledger(spark, folder), token)


def change_logs_all_items(
    spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN
) -> DataFrame:
    """Change logs of every token item after the house-table and credit exclusions."""
    return H.change_log(read_ledger(spark, folder), token, HOUSE_TABLES, EXCLUDED_PAYMENT)


def price_change_log(spark: SparkSession, folder: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """Change log of one item after the exclusions."""
    return H.item_change_log(read_ledger(spark, folder), item)


def flagged_item_sales(spark: SparkSession, folder: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """One item's kept sales in order with change flags."""
    return H.flagged_item_sales(read_ledger(spark, folder), item)


def sales_in_item_order(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Every sale of the token's items, numbered in change order."""
    return H.token_sales_in_order(read_ledger(spark, folder), token)


def price_change_activity(
    spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN
) -> DataFrame:
    """Items changing price per day."""
    return H.price_change_activity(read_ledger(spark, folder), token)
