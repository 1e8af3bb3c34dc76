"""Jobs for counts, rankings, filters and daily series over the ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import daily as D
from pricetrail.operators import explore as E
from pricetrail.operators import filters as Fl
from pricetrail.settings import DEFAULT_DAY, DEFAULT_ITEM, DEFAULT_TOKEN
from pricetrail.sources import read_ledger


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows per item."""
    return E.item_counts(read_ledger(spark, folder))


def top_items(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most sold items of the whole ledger."""
    return E.top_items(read_ledger(spark, folder), k)


def top_items_on_day(
    spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY, k: int = 50
) -> DataFrame:
    """The most sold items of one business day."""
    return E.top_items_on_day(read_ledger(spark, folder), day, k)


def top_items_per_day(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The most sold items of every business day."""
    return E.top_items_per_day(read_ledger(spark, folder), k)


def item_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per item per business day."""
    return E.item_day_counts(read_ledger(spark, folder))


def item_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per item sales, period, price range and number of price changes."""
    return E.item_price_summary(read_ledger(spark, folder))


def matching_items(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Items containing the token in first-appearance order."""
    return E.matching_items(read_ledger(spark, folder), token)


def exclusion_summary(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """What the report's exclusions remove, per token item."""
    return E.exclusion_summary(read_ledger(spark, folder), token)


def daily_modal_price(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent price per item and day over all sales."""
    return E.daily_modal_price(read_ledger(spark, folder))


def day_price_counts(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Sales per item, day and price after the exclusions, long form."""
    return E.day_price_counts(read_ledger(spark, folder), token)


def day_price_pivot(spark: SparkSession, folder: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """Day by price count matrix of one item after the exclusions."""
    return E.day_price_pivot(read_ledger(spark, folder), item)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First sale time and first and last business dates of the ledger."""
    return E.date_bounds(read_ledger(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day of the ledger's business-date span, with its sales."""
    return E.date_spine(read_ledger(spark, folder))


def filter_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """All sales of one business day."""
    return Fl.on_day(read_ledger(spark, folder), day)


def filter_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger without house-table and credit sales (unknowns stay)."""
    return Fl.excluding(read_ledger(spark, folder))


def filter_price_below(
    spark: SparkSession, folder: str, item: str = DEFAULT_ITEM, threshold: float = 80.0
) -> DataFrame:
    """One item's sales below a price threshold."""
    return Fl.below_price(read_ledger(spark, folder), item, threshold)


def filter_item_day(
    spark: SparkSession,
    folder: str,
    day: dt.date = DEFAULT_DAY,
    items: Sequence[str] | None = None,
    top: int = 18,
) -> DataFrame:
    """Sales of a set of items on one day; by default the day's ``top`` items."""
    ledger = read_ledger(spark, folder)
    names = items if items is not None else E.top_items_on_day(ledger, day, top).select("item")
    return Fl.on_day_for_items(ledger, day, names)


def daily_price_series(spark: SparkSession, folder: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """Gap-filled daily price series of one item after the exclusions."""
    return D.daily_price_series(read_ledger(spark, folder), item)
