"""Jobs over the stored price history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import list_prices as L
from pricetrail.operators import revenue as R
from pricetrail.operators import stored as S
from pricetrail.settings import DEFAULT_CUTOFF, DEFAULT_TOKEN, checkpoint_root, scratch_path
from pricetrail.sources import read_ledger, read_stored_history
from pricetrail.sources.tables import read_table

DEFAULT_SNAPSHOT_DAY = dt.date(2022, 11, 15)
DEFAULT_LAST_DAY = dt.date(2024, 12, 29)


def price_on_day(
    spark: SparkSession, folder: str, day: dt.date = DEFAULT_SNAPSHOT_DAY
) -> DataFrame:
    """The stored price in force for each item on one day."""
    return S.price_on_day(read_stored_history(spark, folder), day)


def history_daily_prices(
    spark: SparkSession, folder: str, last_day: dt.date = DEFAULT_LAST_DAY
) -> DataFrame:
    """The stored price in force for each item on each day up to ``last_day``."""
    return S.daily_prices(read_stored_history(spark, folder), last_day)


def off_list_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales charged at a price other than the stored list price of the day."""
    return S.off_list_sales(read_ledger(spark, folder), read_stored_history(spark, folder))


def history_drift(
    spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Differences between the stored history and one rebuilt up to the cutoff."""
    return S.history_drift(
        read_stored_history(spark, folder), read_ledger(spark, folder), token, cutoff
    )


def stored_history_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item validation of the stored history."""
    return S.history_checks(read_stored_history(spark, folder))


def open_price_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """When each item's open stored price was last charged in the ledger."""
    return S.open_price_staleness(read_stored_history(spark, folder), read_ledger(spark, folder))


def stored_history_repair(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The stored history without repeated runs, dips and overlaps, written as
    a table of the same form to ``out_path``."""
    out_path = out_path or scratch_path(spark, "stored_history_repair")
    L.repaired_history(read_stored_history(spark, folder)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which the stored history has two prices for one product."""
    checkpoint_root(spark)
    return L.price_conflicts(read_stored_history(spark, folder))


def price_change_impact(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Sales of an item in the weeks before and after each list price change."""
    return L.price_change_impact(read_stored_history(spark, folder), read_ledger(spark, folder), days)


def price_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Money lost per item and month to low prices and to discounts."""
    charges = read_table(spark, folder, "till_line_charges")
    return R.price_leakage(read_ledger(spark, folder), charges, read_stored_history(spark, folder))


def daily_item_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue, discounts and voids per business date and item."""
    return R.daily_item_revenue(read_ledger(spark, folder), read_table(spark, folder, "till_line_charges"))


def price_series_per_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and discounts of the lines on each receipt."""
    return R.receipt_prices(read_ledger(spark, folder), read_table(spark, folder, "till_line_charges"))
