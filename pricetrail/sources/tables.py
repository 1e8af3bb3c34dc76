"""Parquet tables of the till data, read lazily so Catalyst can prune them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_COLUMNS = [
    "line_id",
    "receipt_no",
    "sold_at",
    "business_date",
    "item",
    "price",
    "table_no",
    "payment",
    "exported_at",
]

HISTORY_COLUMNS = ["item", "price", "cost", "valid_from", "valid_to", "type"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; a missing path raises."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The till ledger: one row per sold line (``till_ledger``)."""
    return read_table(spark, folder, "till_ledger")


def read_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """The price history kept from an earlier run (``stored_price_history``)."""
    return read_table(spark, folder, "stored_price_history")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the tills' CSV exports (``till_export_lines``)."""
    return read_table(spark, folder, "till_export_lines")
