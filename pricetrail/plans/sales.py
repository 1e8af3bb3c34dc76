"""Jobs over the ledger's sales and their charges: visits, demand and revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import demand as D
from pricetrail.operators import receipts as B
from pricetrail.operators import revenue as R
from pricetrail.operators import visits as V
from pricetrail.settings import checkpoint_root, scratch_path
from pricetrail.sources import read_ledger
from pricetrail.sources.tables import read_table


def _charges(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, folder, "till_line_charges")


def table_visits(spark: SparkSession, folder: str, longest_pause: int = V.LONGEST_PAUSE) -> DataFrame:
    """Visits of guests at each table: length, receipts and money spent."""
    return V.table_visits(read_ledger(spark, folder), _charges(spark, folder), longest_pause)


def house_and_credit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """House and credit sales next to what other guests paid at the time."""
    return V.house_and_credit_prices(read_ledger(spark, folder))


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month, day and item with all subtotals."""
    return R.revenue_subtotals(read_ledger(spark, folder), _charges(spark, folder))


def check_value_quantiles(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Typical and high receipt values per month.

    They come from a table with one summary per business date, written to
    ``out_path``, which answers for any other period too
    (:func:`pricetrail.operators.revenue.value_quantiles`).
    """
    out_path = out_path or scratch_path(spark, "receipt_values")
    R.daily_value_summaries(read_ledger(spark, folder), _charges(spark, folder)).write.mode("overwrite").parquet(out_path)
    return R.value_quantiles(spark.read.parquet(out_path), F.trunc("business_date", "month"), "month")


def rolling_item_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per item over the last 28 days and the 28 days before."""
    return D.rolling_item_units(read_ledger(spark, folder), _charges(spark, folder))


def item_demand_forecast(spark: SparkSession, folder: str, known_until: dt.date | None = None) -> DataFrame:
    """Expected units of each item on each of 28 days."""
    return D.item_demand_forecast(read_ledger(spark, folder), _charges(spark, folder), known_until)


def items_sold_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items on one receipt, and how far above chance."""
    checkpoint_root(spark)
    return D.items_sold_together(read_ledger(spark, folder))


def receipt_archive(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The ledger as one JSON document per receipt, written to ``out_path``;
    :func:`pricetrail.operators.receipts.ledger_rows` restores the ledger from it."""
    out_path = out_path or scratch_path(spark, "receipt_archive")
    B.write_receipts(B.receipt_documents(read_ledger(spark, folder), _charges(spark, folder)), out_path)
    return B.read_receipts(spark, out_path)
