"""Jobs for load checks, name reports, approximate aggregates and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import anomaly as A
from pricetrail.operators import approx as Ap
from pricetrail.operators import names as N
from pricetrail.operators import quality as Q
from pricetrail.settings import DEFAULT_TOKEN
from pricetrail.sources import exports as X
from pricetrail.sources import read_export_lines, read_ledger


def ledger_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and distinct values per ledger column."""
    return Q.ledger_profile(read_ledger(spark, folder))


def business_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose business date fits neither the sale date nor the day before."""
    return Q.business_date_mismatch(read_ledger(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows exported more than two days after the sale, per business date."""
    return Q.late_rows(read_ledger(spark, folder))


def safe_file_name(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Report file name of each token item."""
    return N.safe_file_names(read_ledger(spark, folder), token)


def simple_file_name(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Change-log file name of each token item."""
    return N.simple_file_names(read_ledger(spark, folder), token)


def file_name_collisions(spark: SparkSession, folder: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Token items sharing a report file name."""
    return N.file_name_collisions(read_ledger(spark, folder), token)


def item_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names sharing a spelling key."""
    return N.name_variants(read_ledger(spark, folder))


def item_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of near-identical names."""
    return N.spelling_clusters(read_ledger(spark, folder))


def approx_distinct_items_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items per business day."""
    return Ap.distinct_items_per_day(read_ledger(spark, folder))


def approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items holding at least one percent of all sales."""
    return Ap.heavy_hitters(read_ledger(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile price per item."""
    return Ap.price_quantiles(read_ledger(spark, folder))


def price_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust per item-month price scores of every priced sale."""
    return A.price_anomaly_scores(read_ledger(spark, folder))


def export_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines occurring more than once across the raw exports."""
    return X.duplicate_lines(read_export_lines(spark, folder))


def unparsable_sale_times(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Export lines whose Date cell is present but not a valid time; with
    ``strict`` the call fails when there is any."""
    bad = X.unparsable_times(read_export_lines(spark, folder))
    if strict and not bad.isEmpty():
        raise ValueError("export lines hold unparsable sale times")
    return bad


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines that cannot be loaded, with the reason."""
    return X.rejected_lines(read_export_lines(spark, folder))


def ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ledger rows from the raw exports (no files written)."""
    return X.ledger_rows(read_export_lines(spark, folder))


def ledger_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with one row per line_id (no files written)."""
    return Q.dedup_lines(read_ledger(spark, folder))
