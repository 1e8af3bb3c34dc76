"""Report jobs that write files: per-item history and change-log CSVs, item
lists, combined histories and partitioned tables.

Each job computes its result once, checkpoints it into the cluster's shared
checkpoint folder (the result is small next to the ledger, and the writes
then never recompute the scan), writes its outputs and returns the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.names import name_pieces, name_rest, safe_file_name, simple_file_name
from pricetrail.operators import daily as D
from pricetrail.operators import explore as E
from pricetrail.operators import history as H
from pricetrail.operators.quality import dedup_lines
from pricetrail.settings import (
    DEFAULT_TOKEN,
    EXCLUDED_PAYMENT,
    HOUSE_TABLES,
    checkpoint_root,
    scratch_path,
)
from pricetrail.sources import exports as X
from pricetrail.sources import read_export_lines, read_ledger
from pricetrail.sources.csv import csv_lines, number_lines
from pricetrail.sources.files import write_csv, write_csv_per_name

def default_out(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a report job, under the shared
    checkpoint root."""
    return scratch_path(spark, name)


REPORT_COLUMNS = ["Item", "Price", "cost", "ValidFrom", "ValidTo", "Type"]


def _report_rows(history: DataFrame) -> DataFrame:
    return history.select(
        F.col("item").alias("Item"),
        F.col("price").alias("Price"),
        "cost",
        F.col("valid_from").alias("ValidFrom"),
        F.col("valid_to").alias("ValidTo"),
        F.col("type").alias("Type"),
        "version",
    )


def write_history_reports(history: DataFrame, items: DataFrame, out_dir: str, token: str) -> None:
    """Write the three history outputs under ``out_dir``.

    * ``histories/item_file=<safe file name>/`` -- one CSV per item (items
      whose names map to one file name share it, told apart by ``Item``), rows
      in version order;
    * ``<token>_Items.csv/`` -- the item list in first-appearance order;
    * ``<token>_Combined_Price_History.csv/`` -- all rows in item-list, then
      version order (part files follow that order).
    """
    rows = _report_rows(history)
    write_csv_per_name(
        rows.withColumn("item_file", safe_file_name("Item")), f"{out_dir}/histories", "item_file", ["Item", "version"]
    )
    write_csv(
        items.orderBy("position").select(F.col("item").alias("Item")),
        f"{out_dir}/{token}_Items.csv",
    )
    combined = rows.join(items.select(F.col("item").alias("Item"), "position"), "Item")
    write_csv(
        combined.orderBy("position", "version").select(*REPORT_COLUMNS),
        f"{out_dir}/{token}_Combined_Price_History.csv",
    )


def price_history_reports(
    spark: SparkSession, folder: str, out_dir: str | None = None, token: str = DEFAULT_TOKEN
) -> DataFrame:
    """Build the token's price histories from the ledger in ``folder`` and
    write the report files under ``out_dir`` (replacing earlier ones; a fresh
    folder under the checkpoint root by default).  No table or payment
    exclusions apply.  Returns the history."""
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "price_history")
    ledger = read_ledger(spark, folder)
    return _written_history(ledger, out_dir, token)


def _written_history(ledger: DataFrame, out_dir: str, token: str) -> DataFrame:
    history = H.price_history(ledger, token).checkpoint()
    write_history_reports(history, E.matching_items(ledger, token), out_dir, token)
    return history


def reports_from_lines(
    lines: DataFrame, out_dir: str, token: str = DEFAULT_TOKEN, time_pattern: str | None = None
) -> DataFrame:
    """Build the token's price histories from raw CSV lines (export_file,
    line_no, line) and write the report files of :func:`price_history_reports`.

    Also written under ``out_dir``: the loaded sales with every column the
    files carry (``sales``) and the lines that could not be loaded with their
    reason (``quarantine``).  Sales of one second count in file and line order.
    """
    checkpoint_root(lines.sparkSession)
    typed = X.typed_lines(lines, time_pattern).checkpoint()
    rejected = typed.where(F.col("reason").isNotNull()).select("export_file", "line_no", "line", "reason")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    number_lines(X.sales_with_all_columns(typed)).write.mode("overwrite").parquet(f"{out_dir}/sales")
    return _written_history(lines.sparkSession.read.parquet(f"{out_dir}/sales"), out_dir, token)


def price_history_from_exports(
    spark: SparkSession, folder: str, out_dir: str | None = None, token: str = DEFAULT_TOKEN, time_pattern: str | None = None
) -> DataFrame:
    """:func:`reports_from_lines` for the till exports in ``folder``."""
    lines = read_export_lines(spark, folder)
    return reports_from_lines(lines, out_dir or default_out(spark, "price_history_from_exports"), token, time_pattern)


def price_history_from_csv(
    spark: SparkSession, path: str, out_dir: str, token: str = DEFAULT_TOKEN, time_pattern: str | None = None
) -> DataFrame:
    """:func:`reports_from_lines` for a CSV file, folder or glob; fails when
    there is none."""
    return reports_from_lines(csv_lines(spark, path), out_dir, token, time_pattern)


def write_change_logs(changes: DataFrame, out_dir: str) -> None:
    """One change-log CSV per item under ``out_dir/item_file=<simple name>/``,
    rows in version order."""
    rows = changes.select(
        simple_file_name("item").alias("item_file"),
        F.col("item").alias("Item"),
        F.col("sold_at").alias("Date"),
        F.col("price").alias("Price"),
        F.col("sale_date").alias("Sale_Date"),
        F.lit(True).alias("Change_in_Price"),
        "version",
    )
    write_csv_per_name(rows, out_dir, "item_file", ["Item", "version"])


def change_log_reports(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    token: str = DEFAULT_TOKEN,
    tables: Sequence[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Change logs of every token item after the exclusions, written one CSV
    per item under ``out_dir/change_logs``.  Returns the change rows."""
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "change_logs")
    changes = H.change_log(read_ledger(spark, folder), token, tables, payment).checkpoint()
    write_change_logs(changes, f"{out_dir}/change_logs")
    return changes


def item_price_report(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    token: str = DEFAULT_TOKEN,
    tables: Sequence[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Daily price series of every token item after the exclusions; the
    items' change logs are written under ``out_dir/change_logs``, apart from
    any history files.  Returns the series."""
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "item_price_report")
    ledger = read_ledger(spark, folder)
    changes = H.change_log(ledger, token, tables, payment).checkpoint()
    write_change_logs(changes, f"{out_dir}/change_logs")
    return D.series_from_changes(ledger, token, changes)


def matching_items_report(
    spark: SparkSession, folder: str, out_dir: str | None = None, token: str = DEFAULT_TOKEN
) -> DataFrame:
    """The token's item list, written as ``<token>_Items.csv`` (header
    ``Item``, position order).  Returns the list."""
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "matching_items")
    items = E.matching_items(read_ledger(spark, folder), token)
    write_csv(items.orderBy("position").select(F.col("item").alias("Item")), f"{out_dir}/{token}_Items.csv")
    return items


def every_item_history_table(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Price history of every item, written as one Parquet table partitioned
    by safe file name under ``out_dir/price_history``: ``file_name`` has its
    first 60 characters and ``file_name_rest`` what follows (a checksum if that is as
    long again).  Returns the history."""
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "price_history_every_item")
    history = H.price_history(read_ledger(spark, folder), "").checkpoint()
    folders = ["file_name", "file_name_rest"]
    name = safe_file_name("item")
    rows = history.withColumns({"file_name": name_pieces(name, 1)[0], "file_name_rest": name_rest(name)})
    # Range partitioning keeps each task to a few neighbouring items and splits
    # a long history over several tasks (and files).
    parts = rows.repartitionByRange(*folders, "item", "version").write.mode("overwrite")
    parts.partitionBy(*folders).parquet(f"{out_dir}/price_history")
    return history


def dedup_ledger_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ledger without repeated lines, written as a Parquet table
    partitioned by business date under ``out_dir/ledger_dedup``.  Returns it."""
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "ledger_dedup")
    unique = dedup_lines(read_ledger(spark, folder)).checkpoint()
    (
        unique.repartitionByRange("business_date", "line_id")
        .write.mode("overwrite")
        .partitionBy("business_date")
        .parquet(f"{out_dir}/ledger_dedup")
    )
    return unique




def ingest_exports(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    strict_times: bool = False,
    lines_path: str | None = None,
) -> DataFrame:
    """Load raw export lines (the Parquet table ``lines_path`` of
    export_file, line_no and line; by default ``till_export_lines`` in
    ``folder``) into the typed ledger table ``out_dir/typed_ledger`` and the quarantine
    table ``out_dir/quarantine``, both partitioned by export file.

    A missing input path raises.  Only the partitions of the files being read
    are replaced, so a rerun over some files leaves the others in place.
    With ``strict_times`` the load fails if any sale time cannot be read.
    Returns the loaded rows.
    """
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "ledger_ingest")
    lines = spark.read.parquet(lines_path or f"{folder.rstrip('/')}/till_export_lines.parquet")
    if strict_times and not X.unparsable_times(lines).isEmpty():
        raise ValueError("export lines hold unparsable sale times")
    typed = X.typed_lines(lines).checkpoint()
    return X.write_loaded(typed, f"{out_dir}/typed_ledger", f"{out_dir}/quarantine")


def _plain_decimal(price: Column) -> Column:
    """A price as CSV text that every reader takes, never with an exponent."""
    usual = (price == 0) | F.abs(price).between(0.001, 9_999_999)
    plain = F.regexp_replace(price.cast("decimal(38,15)").cast("string"), r"\.?0+$", "")
    return F.when(usual, price.cast("string")).otherwise(plain)


def master_sales(spark: SparkSession, folder: str, out_dir: str | None = None, lines_path: str | None = None) -> DataFrame:
    """Merge the tills' overlapping exports (the Parquet table ``lines_path``,
    by default ``till_export_lines`` in ``folder``) into one sales file.

    ``out_dir/master_sales`` gets it as CSV with the header
    ``Date,Day_Date,Item,Price,Table,Payment``, which :func:`price_history_from_csv`
    reads, and ``out_dir/quarantine`` the lines that cannot be loaded with their
    reason.  A missing input path raises.  Returns the sales.
    """
    checkpoint_root(spark)
    out_dir = out_dir or default_out(spark, "master_sales")
    lines = spark.read.parquet(lines_path or f"{folder.rstrip('/')}/till_export_lines.parquet")
    typed = X.typed_lines(lines).checkpoint()
    accepted = typed.where(F.col("reason").isNull()).select("export_file", "line_no", *X.LEDGER_FIELDS)
    typed.where(F.col("reason").isNotNull()).select("export_file", "line_no", "line", "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    sales = X.master_sales(accepted).checkpoint()
    cells = sales.select(
        F.col("sold_at").alias("Date"), F.col("business_date").alias("Day_Date"), F.col("item").alias("Item"),
        _plain_decimal(F.col("price")).alias("Price"), F.col("table_no").alias("Table"), F.col("payment").alias("Payment"),
    )
    write_csv(cells, f"{out_dir}/master_sales")
    return sales


def upsert_history_table(
    spark: SparkSession,
    folder: str,
    out_path: str | None = None,
    token: str = DEFAULT_TOKEN,
    cutoff=None,
    history_path: str | None = None,
) -> DataFrame:
    """Merge ledger sales (``till_ledger`` in ``folder``) after ``cutoff``
    into the stored history read from ``history_path`` (a Parquet table or a
    versioned one such as this job writes; by default
    ``stored_price_history`` in ``folder``) and write the result as the next version of the
    versioned table at ``out_path``.  Returns the merged rows.

    The result depends only on the inputs, so a rerun writes the same table;
    a stop in the middle of a write leaves the previous version readable.
    """
    from pricetrail.operators.stored import upsert_history
    from pricetrail.settings import DEFAULT_CUTOFF
    from pricetrail.sources.files import latest_version_path, read_latest_version, write_new_version

    checkpoint_root(spark)
    out_path = out_path or default_out(spark, "price_history_upsert")
    path = history_path or f"{folder.rstrip('/')}/stored_price_history.parquet"
    stored = spark.read.parquet(latest_version_path(spark, path) or path)
    merged = upsert_history(
        stored, read_ledger(spark, folder), token, cutoff or DEFAULT_CUTOFF
    ).checkpoint()
    write_new_version(merged, out_path)
    return read_latest_version(spark, out_path)
