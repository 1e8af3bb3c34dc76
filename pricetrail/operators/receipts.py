"""The ledger as one document per receipt, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.sources.tables import LEDGER_COLUMNS

LINE_COLUMNS = [c for c in LEDGER_COLUMNS if c != "receipt_no"]
RECEIPTS = (
    "receipt_no bigint, lines array<struct<line_id: bigint, sold_at: timestamp_ntz, business_date: date, item: string, price: double, "
    "table_no: int, payment: string, exported_at: timestamp_ntz, quantity: int, discount_pct: int>>"
)
# Times keep their microseconds; missing values are left out of a document.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


def receipt_documents(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per receipt with all its ledger rows in ``lines``, copies
    included, by time (unknown last) and line number; each with its quantity and
    discount if it has any."""
    lines = ledger.join(charges.select("line_id", "quantity", "discount_pct"), "line_id", "left").repartition("receipt_no")
    first = ["sold_at", "line_id"]
    columns = [*LINE_COLUMNS, "quantity", "discount_pct"]
    placed = F.struct(F.col("sold_at").isNull().alias("is_last"), *first, *[c for c in columns if c not in first])
    ordered = F.sort_array(F.collect_list(placed))
    return lines.groupBy("receipt_no").agg(F.transform(ordered, lambda one: F.struct(*[one[c].alias(c) for c in columns])).alias("lines"))


def write_receipts(receipts: DataFrame, path: str) -> None:
    """Write the receipts as JSON, one document per line, in gzip files: names of
    fields and most values recur on every line."""
    receipts.write.mode("overwrite").options(**JSON_OPTIONS, compression="gzip").json(path)


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Read what :func:`write_receipts` wrote."""
    return spark.read.schema(RECEIPTS).options(**JSON_OPTIONS, mode="FAILFAST").json(path)


def ledger_rows(receipts: DataFrame) -> DataFrame:
    """The ledger's rows, taken out of the receipts again."""
    return receipts.select("receipt_no", F.inline("lines")).select(*LEDGER_COLUMNS)
