"""Running sales counts per item, and per business day and item with a close.

Totals per item are carried from batch to batch.  Counts per day are stored by
batch and added up when read, so a batch touches nothing but its own folder and
rows count whatever order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.streaming.common import Carried, read_batches, start, write_batch

CLOSE_DAYS = 3
ITEM_COUNTS = "item string, sales long"
DAY_COUNTS = "business_date date, item string, sales long, arrived timestamp_ntz"


def item_counts_stream(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the number of rows of each non-null item in ``table``, one row per
    item.  Each batch adds its counts to the totals of the one before."""
    totals = Carried(table, ITEM_COUNTS)

    def count(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("sales"))
        both = totals.before(batch.sparkSession, batch_id).union(new)
        totals.leave(both.groupBy("item").agg(F.sum("sales").alias("sales")), batch_id)

    return start(rows, checkpoint, count, available_now)


def read_item_counts(spark: SparkSession, table: str) -> DataFrame:
    """The sales of each item so far."""
    return Carried(table, ITEM_COUNTS).latest(spark)


def on_time(close_days: int = CLOSE_DAYS) -> Column:
    """A row is on time when its business date is known and it was exported
    before that date plus ``close_days`` at 00:00."""
    close = F.date_add("business_date", close_days).cast("timestamp_ntz")
    return F.coalesce(F.col("exported_at") < close, F.lit(False))


def daily_item_counts_stream(
    rows: DataFrame,
    table: str,
    late_table: str,
    checkpoint: str,
    close_days: int = CLOSE_DAYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Count on-time rows per business day and item (a null item is its own
    group) in ``table``; other rows go to ``late_table`` as they are."""

    def count(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(on_time(close_days)).groupBy("business_date", "item")
        write_batch(kept.agg(F.count(F.lit(1)).alias("sales"), F.max("exported_at").alias("arrived")), table, batch_id)
        write_batch(batch.where(~on_time(close_days)), late_table, batch_id)

    return start(rows, checkpoint, count, available_now)


def read_daily_counts(spark: SparkSession, table: str, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Sales per business day and item so far.  A day is ``closed`` once an
    on-time row of any day has arrived after its close."""
    stored = read_batches(spark, table, DAY_COUNTS)
    latest = stored.agg(F.max("arrived")).scalar()
    close = F.date_add("business_date", close_days).cast("timestamp_ntz")
    return stored.groupBy("business_date", "item").agg(F.sum("sales").alias("sales")).withColumn("closed", latest >= close)
