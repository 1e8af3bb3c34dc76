"""Alerts when an item that sells every day does not sell on an open day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.streaming.common import Carried, read_batches, start, write_batch
from pricetrail.streaming.counts import CLOSE_DAYS, on_time

USUAL_DAYS = 7
ALERTS = "business_date date, item string, sales_before long, last_sold_at timestamp_ntz"
RECENT = "business_date date, item string, sales long, last_sold_at timestamp_ntz, arrived timestamp_ntz"


def missed_items(counts: DataFrame, usual_days: int = USUAL_DAYS) -> DataFrame:
    """For each open day in ``counts`` (business_date, item, sales,
    last_sold_at), the items that sold on each of the ``usual_days`` open days
    before it but not on the day itself.

    A day is open if any row has its date; a row without an item only tells that.
    """
    # One row per calendar day: few enough to be numbered in one place.
    days = counts.select("business_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("business_date")))
    missed = days.select(F.col("business_date").alias("missed_date"), (F.col("day") - 1).alias("day"))
    by_day = Window.partitionBy("item").orderBy("day")
    usual = by_day.rowsBetween(1 - usual_days, 0)
    sold = counts.where("item IS NOT NULL").join(days, "business_date").select(
        "item",
        "day",
        (F.lag("day", usual_days - 1).over(by_day) == F.col("day") - (usual_days - 1)).alias("is_usual"),
        F.coalesce(F.lead("day").over(by_day) > F.col("day") + 1, F.lit(True)).alias("is_last"),
        F.sum("sales").over(usual).alias("sales_before"),
        F.max("last_sold_at").over(usual).alias("last_sold_at"),
    )
    return sold.where("is_usual AND is_last").join(missed, "day").select(F.col("missed_date").alias("business_date"), "item", "sales_before", "last_sold_at")


def _close(close_days: int) -> Column:
    return F.date_add("business_date", close_days).cast("timestamp_ntz")


def unsold_item_alerts_stream(
    rows: DataFrame, output: str, recent: str, checkpoint: str, close_days: int = CLOSE_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Add alerts to ``output`` as days close: ``close_days`` after a day
    starts, once a row exported after that time has arrived.

    ``rows`` come about in the order of their export.  Rows exported after their
    day's close count nowhere, nor do those that arrive after it, so an alert is
    never taken back.  Counts of the open days still needed are carried in
    ``recent`` from batch to batch.
    """
    carried = Carried(recent, RECENT)

    def count(batch: DataFrame, batch_id: int) -> None:
        before = carried.before(batch.sparkSession, batch_id)
        clock = before.agg(F.max("arrived")).first()[0]
        is_open = _close(close_days) > F.lit(clock).cast("timestamp_ntz") if clock else F.lit(True)
        new = batch.where(on_time(close_days) & is_open).groupBy("business_date", "item").agg(
            F.count(F.lit(1)).alias("sales"), F.max("sold_at").alias("last_sold_at"), F.max("exported_at").alias("arrived")
        )
        sums = before.union(new).groupBy("business_date", "item").agg(
            F.sum("sales").alias("sales"), F.max("last_sold_at").alias("last_sold_at"), F.max("arrived").alias("arrived")
        ).checkpoint()
        now = F.lit(sums.agg(F.max("arrived")).first()[0]).cast("timestamp_ntz")
        write_batch(missed_items(sums).where(is_open & (_close(close_days) <= now)), output, batch_id)
        closed = sums.where(_close(close_days) <= now).select("business_date").distinct()
        first = closed.orderBy(F.desc("business_date")).limit(USUAL_DAYS).agg(F.min("business_date")).first()[0]
        carried.leave(sums.where(F.col("business_date") >= F.lit(first)) if first else sums, batch_id)

    return start(rows, checkpoint, count, available_now)


def read_unsold_alerts(spark: SparkSession, output: str, recent: str | None = None, close_days: int = CLOSE_DAYS) -> DataFrame:
    """All alerts so far.  For a stream that has ended, its ``recent`` table
    adds those of the days that were still open."""
    alerts = read_batches(spark, output, ALERTS).drop("batch")
    if recent is None:
        return alerts
    rest = Carried(recent, RECENT).latest(spark)
    return alerts.union(missed_items(rest).where(_close(close_days) > rest.agg(F.max("arrived")).scalar()))
