"""Price change alerts as sales are rung up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.prices import clean_price, price_differs
from pricetrail.operators.filters import containing
from pricetrail.operators.scan import cut_into_ranges, ordered_scan
from pricetrail.streaming.common import Carried, read_batches, start, write_batch

ALERTS = "line_id long, item string, sold_at timestamp_ntz, previous_price double, price double"
LAST_PRICES = "item string, last struct<price: double>"


def price_change_alerts_stream(
    rows: DataFrame, token: str, output: str, last_prices: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Add an alert to ``output`` whenever an item containing ``token`` is rung
    up at a price different from its previous arrival (line_id order).

    A missing price differs from every price, itself included.  The last price of
    every item is carried in ``last_prices`` from batch to batch, and a batch's first
    sales are compared with it.  An item's new sales are scanned in ranges, so a best
    seller is spread over tasks.
    """
    carried = Carried(last_prices, LAST_PRICES)

    def compare(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("line_id").asc_nulls_last(), F.col("price").asc_nulls_last()]
        sales = containing(batch, token).select("line_id", "item", "sold_at", clean_price("price").alias("price"))
        scanned = ordered_scan(cut_into_ranges(sales, ["item"], order), ["item"], order, carry=["price"]).checkpoint()
        before = carried.before(batch.sparkSession, batch_id)
        last = scanned.where(~F.col("_has_next")).select("item", F.struct("price").alias("last"))
        carried.leave(before.join(last, "item", "left_anti").union(last), batch_id)
        first = scanned.where(~F.col("_has_prev")).join(before, "item").withColumn("_prev_price", F.col("last.price"))
        compared = scanned.where("_has_prev").unionByName(first.drop("last"))
        alerts = compared.where(price_differs(F.col("price"), F.col("_prev_price")))
        write_batch(
            alerts.select("line_id", "item", "sold_at", F.col("_prev_price").alias("previous_price"), "price"), output, batch_id
        )

    return start(rows, checkpoint, compare, available_now)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts so far."""
    return read_batches(spark, output, ALERTS).drop("batch")
