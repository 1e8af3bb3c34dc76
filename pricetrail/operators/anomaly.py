"""Price anomaly scores: how far a sale's price is from the item's usual one.

The usual price is taken from the neighbouring days on which the item sold: the
median of their daily prices before the sale, and the same after it.  A sale is
compared with the nearer of the two, so the days around a lasting price change
agree with one side, while a keying error or an unrecorded discount agrees with
neither.  A price that a fair share of a day's sales has, three at least, counts as
usual too.

Sales are first counted per item, day and price, so the windows run over days,
however many sales an item has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.prices import is_price, sale_date

NEIGHBOUR_DAYS = 7  # days with sales that are looked at on either side
SHARED_BY, FAIR_SHARE = 3, 0.2  # lines of a day, and their share of the item's lines, that make a price usual
UNUSUAL_FROM = 0.25
SMALL_PRICE = 0.01  # deviations from lower usual prices are relative to it


def _median(values: Column) -> Column:
    """The lower median of an array, null when it is empty."""
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def price_anomaly_scores(sales: DataFrame, threshold: float = UNUSUAL_FROM) -> DataFrame:
    """Every priced sale with its ``usual_price``, ``score`` (the deviation as
    a share of the usual price: 0.5 for half of it, 9 for ten times as much)
    and ``unusual`` (score of at least ``threshold``).

    A price without any neighbouring day is its own usual price.
    """
    rows = sales.where(F.col("item").isNotNull() & F.col("sold_at").isNotNull() & is_price("price")).select(
        "line_id", "item", "sold_at", "price", sale_date("sold_at").alias("day")
    )
    counted = rows.groupBy("item", "day", "price").agg(F.count_distinct("line_id").alias("n"))
    counted = counted.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("item", "day")))
    days = counted.groupBy("item", "day").agg(F.min(F.struct(-F.col("n"), "price"))["price"].alias("day_price"))
    around = Window.partitionBy("item").orderBy("day")
    usual = days.select(
        "item", "day",
        _median(F.collect_list("day_price").over(around.rowsBetween(-NEIGHBOUR_DAYS, -1))).alias("before"),
        _median(F.collect_list("day_price").over(around.rowsBetween(1, NEIGHBOUR_DAYS))).alias("after"),
    )
    is_shared = (F.col("n") >= SHARED_BY) & (F.col("share") >= FAIR_SHARE)
    shared = F.when(is_shared | (F.col("before").isNull() & F.col("after").isNull()), F.col("price"))
    known = F.array_compact(F.array("before", "after", shared))
    away = lambda price: F.abs(F.col("price") - price) / F.greatest(F.abs(price), F.lit(SMALL_PRICE))
    nearest = F.array_min(F.transform(known, lambda price: F.struct(away(price).alias("score"), price.alias("usual_price"))))
    scored = counted.join(usual, ["item", "day"]).select("item", "day", "price", nearest.alias("nearest"))
    return rows.join(scored, ["item", "day", "price"]).select(
        "line_id", "item", "sold_at", "price", "nearest.usual_price", "nearest.score",
        (F.col("nearest.score") >= threshold).alias("unusual"),
    )
