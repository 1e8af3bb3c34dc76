"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

All are mergeable sketches or map-side combined counts, so a hot key is
reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.prices import is_price


def distinct_items_per_day(sales: DataFrame, rsd: float = 0.01, exact: bool = True) -> DataFrame:
    """Distinct item names per business date.

    By default the count is exact: the (day, item) pairs are combined map-side
    and then counted per day, which costs about what a sketch costs because a
    day holds few distinct names.  A HyperLogLog++ sketch (``exact=False``)
    can be off by one on a day with a dozen names, which is more than 5%, as
    soon as two names share a register on one of many days.
    """
    days = sales.where(F.col("business_date").isNotNull())
    if not exact:
        return days.groupBy("business_date").agg(
            F.approx_count_distinct("item", rsd).cast("double").alias("items_estimate")
        )
    pairs = days.groupBy("business_date", "item").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("business_date").agg(
        F.count("item").cast("double").alias("items_estimate")
    )


def heavy_hitters(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all rows with a name.

    The per-item counts are combined map-side, so their cost is that of a
    sketch (one entry per distinct item per task) and the reported counts are
    exact, well inside any error bound.  The total is a scalar subquery.
    """
    named = sales.where(F.col("item").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "item", F.col("n").cast("double").alias("sales_estimate")
    )


def price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per item (actual values,
    rank error at most n / ``accuracy``)."""
    rows = sales.where(F.col("item").isNotNull() & is_price("price"))
    q = rows.groupBy("item").agg(
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("item", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
