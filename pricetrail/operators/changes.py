"""Price change detection in sale order, for all items of a ledger at once.

Sales of an item are ordered by ``sold_at`` (nulls last), then ``line_id``,
then ``price`` (nulls last).  A sale is a *change* when it is the item's first
or its price differs from the previous sale's; a missing price (null or NaN)
differs from every price, itself included.

Identical rows (a line loaded twice) are collapsed into one row with a
``copies`` count before anything is shuffled, so a line repeated many times
costs no more than a line seen once; the copies are expanded again only where
an output needs one row per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.prices import clean_price, price_differs
from pricetrail.operators.scan import RANGE, cut_into_ranges, ordered_scan

COPIES_AT_ONCE = 10_000


def sale_order(*extra: Column) -> list[Column]:
    """The order in which price changes are judged."""
    return [
        F.col("sold_at").asc_nulls_last(),
        F.col("line_id").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
        *extra,
    ]


def repeated(rows: DataFrame, times: str, number: str) -> DataFrame:
    """Each row ``times`` times, numbered from 0.  Repeats are made in blocks,
    so a row with very many of them never becomes one large array."""
    last = F.col(times).cast("long") - 1
    block = rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_AT_ONCE).cast("long"))))
    end = F.least(last, F.col("_block") + COPIES_AT_ONCE - 1)
    return block.withColumn(number, F.explode(F.sequence("_block", end))).drop("_block")


def collapse_copies(sales: DataFrame, keys: Sequence[str] = ("item",)) -> DataFrame:
    """One row per distinct ``(keys, sold_at, line_id, price)`` with its number
    of ``copies``; NaN prices become null.  Rows with a null key are dropped.

    The count is computed with a map-side partial aggregate, so even a huge
    group of repeated rows is reduced before the shuffle.
    """
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return (
        sales.where(keep)
        .select(*keys, "sold_at", "line_id", clean_price("price").alias("price"))
        .groupBy(*keys, "sold_at", "line_id", "price")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def flag_changes(sales: DataFrame, keys: Sequence[str] = ("item",), initial_price: DataFrame | None = None) -> DataFrame:
    """Collapsed sales with their place in the order and a change flag.

    Columns: ``keys``, ``sold_at``, ``line_id``, ``price`` (NaN as null),
    ``copies``, ``position`` (1-based position of the first copy),
    ``changed`` (whether the first copy is a change) and the range column.
    Later copies of a row are changes exactly when the price is missing.

    ``initial_price`` (``keys`` and ``initial_price``) gives, per key, the
    price the first sale is compared with; without it the first sale is
    always a change.
    """
    rows = cut_into_ranges(collapse_copies(sales, keys), keys, sale_order())
    scanned = ordered_scan(rows, keys, sale_order(), carry=["price"], weight="copies")
    before = F.col("_prev_price")
    if initial_price is not None:
        scanned = scanned.join(initial_price.select(*keys, "initial_price"), list(keys), "left")
        before = F.when(F.col("_has_prev"), before).otherwise(F.col("initial_price"))
    return scanned.select(
        *keys,
        "sold_at",
        "line_id",
        "price",
        "copies",
        F.col("_pos").alias("position"),
        price_differs(F.col("price"), before).alias("changed"),
        RANGE,
    )


def change_events(
    sales: DataFrame, keys: Sequence[str] = ("item",), initial_price: DataFrame | None = None
) -> DataFrame:
    """One row per change with its place among the key's changes.

    Columns: ``keys``, ``line_id``, ``sold_at``, ``price`` (NaN as null),
    ``version`` (1-based among the key's changes), ``next_sold_at`` and
    ``next_price`` (of the next change, null when none) and ``has_next``.
    For ``initial_price`` see :func:`flag_changes`.

    The changes found by the scan over all sales are checkpointed; a second
    scan over these few rows numbers them and finds each one's successor.
    """
    more = F.when(F.col("price").isNull(), F.col("copies") - 1).otherwise(F.lit(0))
    changes = (
        flag_changes(sales, keys, initial_price)
        .withColumn("changes", F.col("changed").cast("long") + more)
        .where("changes > 0")
        .checkpoint()
    )
    scanned = ordered_scan(changes, keys, sale_order(), carry=["sold_at", "price"], weight="changes")
    own_copy = F.col("_copy") < F.col("changes") - 1
    return repeated(scanned, "changes", "_copy").select(
        *keys,
        "line_id",
        "sold_at",
        "price",
        (F.col("_pos") + F.col("_copy")).cast("int").alias("version"),
        F.when(own_copy, F.col("sold_at")).otherwise(F.col("_next_sold_at")).alias("next_sold_at"),
        F.when(own_copy, F.col("price")).otherwise(F.col("_next_price")).alias("next_price"),
        (own_copy | F.col("_has_next")).alias("has_next"),
    )


def sales_in_order(sales: DataFrame, keys: Sequence[str] = ("item",)) -> DataFrame:
    """Every sale (one row per copy) with its 1-based ``position`` in the order
    and ``change_in_price``; copies take consecutive positions."""
    return repeated(flag_changes(sales, keys), "copies", "_copy").select(
        *keys,
        (F.col("position") + F.col("_copy")).alias("position"),
        "line_id",
        "sold_at",
        "price",
        F.when(F.col("_copy") == 0, F.col("changed")).otherwise(F.col("price").isNull()).alias("change_in_price"),
    )
