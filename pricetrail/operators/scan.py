"""Ordered scans within a key that never send a whole key to one task.

Change detection needs, for every sale, the previous sale of the same item in
time order.  A plain ``Window.partitionBy("item")`` would sort all sales of an
item in a single task, and one item may hold a large share of the ledger.

Here the rows are first cut into ranges of (key, order) of about equal size.  A
window within (key, range) gives every row its neighbours and position there;
one summary row per key and range links the ranges of a key.  There are at most
as many summaries as keys and ranges together, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.settings import checkpoint_root

RANGE = "_range"


def cut_into_ranges(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``_range``, the number of the range of (keys, order) a row lies in.

    The result is checkpointed, so every later step sees the same ranges.
    """
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(*keys, *order).select("*", F.spark_partition_id().alias(RANGE)).checkpoint()


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Neighbours and positions of rows within ``keys`` in ``order``.

    ``df`` comes from :func:`cut_into_ranges` with the same keys and order, or
    is a part of its rows; ``keys`` must not be null.  Adds, for each row:

    * ``_prev_<c>`` / ``_next_<c>`` -- column ``c`` of the previous / next row
      of the same key, for every ``c`` in ``carry`` (null when none);
    * ``_has_prev`` / ``_has_next`` -- whether such a row exists;
    * ``_pos`` -- 1-based position of the row, each earlier row counting
      ``weight`` times (1 without a weight).
    """
    part = [*keys, RANGE]
    w = Window.partitionBy(*part).orderBy(*order)
    wt = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = [F.col(c) for c in df.columns]
    local = df.select(
        *base,
        F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        F.coalesce(F.sum(wt).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in carry],
        *[F.lead(c).over(w).alias(f"_ln_{c}") for c in carry],
    )
    carried = F.struct(*[F.col(c) for c in carry])
    first, last = F.col("_rn") == 1, F.col("_last")
    summary = (
        local.where(first | last)
        .groupBy(*part)
        .agg(
            F.max(F.when(first, carried)).alias("_first_row"),
            F.max(F.when(last, carried)).alias("_last_row"),
            F.max(F.when(last, F.col("_before") + wt)).alias("_total"),
        )
    )
    ranges = Window.partitionBy(*keys).orderBy(RANGE)
    linked = summary.select(
        *[F.col(c).alias(f"_j{i}") for i, c in enumerate(part)],
        F.lag("_last_row").over(ranges).alias("_prev_range"),
        F.lead("_first_row").over(ranges).alias("_next_range"),
        F.coalesce(F.sum("_total").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    joined = local.join(linked, [local[c] == linked[f"_j{i}"] for i, c in enumerate(part)])
    return joined.select(
        *base,
        (~first | F.col("_prev_range").isNotNull()).alias("_has_prev"),
        (~last | F.col("_next_range").isNotNull()).alias("_has_next"),
        *[F.when(first, F.col("_prev_range")[c]).otherwise(F.col(f"_lp_{c}")).alias(f"_prev_{c}") for c in carry],
        *[F.when(last, F.col("_next_range")[c]).otherwise(F.col(f"_ln_{c}")).alias(f"_next_{c}") for c in carry],
        (F.col("_offset") + F.col("_before") + 1).alias("_pos"),
    )


def latest_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str, own: bool = True) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows of the same
    ``keys`` before each row in ``order``, and with ``own`` at the row itself.

    ``df`` is as for :func:`ordered_scan`.  The last value of each range is carried
    over to the key's later ranges.
    """
    part = [*keys, RANGE]
    w = Window.partitionBy(*part).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    local = df.select("*", value.alias("_value")).select(
        *df.columns,
        F.last("_value", ignorenulls=True).over(before).alias("_found"),
        F.last("_value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
    )
    ranges = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = local.where("_last").select(
        *[F.col(c).alias(f"_j{i}") for i, c in enumerate(part)], F.last("_upto", ignorenulls=True).over(ranges).alias("_carried")
    )
    joined = local.join(carried, [local[c] == carried[f"_j{i}"] for i, c in enumerate(part)])
    return joined.select(*df.columns, F.coalesce("_found", "_carried").alias(name))
