"""Global row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id() = partition index << 33 | row index


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1-based row numbers in a global ``order`` (which must be total).

    The rows are range-partitioned and sorted, materialised once with a
    reliable checkpoint (so both passes below see the same partitions), and
    numbered as the count of rows in earlier partitions plus the index within
    the partition.  Only one row per partition reaches the small offset table,
    so no task ever holds more than one range of the data.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select("*", F.monotonically_increasing_id().alias("_mid")).checkpoint()
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition of the range exchange: its size is bounded by the
    # partition count, not by the data.
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    index = F.col("_mid") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + index + 1).alias(name)
    )
