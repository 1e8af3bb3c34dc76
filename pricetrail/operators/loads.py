"""Comparing two loads of the ledger row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.settings import checkpoint_root

_PART_BITS = 21  # sums of such parts hold up to 2^42 rows a day


def _row_parts(columns: list[str]) -> list[Column]:
    """Two 63-bit hashes of a whole row, in three parts each.  Nulls are marked,
    as hashing passes over them."""
    marks = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    hashes = [F.xxhash64(F.lit(seed), marks, *columns) for seed in (1, 2)]
    return [F.shiftrightunsigned(h, i * _PART_BITS).bitwiseAND(F.lit((1 << _PART_BITS) - 1)) for h in hashes for i in range(3)]


def day_digests(load: DataFrame, day: str = "business_date") -> DataFrame:
    """One row per day: its number of rows and a digest that equals another
    load's only if both hold the same rows, copies included.

    Digests are small and can be kept with a load, to compare it later.
    """
    parts = _row_parts(sorted(load.columns))
    return load.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.sum(part) for part in parts]).alias("digest"))


def load_differences(
    old: DataFrame, new: DataFrame, day: str = "business_date", old_digests: DataFrame | None = None, new_digests: DataFrame | None = None
) -> DataFrame:
    """Every distinct row whose number of copies differs between two loads of
    the same columns, with ``old_copies`` and ``new_copies``.

    Nulls equal nulls and NaN equals NaN.  Days are compared by their digests
    (:func:`day_digests`, made here unless given); only rows of days that differ are
    shuffled and compared, so equal loads cost one pass each.
    """
    checkpoint_root(old.sparkSession)
    before = (day_digests(old, day) if old_digests is None else old_digests).select(F.col(day).alias("_old_day"), F.struct("rows", "digest").alias("_old"))
    after = (day_digests(new, day) if new_digests is None else new_digests).select(F.col(day).alias("_new_day"), F.struct("rows", "digest").alias("_new"))
    both = before.join(after, F.col("_old_day").eqNullSafe(F.col("_new_day")), "full")
    changed = both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(F.coalesce("_old_day", "_new_day").alias("_day")).distinct().checkpoint()
    in_changed = lambda load: load.join(changed, F.col(day).eqNullSafe(F.col("_day")), "left_semi")
    count = lambda value: F.lit(value).cast("long")
    rows = in_changed(old).select(*old.columns, count(1).alias("old_copies"), count(0).alias("new_copies")).union(
        in_changed(new).select(*old.columns, count(0), count(1))
    )
    counted = rows.groupBy(*old.columns).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    return counted.where("old_copies <> new_copies")
