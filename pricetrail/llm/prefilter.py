"""Sorting out rows before a join, and free column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # a map of 16 MB, however many values it stands for


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _bit(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BITS)) + 1


def value_map(values: DataFrame, column: str) -> DataFrame:
    """A bit for each value of ``column``, in at most 4,096 rows of 4 KB."""
    bits = values.select(_bit(F.col(column)).alias("bit"))
    return bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))


def possibly_in(rows: DataFrame, mapped: DataFrame, column: str, inside: bool = True) -> DataFrame:
    """The ``rows`` whose ``column`` may be among the values of ``mapped`` (of
    :func:`value_map`), or with ``inside=False`` those for which it is not.

    A row whose value is among them is always kept, others seldom while the values
    are far fewer than the bits; an exact join has to follow.
    """
    bucket, bits = unused_name(rows, "bucket"), unused_name(rows, "bits")
    place = F.bitmap_bit_position(_bit(F.col(column)))
    joined = rows.join(
        F.broadcast(mapped.select(F.col("bucket").alias(bucket), F.col("bits").alias(bits))), F.bitmap_bucket_number(_bit(F.col(column))) == F.col(bucket), "left"
    )
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))
    return joined.where(is_set if inside else ~is_set).select(*rows.columns)
