"""Joins of days with intervals, and of intervals with each other.

Days are the leaves of a binary tree.  An interval is split into the few largest
nodes that make it up, a day lies under one node of each level, and the two meet
at exactly one node.  So no pair is found twice or thrown away, and the work grows
with the rows (times the levels) and the pairs found, however long intervals are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _node(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.alias("number"))


def intervals_on_days(
    days: DataFrame, intervals: DataFrame, keys: Sequence[str], day: str = "day", first: str = "valid_from", last: str = "valid_to"
) -> DataFrame:
    """Each row of ``days`` with each row of ``intervals`` that has the same
    ``keys`` and holds its ``day`` (``first`` and ``last`` included).

    The interval's columns other than ``keys`` come as a struct ``interval``.  Rows
    with a null key or day match nothing.
    """
    number = F.unix_date(day)
    low, high = days.agg(F.min(number), F.max(number)).first()
    low, high = low or 0, high or 0
    levels = (high - low + 1).bit_length()
    at = number - low
    under = days.where(F.col(day).isNotNull()).withColumn("_node", F.explode(F.array(*[_node(k, F.shiftright(at, k)) for k in range(levels)])))
    # Only the part between the first and the last day asked for matters.
    begin, end = F.greatest(F.unix_date(first) - low, F.lit(0)), F.least(F.unix_date(last) - low, F.lit(high - low)) + 1
    nodes = []
    for k in range(levels):
        left, right = F.shiftright(begin + (1 << k) - 1, k), F.shiftright(end, k)
        nodes.append(F.when((left < right) & (left % 2 == 1), _node(k, left)))
        nodes.append(F.when((left < right) & (right % 2 == 1), _node(k, right - 1)))
    rest = [c for c in intervals.columns if c not in keys]
    split = intervals.select(*keys, F.struct(*rest).alias("interval"), F.explode(F.array_compact(F.array(*nodes))).alias("_node"))
    return under.join(split, [*keys, "_node"]).drop("_node")


def overlapping(rows: DataFrame, keys: Sequence[str], identity: Sequence[str], first: str = "valid_from", last: str = "valid_to") -> DataFrame:
    """Every pair of ``rows`` with the same ``keys`` that share a day, once.

    Gives ``keys`` and the two rows' other columns as structs ``one`` and ``other``,
    where ``one`` has the lesser ``identity``; these columns tell any two rows apart.
    """
    rest = [c for c in rows.columns if c not in keys]
    starts = rows.select(*keys, F.struct(*rest).alias("later"), F.col(first).alias("_day"))
    found = intervals_on_days(starts, rows, keys, "_day", first, last)
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in identity])
    # Two rows that share a day meet where the later one starts.
    same_start = F.col(f"interval.{first}") == F.col("_day")
    pairs = found.where(~same_start | (order("interval") < order("later")))
    in_order = order("interval") < order("later")
    return pairs.select(
        *keys,
        F.when(in_order, F.col("interval")).otherwise(F.col("later")).alias("one"),
        F.when(in_order, F.col("later")).otherwise(F.col("interval")).alias("other"),
    )
