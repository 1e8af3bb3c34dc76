"""Price and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_price(col: str | Column = "price") -> Column:
    """The price with NaN turned into null.

    Spark treats ``NaN = NaN`` as true, while a missing price must differ from
    every price, itself included; mapping NaN to null first gives both missing
    forms the same behaviour.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def price_differs(current: Column, previous: Column) -> Column:
    """True when ``current`` differs from ``previous``.

    A null on either side differs from everything (also from another null), and
    a missing previous value (the first sale) counts as a difference.
    """
    return F.coalesce(current != previous, F.lit(True))


def is_price(col: str | Column = "price") -> Column:
    """True for a present price: neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def sale_date(col: str | Column = "sold_at") -> Column:
    """Calendar date of a sale time (no time zone is involved)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def epoch_day(col: str | Column = "sold_at") -> Column:
    """Days since 1970-01-01 of a ``timestamp_ntz`` or ``date``; zone-free."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))


def epoch_seconds(col: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz``, computed from its
    calendar fields so no session time zone (or daylight saving) applies."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        epoch_day(c).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.floor(F.second(c)).cast("long")
    )
