"""Gap-filled daily price series behind the price chart.

For each item the change rows (after the exclusions) give one modal price per
sale date.  Instead of joining every item to every calendar day and filling
forward with a window over items x days, the modal days are turned into
validity intervals (a day's price holds until the next priced day) and each
interval is expanded into its days.  The only per-item window runs over the
priced days, whose number is bounded by the calendar span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.prices import sale_date
from pricetrail.operators.changes import change_events
from pricetrail.operators.filters import containing, excluding, for_item
from pricetrail.settings import EXCLUDED_PAYMENT, HOUSE_TABLES


def spine_bounds(ledger: DataFrame) -> tuple[Column, Column]:
    """Least and greatest non-null business dates of the whole ledger, read in
    one pass."""
    ends = ledger.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi")).first()
    return F.lit(ends["lo"]).cast("date"), F.lit(ends["hi"]).cast("date")


def daily_mode(changes: DataFrame, keys: Sequence[str] = ("item",)) -> DataFrame:
    """Most frequent price per key and sale date among the given rows, ties to
    the lowest price; null when the day has only missing prices."""
    return (
        changes.where(F.col("sold_at").isNotNull())
        .groupBy(*keys, sale_date("sold_at").alias("sale_date"))
        .agg(F.mode("price", deterministic=True).alias("price"))
    )


def fill_days(
    items: DataFrame, day_prices: DataFrame, lo: Column, hi: Column, keys: Sequence[str] = ("item",)
) -> DataFrame:
    """One row per key of ``items`` and day in ``[lo, hi]``: the day's price,
    else the latest earlier non-null day price, null before the first.

    ``day_prices`` holds ``keys``, ``sale_date`` and ``price``; days outside
    ``[lo, hi]`` are ignored, as is a null day price.
    """
    priced = day_prices.where(
        F.col("price").isNotNull() & (F.col("sale_date") >= lo) & (F.col("sale_date") <= hi)
    )
    w = Window.partitionBy(*keys).orderBy("sale_date")
    runs = priced.select(
        *keys,
        "price",
        F.col("sale_date").alias("start"),
        F.coalesce(F.date_sub(F.lead("sale_date").over(w), 1), hi).alias("end"),
    )
    firsts = priced.groupBy(*keys).agg(F.min("sale_date").alias("first_day"))
    leading = (
        items.select(*keys)
        .join(firsts, list(keys), "left")
        .select(
            *keys,
            F.lit(None).cast("double").alias("price"),
            lo.alias("start"),
            F.coalesce(F.date_sub("first_day", 1), hi).alias("end"),
        )
        .where(F.col("start") <= F.col("end"))
    )
    intervals = runs.unionByName(leading)
    return intervals.select(
        *keys, F.explode(F.sequence("start", "end")).alias("sale_date"), "price"
    )


def _kept_changes(sales: DataFrame, tables: Sequence[int], payment: str) -> DataFrame:
    return change_events(excluding(sales, tables, payment))


def daily_price_series(
    ledger: DataFrame,
    item: str,
    tables: Sequence[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Gap-filled daily series of one item over the ledger's business-date span."""
    lo, hi = spine_bounds(ledger)
    sales = for_item(ledger, item).where(F.col("item").isNotNull())
    modes = daily_mode(_kept_changes(sales, tables, payment))
    items = ledger.sparkSession.createDataFrame([(item,)], "item string")
    return fill_days(items, modes, lo, hi).select("sale_date", "price")


def item_price_report(
    ledger: DataFrame,
    token: str,
    tables: Sequence[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Gap-filled daily series of every item containing ``token``."""
    return series_from_changes(ledger, token, _kept_changes(containing(ledger, token), tables, payment))


def series_from_changes(ledger: DataFrame, token: str, changes: DataFrame) -> DataFrame:
    """The same from change rows found before."""
    lo, hi = spine_bounds(ledger)
    items = containing(ledger, token).select("item").distinct()
    return fill_days(items, daily_mode(changes), lo, hi).select("item", "sale_date", "price")


_CHANGES = """
WITH s AS (
  SELECT item, sold_at, line_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM till_ledger
  WHERE item IS NOT NULL AND {where}
    AND (table_no IS NULL OR table_no NOT IN (100, 200)) AND (payment IS NULL OR payment <> 'Credit')
), o AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id NULLS LAST, price NULLS LAST)
), c AS (
  SELECT * FROM o WHERE rn = 1 OR prev IS NULL OR price IS NULL OR price <> prev
), cnt AS (
  SELECT item, CAST(sold_at AS DATE) AS sale_date, price, count(*) AS n
  FROM c WHERE sold_at IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), m AS (
  SELECT item, sale_date, price FROM (
    SELECT *, row_number() OVER (PARTITION BY item, sale_date ORDER BY n DESC, price) AS k FROM cnt
  ) WHERE k = 1
), days AS (
  SELECT CAST(unnest(generate_series(
           (SELECT min(business_date) FROM till_ledger),
           (SELECT max(business_date) FROM till_ledger), INTERVAL 1 DAY)) AS DATE) AS sale_date
), items AS (
  SELECT DISTINCT item FROM till_ledger WHERE item IS NOT NULL AND {where}
), grid AS (
  SELECT i.item, d.sale_date, m.price FROM items i CROSS JOIN days d
  LEFT JOIN m ON m.item = i.item AND m.sale_date = d.sale_date
)
"""

# DuckDB SQL stating the same results, used by the tests, over a view ``till_ledger``.
ITEM_PRICE_REPORT_SQL = _CHANGES.format(where="contains(item, 'Btl')") + """
SELECT item, sale_date,
       last_value(price IGNORE NULLS) OVER (PARTITION BY item ORDER BY sale_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM grid
"""

DAILY_PRICE_SERIES_SQL = _CHANGES.format(where="item = 'House Lager Btl 33cl'") + """
SELECT sale_date,
       last_value(price IGNORE NULLS) OVER (PARTITION BY item ORDER BY sale_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM grid
"""
