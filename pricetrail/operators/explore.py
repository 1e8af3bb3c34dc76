"""Counts, rankings and summaries of the ledger for drill-downs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.prices import clean_price, is_price, sale_date
from pricetrail.operators.changes import flag_changes
from pricetrail.operators.filters import containing, exclusion_flags, excluding, on_day
from pricetrail.operators.numbering import number_rows
from pricetrail.settings import EXCLUDED_PAYMENT, HOUSE_TABLES


def item_counts(sales: DataFrame) -> DataFrame:
    """Rows per non-null item name (rows, not quantity or revenue)."""
    return (
        sales.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("sales"))
    )


def top_items(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most sold items, ties broken by name; ``rank`` is 1-based.

    The limit is planned as a distributed top-k (each partition keeps k rows)
    after a map-side combined count.
    """
    top = item_counts(sales).orderBy(F.desc("sales"), F.asc("item")).limit(k)
    w = Window.orderBy(F.desc("sales"), F.asc("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "sales")


def top_items_on_day(sales: DataFrame, day: dt.date | str, k: int = 50) -> DataFrame:
    """The ``k`` most sold items of one business day."""
    return top_items(on_day(sales, day), k)


def top_items_per_day(sales: DataFrame, k: int = 50) -> DataFrame:
    """For every business day, its ``k`` most sold items.

    The rank filter lets Spark keep only the top rows per day in each task
    before the shuffle (window group limit).
    """
    counts = (
        sales.where(F.col("item").isNotNull() & F.col("business_date").isNotNull())
        .groupBy("business_date", "item")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    w = Window.partitionBy("business_date").orderBy(F.desc("sales"), F.asc("item"))
    ranked = counts.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "business_date", F.col("rank").cast("int").alias("rank"), "item", "sales"
    )


def item_day_counts(sales: DataFrame) -> DataFrame:
    """Per item and business day: rows, rows with a price, distinct prices.

    Counted in two map-side combined steps (per price, then per day) instead
    of a distinct aggregate over the raw rows.
    """
    per_price = (
        sales.where(F.col("item").isNotNull() & F.col("business_date").isNotNull())
        .select("item", "business_date", clean_price("price").alias("p"))
        .groupBy("item", "business_date", "p")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_price.groupBy("item", "business_date").agg(
        F.sum("n").cast("long").alias("sales"),
        F.sum(F.when(F.col("p").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias(
            "priced_sales"
        ),
        F.count("p").alias("distinct_prices"),
    )


def item_price_summary(sales: DataFrame) -> DataFrame:
    """Per item: sales, sale period, price range, distinct prices and the
    number of price changes in sale order (no exclusions)."""
    flagged = flag_changes(sales)
    changes = F.when(F.col("changed"), 1).otherwise(0) + F.when(
        F.col("price").isNull(), F.col("copies") - 1
    ).otherwise(0)
    per_price = flagged.groupBy("item", "price").agg(
        F.sum("copies").alias("n"),
        F.min("sold_at").alias("lo"),
        F.max("sold_at").alias("hi"),
        F.sum(changes).alias("c"),
    )
    return per_price.groupBy("item").agg(
        F.sum("n").cast("long").alias("sales"),
        F.min("lo").alias("first_sold_at"),
        F.max("hi").alias("last_sold_at"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("price").alias("distinct_prices"),
        F.sum("c").cast("long").alias("price_changes"),
    )


def matching_items(sales: DataFrame, token: str) -> DataFrame:
    """Distinct items containing ``token`` in order of first appearance
    (least ``line_id``), numbered without a single-task sort."""
    firsts = (
        containing(sales, token)
        .groupBy("item")
        .agg(F.min("line_id").alias("first_line_id"))
    )
    numbered = number_rows(firsts, [F.asc_nulls_last("first_line_id"), F.asc("item")])
    return numbered.select("position", "item", "first_line_id")


def exclusion_summary(
    sales: DataFrame,
    token: str,
    tables: Sequence[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Per token item: sales, rows on house tables, rows paid by the excluded
    payment, and rows the exclusions keep."""
    house, paid = exclusion_flags(tables, payment)
    one = F.lit(1)
    return (
        containing(sales, token)
        .groupBy("item")
        .agg(
            F.count(one).alias("sales"),
            F.count(F.when(house, one)).alias("house_table_rows"),
            F.count(F.when(paid, one)).alias("credit_rows"),
            F.count(F.when(~house & ~paid, one)).alias("kept_rows"),
        )
    )


def daily_modal_price(sales: DataFrame) -> DataFrame:
    """Most frequent price per item and sale date over all sales (ties to the
    lowest price), with the day's row count."""
    rows = sales.where(F.col("item").isNotNull() & F.col("sold_at").isNotNull())
    return rows.groupBy("item", sale_date("sold_at").alias("sale_date")).agg(
        F.mode(clean_price("price"), deterministic=True).alias("price"),
        F.count(F.lit(1)).alias("sales"),
    )


def day_price_counts(
    sales: DataFrame,
    token: str,
    tables: Sequence[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Sales per item, sale date and exact price after the exclusions."""
    rows = excluding(containing(sales, token), tables, payment).where(
        F.col("sold_at").isNotNull() & is_price("price")
    )
    return rows.groupBy("item", sale_date("sold_at").alias("sale_date"), "price").agg(
        F.count(F.lit(1)).alias("sales")
    )


def price_column_name(price: float) -> str:
    """Column name of a price in the pivot, e.g. 90.0 -> ``p_90_0``."""
    text = repr(float(price)).replace("-", "m").replace(".", "_").replace("+", "")
    return f"p_{text}"


def day_price_pivot(
    sales: DataFrame,
    item: str,
    tables: Sequence[int] = HOUSE_TABLES,
    payment: str = EXCLUDED_PAYMENT,
) -> DataFrame:
    """Day by price count matrix of one item after the exclusions: one row
    per sale date, one ``bigint`` column per distinct price (ascending), zeros
    in empty cells.  The price list is the only thing brought to the driver:
    it names the columns.  :func:`day_price_counts` is the long form."""
    rows = excluding(sales.where(F.col("item") == F.lit(item)), tables, payment).where(
        F.col("sold_at").isNotNull() & is_price("price")
    )
    values = sorted(r[0] for r in rows.select("price").distinct().collect())
    counts = rows.groupBy(sale_date("sold_at").alias("sale_date"), "price").agg(
        F.count(F.lit(1)).alias("n")
    )
    wide = counts.groupBy("sale_date").pivot("price", values).agg(F.first("n"))
    return wide.select(
        "sale_date",
        *[
            F.coalesce(F.col(f"`{wide.columns[i + 1]}`"), F.lit(0)).cast("long").alias(
                price_column_name(v)
            )
            for i, v in enumerate(values)
        ],
    )


def date_bounds(sales: DataFrame) -> DataFrame:
    """One row: the least sale time, the least and greatest business dates and
    the start date every history is backdated to."""
    return sales.agg(
        F.min("sold_at").alias("first_sold_at"),
        F.min("business_date").alias("first_business_date"),
        F.max("business_date").alias("last_business_date"),
    ).select("*", F.to_date("first_sold_at").alias("start_date"))


def date_spine(sales: DataFrame) -> DataFrame:
    """Every day from the least to the greatest business date, with its row
    count (0 on days without sales).  The spine is bounded by the calendar,
    not by the data: one row per day."""
    per_day = (
        sales.where(F.col("business_date").isNotNull())
        .groupBy(F.col("business_date").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = per_day.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("sale_date")
    )
    return days.join(per_day, "sale_date", "left").select(
        "sale_date", F.coalesce("n", F.lit(0)).cast("long").alias("sales")
    )


# DuckDB SQL stating the same results, used by the tests, over a view ``till_ledger``.
ITEM_COUNTS_SQL = """
SELECT item, count(*) AS sales FROM till_ledger WHERE item IS NOT NULL GROUP BY item
"""

TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item) AS INTEGER) AS rank, item, count(*) AS sales
FROM till_ledger WHERE item IS NOT NULL GROUP BY item ORDER BY rank LIMIT 20
"""

TOP_ITEMS_ON_DAY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item) AS INTEGER) AS rank, item, count(*) AS sales
FROM till_ledger WHERE item IS NOT NULL AND business_date = DATE '2023-05-06'
GROUP BY item ORDER BY rank LIMIT 50
"""

TOP_ITEMS_PER_DAY_SQL = """
SELECT business_date, rank, item, sales FROM (
  SELECT business_date, item, count(*) AS sales,
         CAST(row_number() OVER (PARTITION BY business_date ORDER BY count(*) DESC, item) AS INTEGER) AS rank
  FROM till_ledger WHERE item IS NOT NULL AND business_date IS NOT NULL GROUP BY business_date, item
) WHERE rank <= 50
"""

ITEM_DAY_COUNTS_SQL = """
SELECT item, business_date, count(*) AS sales,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS priced_sales,
       count(DISTINCT price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS distinct_prices
FROM till_ledger WHERE item IS NOT NULL AND business_date IS NOT NULL GROUP BY item, business_date
"""

MATCHING_ITEMS_SQL = """
SELECT row_number() OVER (ORDER BY min(line_id), item) AS position, item, min(line_id) AS first_line_id
FROM till_ledger WHERE item IS NOT NULL AND contains(item, 'Btl') GROUP BY item
"""

_KEEP = (
    "(table_no IS NULL OR table_no NOT IN (100, 200)) "
    "AND (payment IS NULL OR payment <> 'Credit')"
)

EXCLUSION_SUMMARY_SQL = f"""
SELECT item, count(*) AS sales,
       count(*) FILTER (WHERE table_no IN (100, 200)) AS house_table_rows,
       count(*) FILTER (WHERE payment = 'Credit') AS credit_rows,
       count(*) FILTER (WHERE {_KEEP}) AS kept_rows
FROM till_ledger WHERE item IS NOT NULL AND contains(item, 'Btl') GROUP BY item
"""

DAILY_MODAL_PRICE_SQL = """
WITH r AS (
  SELECT item, CAST(sold_at AS DATE) AS sale_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM till_ledger WHERE item IS NOT NULL AND sold_at IS NOT NULL
), c AS (
  SELECT item, sale_date, price, count(*) AS n FROM r WHERE price IS NOT NULL GROUP BY ALL
), m AS (
  SELECT item, sale_date, price FROM (
    SELECT *, row_number() OVER (PARTITION BY item, sale_date ORDER BY n DESC, price) AS k FROM c
  ) WHERE k = 1
)
SELECT d.item, d.sale_date, m.price, d.sales
FROM (SELECT item, sale_date, count(*) AS sales FROM r GROUP BY ALL) d
LEFT JOIN m ON d.item = m.item AND d.sale_date = m.sale_date
"""

DAY_PRICE_COUNTS_SQL = f"""
SELECT item, CAST(sold_at AS DATE) AS sale_date, price, count(*) AS sales
FROM till_ledger
WHERE item IS NOT NULL AND contains(item, 'Btl') AND {_KEEP}
  AND sold_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY ALL
"""

DATE_BOUNDS_SQL = """
SELECT min(sold_at) AS first_sold_at, min(business_date) AS first_business_date,
       max(business_date) AS last_business_date, CAST(min(sold_at) AS DATE) AS start_date
FROM till_ledger
"""

DATE_SPINE_SQL = """
WITH d AS (SELECT business_date, count(*) AS n FROM till_ledger WHERE business_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM d)
SELECT s.sale_date, coalesce(d.n, 0) AS sales FROM s LEFT JOIN d ON d.business_date = s.sale_date
"""

ITEM_PRICE_SUMMARY_SQL = """
WITH s AS (
  SELECT item, sold_at, line_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM till_ledger WHERE item IS NOT NULL
), o AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id NULLS LAST, price NULLS LAST)
)
SELECT item, count(*) AS sales, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS distinct_prices,
       count(*) FILTER (WHERE rn = 1 OR prev IS NULL OR price IS NULL OR price <> prev) AS price_changes
FROM o GROUP BY item
"""
