"""Money reports from the ledger's lines and their charges (quantity and
discount, one row per line)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.prices import clean_price, sale_date
from pricetrail.operators.stored import daily_prices


def charged_lines(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """Each distinct line once, with its quantity and discount (null when the
    line has no charges); NaN prices are null.

    Copies are dropped where the lines are sorted for the join, so a task holds no
    more than its part of that sort.
    """
    is_first = F.lag(F.lit(1)).over(Window.partitionBy("line_id").orderBy("line_id")).isNull()
    copies = ledger.select(
        "line_id", "receipt_no", "sold_at", "business_date", "item", clean_price("price").alias("price"), "table_no", is_first.alias("is_first")
    )
    lines = copies.where("is_first").drop("is_first")
    return lines.join(charges.select("line_id", "quantity", "discount_pct"), "line_id", "left")


def with_defaults(lines: DataFrame) -> DataFrame:
    """A line without a quantity is one unit, one without a discount had none."""
    return lines.fillna({"quantity": 1, "discount_pct": 0})


def _sum(value, condition=None):
    return F.coalesce(F.sum(value if condition is None else F.when(condition, value)), F.lit(0)).cast("double")


def _money() -> dict:
    """Sums over lines that have a price."""
    sold, value = F.col("price") >= 0, F.col("price") * F.col("quantity")
    return {
        "units": _sum(F.col("quantity"), sold).cast("long"),
        "revenue": _sum(value * (100 - F.col("discount_pct")) / 100, sold),
        "discounts": _sum(value * F.col("discount_pct") / 100, sold),
        "voided": _sum(-value, ~sold),
    }


def line_revenue() -> Column:
    """Money taken for a line; null for voids and lines without a price."""
    return F.when(F.col("price") >= 0, F.col("price") * F.col("quantity") * (100 - F.col("discount_pct")) / 100)


def daily_item_revenue(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """Units, revenue, discounts and voids per business date and item; a
    missing date or item is a group of its own."""
    lines = with_defaults(charged_lines(ledger, charges)).where(F.col("price").isNotNull())
    return lines.groupBy("business_date", "item").agg(*[total.alias(name) for name, total in _money().items()])


# Grouping columns of each level of the report, finest first.
LEVELS = {
    "day_item": ["month", "business_date", "item"],
    "month_item": ["month", "item"],
    "day": ["month", "business_date"],
    "item": ["item"],
    "month": ["month"],
    "total": [],
}


def revenue_subtotals(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """Revenue by month, day and item with every subtotal and the grand total.

    ``level`` names the columns a row is grouped by, which tells a group without a
    date or item from a subtotal.  One pass over the lines sums them per day and item,
    the finest level; the others are made of these rows.

    Receipts are counted once per group.  For this each line is marked as its
    receipt's first in each kind of group, and the marks are added up like money.  A
    receipt's lines in order of date and of item give all marks, as months follow dates.
    """
    lines = with_defaults(charged_lines(ledger, charges)).where(F.col("price").isNotNull())
    lines = lines.withColumn("month", F.trunc("business_date", "month")).repartition("receipt_no")
    receipt, every = Window.partitionBy("receipt_no"), ["month", "business_date", "item"]
    by_date = F.lag(F.struct(*every)).over(receipt.orderBy("business_date", "item"))
    by_item = F.lag(F.struct(*every)).over(receipt.orderBy("item", "business_date"))
    before = {level: by_item if level in ("item", "month_item") else by_date for level in LEVELS}
    first = {
        level: reduce(or_, [~F.col(c).eqNullSafe(before[level][c]) for c in columns], before[level].isNull()) for level, columns in LEVELS.items()
    }
    marked = lines.select("*", *[mark.cast("long").alias(f"first_{level}") for level, mark in first.items()])
    marks = [f"first_{level}" for level in LEVELS]
    cells = marked.groupBy("month", "business_date", "item").agg(
        *[total.alias(name) for name, total in _money().items()], *[F.sum(mark).alias(mark) for mark in marks]
    )
    code = {level: sum(4 >> i for i, c in enumerate(every) if c not in columns) for level, columns in LEVELS.items()}
    sums = cells.groupingSets([[F.col(c) for c in columns] for columns in LEVELS.values()], *[F.col(c) for c in every]).agg(
        F.grouping_id().alias("code"), *[F.sum(name).alias(name) for name in ("units", "revenue", "discounts", "voided", *marks)]
    )
    pick = lambda value: F.coalesce(*[F.when(F.col("code") == number, value(level)) for level, number in code.items()])
    return sums.where(F.col("units").isNotNull()).select(
        pick(F.lit).alias("level"), *every, pick(lambda level: F.col(f"first_{level}")).alias("receipts"), "units", "revenue", "discounts", "voided"
    )


def receipt_values(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """The money taken on each receipt that has a line with a price of 0 or more,
    under the least known business date of its lines."""
    lines = with_defaults(charged_lines(ledger, charges))
    values = lines.groupBy("receipt_no").agg(F.min("business_date").alias("business_date"), F.sum(line_revenue()).alias("value"))
    return values.where("business_date IS NOT NULL AND value IS NOT NULL")


SKETCH_SIZE = 2000  # ranks are off by about 0.2 percent at most


def daily_value_summaries(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per business date: its number of ``receipts`` and a quantile
    sketch of their values (``spread``), from which any period can be answered."""
    return receipt_values(ledger, charges).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("receipts"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("spread")
    )


def value_quantiles(summaries: DataFrame, period: Column, name: str) -> DataFrame:
    """Number, median and 90th percentile of receipt values per ``period`` of
    the business dates in ``summaries``, whose ledger is not read again."""
    merged = summaries.groupBy(period.alias(name)).agg(F.sum("receipts").alias("receipts"), F.kll_merge_agg_double("spread", SKETCH_SIZE).alias("spread"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("spread", F.lit(rank))
    return merged.select(name, "receipts", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def receipt_prices(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """Every line with its position on its receipt and the number of different
    discounts given on that receipt."""
    receipt = Window.partitionBy("receipt_no")
    order = receipt.orderBy(F.col("sold_at").asc_nulls_last(), "line_id")
    return charged_lines(ledger, charges).select(
        "receipt_no", F.row_number().over(order).alias("position"), "line_id", "item", "price", "quantity", "discount_pct",
        F.size(F.collect_set("discount_pct").over(receipt)).cast("long").alias("discount_rates"),
    )


def price_leakage(ledger: DataFrame, charges: DataFrame, history: DataFrame) -> DataFrame:
    """Per item and month the money lost to prices below the list price of the
    day and to discounts; voids and lines without either price are left out.

    The daily list prices are merged with the lines and never broadcast, as a few
    stored rows can stand for years of days.
    """
    last = ledger.agg(F.max(F.to_date("sold_at"))).scalar()
    listed = daily_prices(history.withColumn("price", clean_price("price")), last).select(
        "item", "price_date", F.col("price").alias("list_price")
    )
    lines = with_defaults(charged_lines(ledger, charges)).where(F.col("price") >= 0)
    found = lines.withColumn("price_date", sale_date("sold_at")).join(
        listed.where("list_price IS NOT NULL").hint("merge"), ["item", "price_date"]
    )
    below, quantity = F.col("price") < F.col("list_price"), F.col("quantity")
    return found.groupBy("item", F.trunc("price_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum(F.col("list_price") * quantity).alias("list_value"),
        F.count(F.when(below, 1)).alias("lines_below_list"),
        _sum((F.col("list_price") - F.col("price")) * quantity, below).alias("lost_below_list"),
        _sum(F.col("price") * quantity * F.col("discount_pct") / 100).alias("lost_to_discounts"),
    )


# DuckDB SQL stating the same results, used by the tests.
_LINES = """
WITH lines AS (
  SELECT DISTINCT ON (l.line_id) l.*, c.quantity, c.discount_pct FROM till_ledger l LEFT JOIN till_line_charges c USING (line_id)
), charged AS (
  SELECT * REPLACE (coalesce(quantity, 1) AS quantity, coalesce(discount_pct, 0) AS discount_pct) FROM lines
  WHERE price IS NOT NULL AND NOT isnan(price)
)"""

DAILY_ITEM_REVENUE_SQL = f"""{_LINES}
SELECT business_date, item, CAST(coalesce(sum(quantity) FILTER (price >= 0), 0) AS BIGINT) AS units,
  coalesce(sum(price * quantity * (100 - discount_pct) / 100) FILTER (price >= 0), 0) AS revenue,
  coalesce(sum(price * quantity * discount_pct / 100) FILTER (price >= 0), 0) AS discounts,
  coalesce(sum(-price * quantity) FILTER (price < 0), 0) AS voided
FROM charged GROUP BY ALL
"""

REVENUE_SUBTOTALS_SQL = f"""{_LINES}, m AS (SELECT *, CAST(date_trunc('month', business_date) AS DATE) AS month FROM charged)
SELECT CASE GROUPING(month, business_date, item) WHEN 7 THEN 'total' WHEN 3 THEN 'month' WHEN 1 THEN 'day'
    WHEN 6 THEN 'item' WHEN 2 THEN 'month_item' ELSE 'day_item' END AS level, month, business_date, item,
  count(DISTINCT receipt_no) AS receipts, CAST(coalesce(sum(quantity) FILTER (price >= 0), 0) AS BIGINT) AS units,
  coalesce(sum(price * quantity * (100 - discount_pct) / 100) FILTER (price >= 0), 0) AS revenue,
  coalesce(sum(price * quantity * discount_pct / 100) FILTER (price >= 0), 0) AS discounts,
  coalesce(sum(-price * quantity) FILTER (price < 0), 0) AS voided
FROM m GROUP BY GROUPING SETS ((), (month), (month, business_date), (item), (month, item), (month, business_date, item))
HAVING count(*) > 0
"""

PRICE_SERIES_PER_RECEIPT_SQL = f"""{_LINES}
SELECT receipt_no, CAST(row_number() OVER (PARTITION BY receipt_no ORDER BY sold_at NULLS LAST, line_id) AS INTEGER) AS position,
  line_id, item, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, quantity, discount_pct,
  d.discount_rates
FROM lines JOIN (SELECT receipt_no, count(DISTINCT discount_pct) AS discount_rates FROM lines GROUP BY 1) d USING (receipt_no)
"""

PRICE_LEAKAGE_SQL = f"""{_LINES}, priced AS (
  SELECT c.*, (SELECT struct_pack(p := h.price) FROM stored_price_history h
      WHERE h.item = c.item AND h.valid_from <= CAST(c.sold_at AS DATE) AND h.valid_to >= CAST(c.sold_at AS DATE)
      ORDER BY h.valid_from DESC, h.price NULLS LAST LIMIT 1).p AS list_price
  FROM charged c WHERE c.price >= 0
)
SELECT item, CAST(date_trunc('month', sold_at) AS DATE) AS month, count(*) AS lines, sum(list_price * quantity) AS list_value,
  count(*) FILTER (price < list_price) AS lines_below_list,
  coalesce(sum((list_price - price) * quantity) FILTER (price < list_price), 0) AS lost_below_list,
  sum(price * quantity * discount_pct / 100) AS lost_to_discounts
FROM priced WHERE list_price IS NOT NULL AND NOT isnan(list_price) GROUP BY ALL
"""
