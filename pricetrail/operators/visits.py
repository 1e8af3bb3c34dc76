"""Guests' visits, and the prices that house and credit sales give away."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.prices import clean_price, price_differs
from pricetrail.operators.revenue import charged_lines, line_revenue, with_defaults
from pricetrail.operators.scan import cut_into_ranges, latest_value, ordered_scan
from pricetrail.settings import EXCLUDED_PAYMENT, HOUSE_TABLES

LONGEST_PAUSE = 90  # minutes


def table_visits(ledger: DataFrame, charges: DataFrame, longest_pause: int = LONGEST_PAUSE) -> DataFrame:
    """Visits of guests: a table's sales in time order, cut where more than
    ``longest_pause`` minutes pass without one.

    Distinct lines with a known table and time count, at any price.  A table is
    scanned in ranges, so that a place with few tables keeps many tasks busy.
    """
    lines = with_defaults(charged_lines(ledger, charges)).where("table_no IS NOT NULL AND sold_at IS NOT NULL")
    lines = lines.select("table_no", "sold_at", "line_id", "receipt_no", line_revenue().alias("revenue"))
    order = [F.col("sold_at"), F.col("line_id")]
    scanned = ordered_scan(cut_into_ranges(lines, ["table_no"], order), ["table_no"], order, carry=["sold_at"])
    pause = F.make_dt_interval(mins=F.lit(longest_pause))
    goes_on = F.coalesce(F.col("sold_at") <= F.col("_prev_sold_at") + pause, F.lit(False))
    started = latest_value(scanned, ["table_no"], order, F.when(~goes_on, F.col("sold_at")), "started_at")
    receipts = started.groupBy("table_no", "started_at", "receipt_no").agg(
        F.max("sold_at").alias("ended_at"), F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    return receipts.groupBy("table_no", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def house_and_credit_prices(ledger: DataFrame, tables: Sequence[int] = HOUSE_TABLES, payment: str = EXCLUDED_PAYMENT) -> DataFrame:
    """Each sale on a house table or by ``payment`` with the price that other
    guests last paid for the item, and since when they had paid it.

    All sales of an item are put in time order once.  The others' price changes are
    marked there, and each house sale takes the last change before it.
    """
    lines = ledger.where("item IS NOT NULL AND sold_at IS NOT NULL").dropDuplicates(["line_id"])
    is_house = F.coalesce(F.col("table_no").isin(*tables), F.lit(False)) | F.coalesce(F.col("payment") == payment, F.lit(False))
    sales = lines.select("line_id", "item", "sold_at", clean_price("price").alias("price"), is_house.alias("is_house"))
    order = [F.col("sold_at"), F.col("line_id")]
    ranges = cut_into_ranges(sales.where(F.col("is_house") | (F.col("price") > 0)), ["item"], order)
    regular = ordered_scan(ranges.where(~F.col("is_house")), ["item"], order, carry=["price"])
    changed = regular.where(price_differs(F.col("price"), F.col("_prev_price"))).select(*ranges.columns)
    change = F.when(~F.col("is_house"), F.struct("price", "sold_at"))
    found = latest_value(changed.union(ranges.where("is_house")), ["item"], order, change, "regular").where("is_house")
    since = F.col("regular.sold_at")
    return found.select(
        "line_id", "item", "sold_at", "price", F.col("regular.price").alias("regular_price"), since.alias("regular_since"),
        (F.col("sold_at") - since).cast("interval second").cast("long").alias("seconds_since"),
    )


# DuckDB SQL stating the same results, used by the tests.
TABLE_VISITS_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (l.line_id) l.table_no, l.sold_at, l.line_id, l.receipt_no,
    CASE WHEN l.price >= 0 AND NOT isnan(l.price) THEN l.price * coalesce(c.quantity, 1) * (100 - coalesce(c.discount_pct, 0)) / 100 END AS revenue
  FROM till_ledger l LEFT JOIN till_line_charges c USING (line_id) WHERE l.table_no IS NOT NULL AND l.sold_at IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN sold_at <= lag(sold_at) OVER w + INTERVAL 90 MINUTE THEN 0 ELSE 1 END AS starts
  FROM lines WINDOW w AS (PARTITION BY table_no ORDER BY sold_at, line_id)
), visits AS (SELECT *, sum(starts) OVER (PARTITION BY table_no ORDER BY sold_at, line_id) AS visit FROM marked)
SELECT table_no, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(DISTINCT receipt_no) AS receipts, count(*) AS lines,
  coalesce(sum(revenue), 0) AS revenue
FROM visits GROUP BY table_no, visit
"""

HOUSE_AND_CREDIT_PRICES_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, item, sold_at, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    coalesce(table_no IN (100, 200), false) OR coalesce(payment = 'Credit', false) AS house
  FROM till_ledger WHERE item IS NOT NULL AND sold_at IS NOT NULL
), regular AS (
  SELECT *, CASE WHEN price = lag(price) OVER w THEN NULL ELSE sold_at END AS changed
  FROM lines WHERE NOT house AND price > 0 WINDOW w AS (PARTITION BY item ORDER BY sold_at, line_id)
), sales AS (
  SELECT *, NULL AS changed FROM lines WHERE house UNION ALL SELECT * FROM regular
), found AS (
  SELECT *, last_value(CASE WHEN NOT house THEN price END IGNORE NULLS) OVER w AS regular_price,
    last_value(changed IGNORE NULLS) OVER w AS regular_since
  FROM sales WINDOW w AS (PARTITION BY item ORDER BY sold_at, line_id)
)
SELECT line_id, item, sold_at, price, regular_price, regular_since, date_diff('second', regular_since, sold_at) AS seconds_since
FROM found WHERE house
"""
