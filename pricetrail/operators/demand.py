"""Demand for items: rolling sums, forecasts and items bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.operators.revenue import daily_item_revenue

PERIOD_DAYS = 28
LEVEL_DAYS = 56  # whole weeks before the forecast from which an item's level is taken
PROFILE_DAYS = 364  # whole weeks that give the weekdays' shares


def daily_units(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """Units sold per item and business date, where both are known."""
    days = daily_item_revenue(ledger, charges).where("item IS NOT NULL AND business_date IS NOT NULL")
    return days.select("item", F.col("business_date").alias("sale_date"), "units")


def rolling_item_units(ledger: DataFrame, charges: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Units per item over the last ``days`` calendar days and the ``days``
    before, for every day from the item's first sale to the ledger's last day."""
    units = daily_units(ledger, charges).checkpoint()
    last = ledger.agg(F.max("business_date")).scalar()
    spans = units.groupBy("item").agg(F.min("sale_date").alias("first"))
    every = spans.select("item", F.explode(F.sequence("first", last)).alias("sale_date"))
    by_day = Window.partitionBy("item").orderBy(F.unix_date("sale_date"))
    total = lambda begin, end: F.coalesce(F.sum("units").over(by_day.rangeBetween(begin, end)), F.lit(0))
    return every.join(units, ["item", "sale_date"], "left").select(
        "item", "sale_date", total(1 - days, 0).alias(f"units_{days}_days"), total(1 - 2 * days, -days).alias("units_before")
    )


def item_demand_forecast(ledger: DataFrame, charges: DataFrame, known_until: dt.date | Column | None = None, days: int = PERIOD_DAYS) -> DataFrame:
    """Expected units of each item on each of the ``days`` after
    ``known_until`` (by default ``days`` before the ledger's last business date),
    next to the units sold where the ledger holds that day.

    An item sells at its level of the last eight weeks, recent weeks counting more,
    times the weekday's share in all sales of the last year.  Only days up to
    ``known_until`` are used.
    """
    units = daily_units(ledger, charges).checkpoint()
    last = ledger.agg(F.max("business_date")).scalar()
    if known_until is None:
        until = F.date_sub(last, days)
    else:
        until = known_until if isinstance(known_until, Column) else F.lit(known_until).cast("date")
    age = F.datediff(until, "sale_date")
    known = units.where(age >= 0)
    # A day's weight halves every four weeks; days without sales weigh too.
    weight = lambda age: F.pow(F.lit(0.5), F.floor(age / 7) / 4)
    whole = sum(7 * 0.5 ** (week / 4) for week in range(LEVEL_DAYS // 7))
    recent = F.when(age < LEVEL_DAYS, F.col("units") * weight(age))
    levels = known.groupBy("item").agg((F.coalesce(F.sum(recent), F.lit(0.0)) / whole).alias("level"))
    weekday = F.weekday("sale_date")
    shares = known.where(age < PROFILE_DAYS).groupBy(weekday.alias("weekday")).agg(F.sum("units").alias("sold"))
    share = 7 * F.col("sold") / F.sum("sold").over(Window.partitionBy())
    profile = shares.select("weekday", share.alias("share"))  # seven rows at most
    ahead = levels.select("item", "level", F.explode(F.sequence(F.date_add(until, 1), F.date_add(until, days))).alias("sale_date"))
    expected = ahead.withColumn("weekday", weekday).join(F.broadcast(profile), "weekday", "left")
    sold = F.when(F.col("sale_date") <= last, F.coalesce("units", F.lit(0)))
    forecast = F.greatest(F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)), F.lit(0.0))
    return expected.join(units, ["item", "sale_date"], "left").select("item", "sale_date", forecast.alias("forecast"), sold.alias("units"))


def items_sold_together(ledger: DataFrame) -> DataFrame:
    """Every pair of items that share a receipt, with the number of receipts that
    hold both and either, and how far that is above chance (``lift``)."""
    on_receipts = ledger.where("item IS NOT NULL").select("receipt_no", "item").distinct().checkpoint()
    items = on_receipts.groupBy("item").agg(F.count(F.lit(1)).alias("receipts"))
    receipts = on_receipts.agg(F.count_distinct("receipt_no")).scalar()
    baskets = on_receipts.groupBy("receipt_no").agg(F.sort_array(F.collect_list("item")).alias("items")).where(F.size("items") > 1)
    # Pairs come item by item, so a long receipt is never one large array of pairs.
    each = baskets.select(F.posexplode("items").alias("at", "item_a"), "items")
    pairs = each.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("receipts_both"))
    named = lambda side: items.select(F.col("item").alias(f"item_{side}"), F.col("receipts").alias(f"receipts_{side}"))
    lift = F.col("receipts_both") * receipts / (F.col("receipts_a") * F.col("receipts_b"))
    return both.join(named("a"), "item_a").join(named("b"), "item_b").select(
        "item_a", "item_b", "receipts_both", "receipts_a", "receipts_b", lift.alias("lift")
    )


# DuckDB SQL stating the same results, used by the tests.
_UNITS = """
WITH lines AS (
  SELECT DISTINCT ON (l.line_id) l.item, l.business_date AS sale_date, CASE WHEN price >= 0 THEN coalesce(c.quantity, 1) ELSE 0 END AS quantity
  FROM till_ledger l LEFT JOIN till_line_charges c USING (line_id)
  WHERE price IS NOT NULL AND NOT isnan(price) AND item IS NOT NULL AND business_date IS NOT NULL
), units AS (SELECT item, sale_date, sum(quantity) AS units FROM lines GROUP BY ALL)"""

ROLLING_ITEM_UNITS_SQL = f"""{_UNITS}, days AS (
  SELECT item, CAST(unnest(generate_series(min(sale_date), (SELECT max(business_date) FROM till_ledger), INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM units GROUP BY item
)
SELECT d.item, d.sale_date,
  CAST(coalesce(sum(u.units) FILTER (u.sale_date > d.sale_date - 28), 0) AS BIGINT) AS units_28_days,
  CAST(coalesce(sum(u.units) FILTER (u.sale_date <= d.sale_date - 28), 0) AS BIGINT) AS units_before
FROM days d LEFT JOIN units u ON u.item = d.item AND u.sale_date BETWEEN d.sale_date - 55 AND d.sale_date GROUP BY ALL
"""

ITEMS_SOLD_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT receipt_no, item FROM till_ledger WHERE item IS NOT NULL),
n AS (SELECT item, count(*) AS receipts FROM b GROUP BY item)
SELECT x.item AS item_a, y.item AS item_b, count(*) AS receipts_both, a.receipts AS receipts_a, c.receipts AS receipts_b,
  count(*) * (SELECT count(DISTINCT receipt_no) FROM b) / (a.receipts * c.receipts) AS lift
FROM b x JOIN b y ON x.receipt_no = y.receipt_no AND x.item < y.item JOIN n a ON a.item = x.item JOIN n c ON c.item = y.item
GROUP BY x.item, y.item, a.receipts, c.receipts
"""
