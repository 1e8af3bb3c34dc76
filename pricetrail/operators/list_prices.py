"""The list price in force, as runs without repeats, dips and overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.names import spelling_key
from pricetrail.functions.prices import clean_price
from pricetrail.operators.intervals import intervals_on_days, overlapping
from pricetrail.operators.stored import covering_rows, preference


def price_runs(history: DataFrame, keys: Sequence[str] = ("item",)) -> DataFrame:
    """Longest runs of covered days with one price in force: ``keys``,
    ``price``, ``valid_from`` and ``valid_to``.

    The price in force can only change where a stored row starts or has just
    ended, so it is looked up on those days alone, however long rows last.
    """
    rows = covering_rows(history).select(*keys, clean_price("price").alias("price"), "valid_from", "valid_to").distinct()
    edges = rows.select(*keys, F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("day")).distinct()
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    spans = edges.withColumn("last", F.date_sub(next_day, 1)).where("last IS NOT NULL")
    covered = intervals_on_days(spans, rows, keys).select(*keys, "day", "last", "interval.price", "interval.valid_from")
    forced = covered.groupBy(*keys, "day", "last").agg(F.max_by(F.struct("price"), preference()).alias("chosen"))
    order = Window.partitionBy(*keys).orderBy("day")
    before = F.lag(F.struct("last", F.col("chosen.price").alias("price"))).over(order)
    goes_on = (F.date_add(before["last"], 1) == F.col("day")) & before["price"].eqNullSafe(F.col("chosen.price"))
    marked = forced.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    numbered = marked.withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.max("chosen.price").alias("price"), F.min("day").alias("valid_from"), F.max("last").alias("valid_to")
    ).drop("run")


def repaired_history(history: DataFrame) -> DataFrame:
    """``history`` with one row per run of each type and item, so that a join
    by day finds one price.  Repairing the result again changes nothing."""
    runs = price_runs(history, ["type", "item"])
    return runs.select("item", "price", F.lit(0).alias("cost"), "valid_from", "valid_to", "type")


def price_conflicts(history: DataFrame) -> DataFrame:
    """Periods in which one product has two list prices, because its runs lie
    under several spellings of its name or under several types.

    Names are of one product if they are equal or share a non-empty spelling key.
    """
    names = history.select("item").distinct().select("item", spelling_key("item").alias("key")).checkpoint()
    # A name without letters and digits stands for itself.
    product = F.struct((F.col("key") != "").alias("is_key"), F.when(F.col("key") != "", F.col("key")).otherwise(F.col("item")).alias("name"))
    runs = repaired_history(history).where("price IS NOT NULL").join(names, "item").withColumn("product", product).drop("key", "cost")
    pairs = overlapping(runs.checkpoint(), ["product"], ["item", "type"])
    return pairs.where(F.col("one.price") != F.col("other.price")).select(
        F.col("one.item").alias("item_a"), F.col("one.type").alias("type_a"), F.col("other.item").alias("item_b"), F.col("other.type").alias("type_b"),
        F.greatest("one.valid_from", "other.valid_from").alias("first_day"), F.least("one.valid_to", "other.valid_to").alias("last_day"),
        F.col("one.price").alias("price_a"), F.col("other.price").alias("price_b"),
    )


def price_change_impact(history: DataFrame, ledger: DataFrame, days: int = 28) -> DataFrame:
    """For every change of an item's list price from one day to the next, the
    item's sales in the ``days`` before it and in as many from it on."""
    before = F.lag(F.struct("price", "valid_to")).over(Window.partitionBy("item").orderBy("valid_from"))
    changes = (
        price_runs(history)
        .select("item", F.col("valid_from").alias("change_date"), before.alias("before"), F.col("price").alias("new_price"))
        .where((F.date_add("before.valid_to", 1) == F.col("change_date")) & (F.col("before.price") != F.col("new_price")))
        .select("item", "change_date", F.col("before.price").alias("old_price"), "new_price")
    )
    sold = ledger.where(F.col("sold_at").isNotNull()).select("line_id", "item", F.to_date("sold_at").alias("day")).distinct()
    daily = sold.groupBy("item", "day").agg(F.count(F.lit(1)).alias("sales"))
    near = changes.select("*", F.explode(F.sequence(F.date_sub("change_date", days), F.date_add("change_date", days - 1))).alias("day"))
    earlier = F.col("day") < F.col("change_date")
    return near.join(daily, ["item", "day"], "left").groupBy("item", "change_date", "old_price", "new_price").agg(
        F.coalesce(F.sum(F.when(earlier, F.col("sales"))), F.lit(0)).alias("sales_before"),
        F.coalesce(F.sum(F.when(~earlier, F.col("sales"))), F.lit(0)).alias("sales_after"),
    )


# DuckDB SQL stating the same results day by day, used by the tests.
_LISTED = """
WITH days AS (
  SELECT {keys}, CAST(unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS DATE) AS day, valid_from,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM (SELECT * REPLACE (least(valid_to, DATE '2027-12-31') AS valid_to) FROM stored_price_history) WHERE valid_to >= valid_from
), listed AS (
  SELECT {keys}, day, price FROM days
  QUALIFY row_number() OVER (PARTITION BY {keys}, day ORDER BY valid_from DESC, price NULLS LAST) = 1
)"""

PRICE_CHANGE_IMPACT_SQL = f"""{_LISTED.format(keys="item")}, changes AS (
  SELECT n.item, n.day AS change_date, o.price AS old_price, n.price AS new_price
  FROM listed n JOIN listed o ON o.item = n.item AND o.day = n.day - 1 WHERE n.price <> o.price
), sold AS (SELECT DISTINCT line_id, item, CAST(sold_at AS DATE) AS day FROM till_ledger WHERE sold_at IS NOT NULL)
SELECT c.*, count(s.line_id) FILTER (s.day < c.change_date) AS sales_before,
  count(s.line_id) FILTER (s.day >= c.change_date) AS sales_after
FROM changes c LEFT JOIN sold s ON s.item = c.item AND s.day BETWEEN c.change_date - 28 AND c.change_date + 27
GROUP BY ALL
"""

STORED_HISTORY_REPAIR_SQL = f"""{_LISTED.format(keys="type, item")}, marked AS (
  SELECT *, CASE WHEN lag(day) OVER w = day - 1 AND lag(price) OVER w IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS starts
  FROM listed WINDOW w AS (PARTITION BY type, item ORDER BY day)
), runs AS (SELECT *, sum(starts) OVER (PARTITION BY type, item ORDER BY day) AS run FROM marked)
SELECT item, max(price) AS price, 0 AS cost, min(day) AS valid_from,
  CASE WHEN max(day) = DATE '2027-12-31' THEN DATE '2099-12-31' ELSE max(day) END AS valid_to, type
FROM runs GROUP BY type, item, run
"""
