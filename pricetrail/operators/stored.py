"""Operators over a stored price history table (item, price, cost,
valid_from, valid_to, type), such as one written by an earlier run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.prices import clean_price, price_differs, sale_date
from pricetrail.operators.changes import change_events
from pricetrail.operators.filters import containing
from pricetrail.operators.history import history_from_changes, price_history, start_date
from pricetrail.operators.scan import cut_into_ranges, ordered_scan
from pricetrail.settings import OPEN_END


def covering_rows(history: DataFrame) -> DataFrame:
    """Rows that can cover a day: a known ``valid_from`` not after ``valid_to``.
    A same-day dip (``valid_to < valid_from``) covers nothing."""
    return history.where(
        F.col("valid_from").isNotNull() & (F.col("valid_to") >= F.col("valid_from"))
    )


def preference() -> Column:
    """Among rows covering one day: latest ``valid_from``, then lowest price,
    a missing price last."""
    price = clean_price("price")
    return F.struct(F.col("valid_from"), price.isNotNull(), F.coalesce(-price, F.lit(0.0)))


def price_on_day(history: DataFrame, day: dt.date | str) -> DataFrame:
    """Snapshot: the price in force for each item on ``day``."""
    d = F.lit(day).cast("date")
    rows = covering_rows(history).where((F.col("valid_from") <= d) & (F.col("valid_to") >= d))
    best = rows.groupBy("item").agg(
        F.max_by(F.struct("price", "valid_from", "valid_to"), preference()).alias("b")
    )
    return best.select("item", "b.price", "b.valid_from", "b.valid_to")


def daily_prices(history: DataFrame, last_day: dt.date | str | Column) -> DataFrame:
    """The price in force for each item on each covered day up to ``last_day``.

    Each covering row is expanded into its days (capped at ``last_day``), and
    where rows overlap the preferred one wins; the expansion is proportional to
    the output, and the choice is a map-side combined aggregate.  The rows are dealt
    out first, as a history that fits one task can grow a thousandfold here.
    """
    last = last_day if isinstance(last_day, Column) else F.lit(last_day).cast("date")
    tasks = history.sparkSession.sparkContext.defaultParallelism
    rows = covering_rows(history).where(F.col("valid_from") <= last).repartition(tasks)
    days = rows.select(
        "item",
        "price",
        "valid_from",
        F.explode(F.sequence("valid_from", F.least("valid_to", last))).alias("price_date"),
    )
    best = days.groupBy("item", "price_date").agg(
        F.max_by(F.struct("price", "valid_from"), preference()).alias("b")
    )
    return best.select("item", "price_date", "b.price", "b.valid_from")


def off_list_sales(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Sales charged at a price other than the stored price in force that day.

    The stored history is expanded to daily prices up to the last sale date and
    joined to the sales on (item, date).  Both sides are sorted and merged: a few
    stored rows can stand for years of days, so the prices are never broadcast.
    """
    sales = ledger.where(F.col("item").isNotNull() & F.col("sold_at").isNotNull()).select(
        "line_id", "item", "sold_at", "price", sale_date("sold_at").alias("price_date")
    )
    last = ledger.agg(F.max(F.to_date("sold_at"))).scalar()
    listed = daily_prices(history, last).select(
        "item", "price_date", F.col("price").alias("list_price")
    )
    joined = sales.join(listed.hint("merge"), ["item", "price_date"])
    differs = price_differs(clean_price("price"), F.col("list_price"))
    ratio = F.when(
        F.col("price").isNotNull()
        & F.col("list_price").isNotNull()
        & (F.col("list_price") != 0),
        F.col("price") / F.col("list_price"),
    )
    return joined.where(differs).select(
        "line_id", "item", "sold_at", "price", "list_price", ratio.alias("ratio")
    )


def history_drift(
    history: DataFrame,
    ledger: DataFrame,
    token: str,
    cutoff: dt.date | str,
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """Multiset difference of stored and rebuilt (item, price, valid_from,
    valid_to) rows, the rebuilt history using sales up to ``cutoff``.

    Both sides are counted per tuple in one union and one aggregate, which
    treats nulls as equal and needs no join.
    """
    start = start_date(ledger)
    upto = ledger.where(
        F.col("sold_at").isNotNull() & (F.to_date("sold_at") <= F.lit(cutoff).cast("date"))
    )
    rebuilt = price_history(upto, token, start=start, open_end=open_end)
    cols = ["item", "price", "valid_from", "valid_to"]
    both = history.select(*cols, F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
        rebuilt.select(*cols, F.lit(0).alias("s"), F.lit(1).alias("r"))
    )
    counted = both.groupBy(*cols).agg(
        F.sum("s").cast("long").alias("stored_rows"), F.sum("r").cast("long").alias("rebuilt_rows")
    )
    return counted.where(F.col("stored_rows") != F.col("rebuilt_rows"))


def history_checks(history: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Per item: rows, repeats, inverted runs, open runs, null prices, first
    ``valid_from`` and broken links between consecutive distinct runs."""
    counts = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("n"))
    # Broken links: consecutive distinct runs (by valid_from, valid_to, price
    # nulls first) where a run does not start the day after the previous ends.
    linked = counts.where(F.col("valid_from").isNotNull()).select(
        "item",
        "valid_from",
        "valid_to",
        "price",
    )
    order = [F.col("valid_from").asc(), F.col("valid_to").asc(), F.col("price").asc_nulls_first()]
    scanned = ordered_scan(cut_into_ranges(linked, ["item"], order), ["item"], order, carry=["valid_to"])
    broken = scanned.where(
        F.col("_has_prev")
        & ~F.coalesce(
            F.col("valid_from") == F.date_add("_prev_valid_to", 1), F.lit(False)
        )
    )
    breaks = broken.groupBy("item").agg(F.count(F.lit(1)).alias("broken_links"))
    one = F.lit(1)
    per_item = counts.groupBy("item").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(one)).cast("long").alias("repeated_rows"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), one)).alias("inverted_rows"),
        F.count(F.when(F.col("valid_to") == F.lit(open_end), one)).alias("open_rows"),
        F.count(F.when(F.col("price").isNull(), one)).alias("null_prices"),
        F.min("valid_from").alias("first_valid_from"),
    )
    return per_item.join(breaks, "item", "left").select(
        "item",
        "rows",
        "repeated_rows",
        "inverted_rows",
        "open_rows",
        "null_prices",
        "first_valid_from",
        F.coalesce("broken_links", F.lit(0)).cast("long").alias("broken_links"),
    )


def upsert_history(
    history: DataFrame,
    ledger: DataFrame,
    token: str,
    cutoff: dt.date | str,
    open_end: dt.date = OPEN_END,
    cost: int = 0,
) -> DataFrame:
    """Merge ledger sales after ``cutoff`` into a stored history.

    Stored rows are kept, except that an item's open rows (ending on
    ``open_end``) are closed the day before its first new change.  New sales
    are compared in sale order, the first one with the item's open price
    (latest open ``valid_from``, then lowest price); each change adds a run.
    An item without stored rows starts on the ledger's first sale date.
    """
    cut = F.lit(cutoff).cast("date")
    new_sales = containing(ledger, token).where(
        F.col("sold_at").isNotNull() & (F.to_date("sold_at") > cut)
    )
    open_rows = history.where(F.col("valid_to") == F.lit(open_end))
    open_price = open_rows.groupBy("item").agg(
        F.max_by(
            F.col("price"),
            F.struct(
                F.col("valid_from").isNotNull(),
                F.col("valid_from"),
                F.col("price").isNotNull(),
                F.coalesce(-F.col("price"), F.lit(0.0)),
            ),
        ).alias("_open_price")
    )
    stored_items = history.select("item").distinct().select("item", F.lit(True).alias("_stored"))

    chained = change_events(new_sales, initial_price=open_price.withColumnRenamed("_open_price", "initial_price"))
    ledger_start = start_date(ledger)
    added = (
        chained.join(stored_items, "item", "left")
        .select(
            "*",
            F.when(
                (F.col("version") == 1) & F.col("_stored").isNull(), ledger_start
            )
            .otherwise(sale_date("sold_at"))
            .alias("_from"),
        )
    )
    new_runs = history_from_changes(added, F.col("_from"), token, open_end, cost).select(
        "item", "price", "cost", "valid_from", "valid_to", "type"
    )
    first_change = chained.where(F.col("version") == 1).select(
        "item", F.date_sub(sale_date("sold_at"), 1).alias("_close")
    )
    kept = history.join(first_change, "item", "left").select(
        "item",
        "price",
        "cost",
        "valid_from",
        F.when(
            (F.col("valid_to") == F.lit(open_end)) & F.col("_close").isNotNull(), F.col("_close")
        )
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
        "type",
    )
    return kept.unionByName(new_runs)


# DuckDB SQL stating the same results, used by the tests, over views ``stored_price_history`` and ``till_ledger``.
PRICE_ON_DAY_SQL = """
SELECT item, price, valid_from, valid_to FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY valid_from DESC, price ASC NULLS LAST) AS k
  FROM stored_price_history
  WHERE valid_from IS NOT NULL AND valid_to >= valid_from
    AND valid_from <= DATE '2022-11-15' AND valid_to >= DATE '2022-11-15'
) WHERE k = 1
"""

HISTORY_DAILY_PRICES_SQL = """
WITH d AS (
  SELECT item, price, valid_from,
         CAST(unnest(generate_series(valid_from, least(valid_to, DATE '2024-12-29'), INTERVAL 1 DAY)) AS DATE) AS price_date
  FROM stored_price_history
  WHERE valid_from IS NOT NULL AND valid_to >= valid_from AND valid_from <= DATE '2024-12-29'
)
SELECT item, price_date, price, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY item, price_date ORDER BY valid_from DESC, price ASC NULLS LAST) AS k
  FROM d
) WHERE k = 1
"""

OFF_LIST_SALES_SQL = """
WITH d AS (
  SELECT item, price, valid_from,
         CAST(unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS DATE) AS price_date
  FROM stored_price_history
  WHERE valid_from IS NOT NULL AND valid_to >= valid_from
    AND valid_from <= (SELECT max(CAST(sold_at AS DATE)) FROM till_ledger)
), b AS (
  SELECT item, price_date, price AS list_price FROM (
    SELECT *, row_number() OVER (PARTITION BY item, price_date ORDER BY valid_from DESC, price ASC NULLS LAST) AS k
    FROM d WHERE price_date <= (SELECT max(CAST(sold_at AS DATE)) FROM till_ledger)
  ) WHERE k = 1
)
SELECT l.line_id, l.item, l.sold_at, l.price, b.list_price,
       CASE WHEN l.price IS NOT NULL AND b.list_price IS NOT NULL AND b.list_price <> 0
            THEN l.price / b.list_price END AS ratio
FROM till_ledger l JOIN b ON l.item = b.item AND CAST(l.sold_at AS DATE) = b.price_date
WHERE l.sold_at IS NOT NULL
  AND (l.price IS NULL OR isnan(l.price) OR b.list_price IS NULL OR l.price <> b.list_price)
"""

STORED_HISTORY_CHECKS_SQL = """
WITH d AS (
  SELECT item, price, cost, valid_from, valid_to, type, count(*) AS n
  FROM stored_price_history GROUP BY ALL
), l AS (
  SELECT item, valid_from, lag(valid_to) OVER (PARTITION BY item ORDER BY valid_from, valid_to, price ASC NULLS FIRST) AS pv,
         row_number() OVER (PARTITION BY item ORDER BY valid_from, valid_to, price ASC NULLS FIRST) AS rn
  FROM d WHERE valid_from IS NOT NULL
), b AS (
  SELECT item, count(*) FILTER (WHERE rn > 1 AND (pv IS NULL OR valid_from <> CAST(pv + INTERVAL 1 DAY AS DATE))) AS broken_links
  FROM l GROUP BY item
)
SELECT d.item, sum(n) AS rows, sum(n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE valid_to < valid_from) AS inverted_rows,
       count(*) FILTER (WHERE valid_to = DATE '2099-12-31') AS open_rows,
       count(*) FILTER (WHERE price IS NULL) AS null_prices,
       min(valid_from) AS first_valid_from,
       coalesce(max(b.broken_links), 0) AS broken_links
FROM d LEFT JOIN b ON d.item = b.item GROUP BY d.item
"""

HISTORY_DRIFT_SQL = """
WITH s AS (
  SELECT item, sold_at, line_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM till_ledger
  WHERE item IS NOT NULL AND contains(item, 'Btl')
    AND sold_at IS NOT NULL AND CAST(sold_at AS DATE) <= DATE '2023-06-30'
), o AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY item ORDER BY sold_at, line_id, price NULLS LAST)
), c AS (
  SELECT * FROM o WHERE rn = 1 OR prev IS NULL OR price IS NULL OR price <> prev
), v AS (
  SELECT item, sold_at, price, row_number() OVER w2 AS version, lead(sold_at) OVER w2 AS nxt
  FROM c WINDOW w2 AS (PARTITION BY item ORDER BY sold_at, line_id, price NULLS LAST)
), r AS (
  SELECT item, price,
         CASE WHEN version = 1 THEN (SELECT CAST(min(sold_at) AS DATE) FROM till_ledger)
              ELSE CAST(sold_at AS DATE) END AS valid_from,
         CASE WHEN nxt IS NOT NULL THEN CAST(CAST(nxt AS DATE) - INTERVAL 1 DAY AS DATE)
              ELSE DATE '2099-12-31' END AS valid_to
  FROM v
), u AS (
  SELECT item, price, valid_from, valid_to, 1 AS s, 0 AS r FROM stored_price_history
  UNION ALL SELECT item, price, valid_from, valid_to, 0, 1 FROM r
)
SELECT item, price, valid_from, valid_to, sum(s) AS stored_rows, sum(r) AS rebuilt_rows
FROM u GROUP BY ALL HAVING sum(s) <> sum(r)
"""

PRICE_HISTORY_UPSERT_SQL = """
WITH ns AS (
  SELECT item, sold_at, line_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM till_ledger
  WHERE item IS NOT NULL AND contains(item, 'Btl')
    AND sold_at IS NOT NULL AND CAST(sold_at AS DATE) > DATE '2023-06-30'
), op AS (
  SELECT item, price AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY valid_from DESC NULLS LAST, price ASC NULLS LAST) AS k
    FROM stored_price_history WHERE valid_to = DATE '2099-12-31'
  ) WHERE k = 1
), si AS (
  SELECT DISTINCT item FROM stored_price_history
), o AS (
  SELECT ns.*, lag(price) OVER w AS prev, row_number() OVER w AS rn
  FROM ns WINDOW w AS (PARTITION BY item ORDER BY sold_at, line_id, price NULLS LAST)
), c AS (
  SELECT o.* FROM o LEFT JOIN op ON o.item = op.item
  WHERE CASE WHEN rn = 1 THEN (op.p IS NULL OR o.price IS NULL OR o.price <> op.p)
             ELSE (o.prev IS NULL OR o.price IS NULL OR o.price <> o.prev) END
), v AS (
  SELECT item, sold_at, price, row_number() OVER w2 AS version, lead(sold_at) OVER w2 AS nxt
  FROM c WINDOW w2 AS (PARTITION BY item ORDER BY sold_at, line_id, price NULLS LAST)
), fc AS (
  SELECT item, CAST(CAST(sold_at AS DATE) - INTERVAL 1 DAY AS DATE) AS close FROM v WHERE version = 1
)
SELECT h.item, h.price, h.cost, h.valid_from,
       CASE WHEN h.valid_to = DATE '2099-12-31' AND fc.close IS NOT NULL THEN fc.close ELSE h.valid_to END AS valid_to,
       h.type
FROM stored_price_history h LEFT JOIN fc ON h.item = fc.item
UNION ALL
SELECT v.item, v.price, CAST(0 AS INTEGER),
       CASE WHEN v.version = 1 AND si.item IS NULL THEN (SELECT CAST(min(sold_at) AS DATE) FROM till_ledger)
            ELSE CAST(v.sold_at AS DATE) END,
       CASE WHEN nxt IS NOT NULL THEN CAST(CAST(nxt AS DATE) - INTERVAL 1 DAY AS DATE) ELSE DATE '2099-12-31' END,
       'Btl'
FROM v LEFT JOIN si ON v.item = si.item
"""


def open_price_staleness(history: DataFrame, ledger: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Per item with an open stored run: when the ledger last charged that
    open price, when it last sold the item at all, and the days between.

    A list price the tills stopped charging long ago points to a history that
    missed a change.  The ledger is reduced map-side to one row per (item,
    price) before it meets the open prices, so the join is between two
    catalogue-sized tables.
    """
    current = (
        history.where((F.col("valid_to") == F.lit(open_end)) & F.col("price").isNotNull())
        .groupBy("item")
        .agg(
            F.max_by(
                F.struct(F.col("price").alias("open_price"), F.col("valid_from").alias("open_from")),
                F.struct(
                    F.col("valid_from").isNotNull(),
                    F.col("valid_from"),
                    F.coalesce(-F.col("price"), F.lit(0.0)),
                ),
            ).alias("o")
        )
        .select("item", "o.open_price", "o.open_from")
    )
    sold = (
        ledger.where(F.col("item").isNotNull() & F.col("sold_at").isNotNull())
        .select("item", clean_price("price").alias("price"), "sold_at")
        .groupBy("item", "price")
        .agg(F.max("sold_at").alias("last_at"))
    )
    last_any = sold.groupBy("item").agg(F.max("last_at").alias("last_sold_at"))
    at_open = sold.join(
        current.select("item", F.col("open_price").alias("price")), ["item", "price"]
    ).select("item", F.col("last_at").alias("last_sold_at_open_price"))
    return (
        current.join(at_open, "item", "left")
        .join(last_any, "item", "left")
        .select(
            "item",
            "open_price",
            "open_from",
            "last_sold_at_open_price",
            "last_sold_at",
            F.datediff(F.to_date("last_sold_at"), F.to_date("last_sold_at_open_price")).alias(
                "days_since_open_price"
            ),
        )
    )


OPEN_PRICE_STALENESS_SQL = """
WITH o AS (
  SELECT item, price AS open_price, valid_from AS open_from FROM (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY valid_from DESC NULLS LAST, price ASC) AS k
    FROM stored_price_history WHERE valid_to = DATE '2099-12-31' AND price IS NOT NULL
  ) WHERE k = 1
), s AS (
  SELECT item, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, max(sold_at) AS last_at
  FROM till_ledger WHERE item IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
), a AS (SELECT item, max(last_at) AS last_sold_at FROM s GROUP BY item)
SELECT o.item, o.open_price, o.open_from, s.last_at AS last_sold_at_open_price, a.last_sold_at,
       CAST(CAST(a.last_sold_at AS DATE) - CAST(s.last_at AS DATE) AS INTEGER) AS days_since_open_price
FROM o LEFT JOIN s ON s.item = o.item AND s.price = o.open_price LEFT JOIN a ON a.item = o.item
"""
