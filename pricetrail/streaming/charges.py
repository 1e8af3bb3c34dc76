"""Sold lines joined with their charges while both arrive in any order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.prices import clean_price
from pricetrail.sources.files import path_exists
from pricetrail.streaming.common import Carried, read_batches, start, write_batch

CHARGES_SCHEMA = "line_id bigint, quantity int, discount_pct int"
CHARGED = "line_id long, receipt_no long, business_date date, item string, price double, has_charges boolean, quantity int, discount_pct int"
WAITING = (
    "line_id long, line struct<receipt_no: bigint, business_date: date, item: string, price: double>, "
    "charge struct<quantity: int, discount_pct: int>, since timestamp_ntz"
)
BLOCK_LINES = 1 << 20  # numbers of finished lines are kept and looked up in blocks of this many


def _finished(spark: SparkSession, table: str, batch_id: int, blocks: list[int]) -> DataFrame:
    """Numbers of these blocks that batches before ``batch_id`` have given out."""
    paths = [path for path in (f"{table}/block={block}" for block in blocks) if path_exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], "line_id long")
    known = spark.read.schema("line_id long, block long, batch long").option("basePath", table).parquet(*paths)
    return known.where(F.col("batch") < batch_id).select("line_id")


def charged_lines_stream(
    lines: DataFrame,
    charges: DataFrame,
    output: str,
    unmatched: str,
    state: str,
    checkpoint: str,
    longest_wait: dt.timedelta | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Give out each sold line once in ``output``: as soon as its charges are
    there, or without them when it has waited for ``longest_wait``.

    Time passes with the lines' ``exported_at``; without a longest wait lines wait
    until the streams end (:func:`read_charged_lines`).  Charges that wait in vain or
    come too late go to ``unmatched``.  A line that arrives again changes nothing.
    What still waits is carried under ``state`` from batch to batch, and the numbers of
    finished lines are kept there in blocks, of which a batch reads only its own.
    """
    carried, finished = Carried(f"{state}/waiting", WAITING), f"{state}/finished"
    line = F.struct("receipt_no", "business_date", "item", clean_price("price").alias("price"))
    none = lambda name: F.lit(None).cast(lines.sparkSession.createDataFrame([], WAITING).schema[name].dataType)
    rows = lines.select("line_id", line.alias("line"), none("charge").alias("charge"), F.col("exported_at").alias("since")).union(
        charges.select("line_id", none("line"), F.struct("quantity", "discount_pct"), none("since"))
    )

    def match(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = carried.before(spark, batch_id)
        block = F.floor(F.col("line_id") / BLOCK_LINES)
        # One pass over the batch; a number stands for a million lines.
        newest, blocks = batch.agg(F.max("since"), F.collect_set(block)).first()
        clock = max((t for t in (newest, before.agg(F.max("since")).first()[0]) if t), default=None)
        now = F.lit(clock).cast("timestamp_ntz")
        both = before.union(batch.withColumn("since", now)).groupBy("line_id").agg(
            F.any_value("line", True).alias("line"), F.any_value("charge", True).alias("charge"), F.min("since").alias("since")
        )
        known = _finished(spark, finished, batch_id, blocks).withColumn("is_known", F.lit(True))
        over = F.coalesce(F.col("since") + F.lit(longest_wait) <= now, F.lit(False)) if longest_wait is not None else F.lit(False)
        has_line, has_charge = F.col("line").isNotNull(), F.col("charge").isNotNull()
        step = (
            F.when(F.col("is_known"), F.when(has_charge, "unmatched").otherwise("known"))
            .when(has_line & (has_charge | over), "out")
            .when(over, "unmatched")
            .otherwise("waits")
        )
        placed = both.join(known, "line_id", "left").withColumn("step", step).drop("is_known").checkpoint()
        part = lambda name: placed.where(F.col("step") == name).drop("step")
        write_batch(_charged(part("out")), output, batch_id)
        write_batch(part("unmatched").select("line_id", "charge.*"), unmatched, batch_id)
        numbers = part("out").select("line_id", block.alias("block"), F.lit(batch_id).cast("long").alias("batch"))
        # Brought together by block, so that a batch adds few files to each.
        numbers.hint("rebalance", "block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch").parquet(finished)
        carried.leave(part("waits"), batch_id)

    return start(rows, checkpoint, match, available_now)


def _charged(rows: DataFrame) -> DataFrame:
    return rows.select("line_id", "line.*", F.col("charge").isNotNull().alias("has_charges"), "charge.quantity", "charge.discount_pct")


def read_charged_lines(spark: SparkSession, output: str, state: str | None = None) -> DataFrame:
    """All lines given out so far.  For streams that have ended, their
    ``state`` adds the lines that still wait, without charges."""
    found = read_batches(spark, output, CHARGED).drop("batch")
    if state is None:
        return found
    waiting = Carried(f"{state}/waiting", WAITING).latest(spark)
    return found.union(_charged(waiting.where("line IS NOT NULL")))


def read_unmatched_charges(spark: SparkSession, unmatched: str, state: str | None = None) -> DataFrame:
    """Charges that found no line in time; of streams that have ended, with
    those that still wait under ``state``."""
    found = read_batches(spark, unmatched, CHARGES_SCHEMA).drop("batch")
    if state is None:
        return found
    waiting = Carried(f"{state}/waiting", WAITING).latest(spark)
    return found.union(waiting.where("line IS NULL").select("line_id", "charge.*"))
