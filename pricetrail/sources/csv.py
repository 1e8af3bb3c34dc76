"""Sales ledgers kept as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricetrail.operators.numbering import number_rows
from pricetrail.settings import checkpoint_root
from pricetrail.sources.exports import sales_with_all_columns, typed_lines


BLOCK_LINES = 1 << 17
# Whole fields, then one whose quotes are still open where the line ends.
_LEFT_OPEN = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+$'


def _ends_open(line: Column, inside: bool) -> Column:
    """Whether quotes are open after a line that starts ``inside`` them or not."""
    quoted = line.contains('"')
    if inside:
        return ~quoted | F.concat(F.lit('"'), line).rlike(_LEFT_OPEN)
    return quoted & line.rlike(_LEFT_OPEN)


def _running(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """``rows`` whose if_closed and if_open tell whether quotes are open after all
    rows of ``order`` until this one, if they were closed or open before the first.

    A row settles that, whatever came before, or turns it round, or leaves it.  So
    the last row that settles it counts, and the turns after it.
    """
    settles = F.col("if_closed") == F.col("if_open")
    turns = rows.withColumn("turns", F.count_if(F.col("if_closed") & ~F.col("if_open")).over(order))
    last = F.last(F.when(settles, F.struct("if_closed", "turns")), ignorenulls=True).over(order)
    found = turns.withColumn("last", last)
    turned = (F.col("turns") - F.coalesce("last.turns", F.lit(0))) % 2 == 1
    states = {name: F.coalesce("last.if_closed", F.lit(start)) != turned for name, start in (("if_closed", False), ("if_open", True))}
    return found.withColumns(states).drop("turns", "last")


def join_broken_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``lines`` (export_file, line_no, line) with each record in one row, where
    quoted fields hold line breaks.

    A record has the number of its first line.  Lines after a quote that is never
    closed stay apart.  Files are worked on in blocks of lines, so a large one is
    spread over tasks; only lines of broken records meet by file.
    """
    line = F.col("line")
    block = F.floor(F.col("line_no") / block_lines)
    marked = lines.select("*", block.alias("block"), _ends_open(line, False).alias("if_closed"), _ends_open(line, True).alias("if_open"))
    in_block = Window.partitionBy("export_file", "block").orderBy("line_no")
    by_line = _running(marked, in_block)
    ends = by_line.groupBy("export_file", "block").agg(*[F.max_by(c, "line_no").alias(c) for c in ("if_closed", "if_open")])
    by_block = Window.partitionBy("export_file").orderBy("block")
    starts = _running(ends, by_block).select("export_file", "block", F.lag("if_closed", 1, False).over(by_block).alias("starts_open"))
    after = F.when(F.col("starts_open"), F.col("if_open")).otherwise(F.col("if_closed"))
    states = by_line.join(starts, ["export_file", "block"]).withColumn("after", after)
    states = states.withColumn("before", F.coalesce(F.lag("after").over(in_block), F.col("starts_open")))
    is_part = F.col("before") | F.col("after")
    in_file = Window.partitionBy("export_file").orderBy("line_no")
    parts = states.where(is_part).withColumn("record", F.last(F.when(~F.col("before"), F.col("line_no")), ignorenulls=True).over(in_file))
    closed = F.bool_or(~F.col("after")).over(Window.partitionBy("export_file", "record"))
    records = (
        parts.withColumn("closed", closed)
        .groupBy("export_file", F.when(F.col("closed"), F.col("record")).otherwise(F.col("line_no")).alias("line_no"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("at"), "line"))).alias("lines"))
        .select("export_file", "line_no", F.array_join("lines.line", "\n").alias("line"))
    )
    return states.where(~is_part).select("export_file", "line_no", "line").union(records)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files (a file, folder or glob) as export_file, line_no
    and line.  ``line_no`` is 1 for a file's first line and grows from there; it
    skips numbers where a large file is read in parts.  A record whose quoted
    fields hold line breaks is one row.  A missing path raises.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("export_file"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    files = lines.groupBy("export_file").agg(F.min("line_no").alias("first"), F.bool_or(_ends_open(F.col("line"), False)).alias("is_broken"))
    numbered = lines.join(files, "export_file").select("export_file", (F.col("line_no") - F.col("first") + 1).alias("line_no"), "line", "is_broken")
    broken = join_broken_lines(numbered.where("is_broken").drop("is_broken"))
    return numbered.where("NOT is_broken").drop("is_broken").union(broken)


def number_lines(sales: DataFrame) -> DataFrame:
    """Add ``line_id``: the sales' order by file name and line number."""
    return number_rows(sales, [F.col("export_file"), F.col("line_no")], "line_id")


def read_sales_csv(
    spark: SparkSession, path: str, strict: bool = False, time_pattern: str | None = None
) -> DataFrame:
    """Read sales CSV files into ledger columns.

    Each file's columns are bound by its own header, in any order; columns
    beside the six known ones are kept as text.  ``Date`` is read as
    ``yyyy-MM-dd HH:mm:ss`` or in ``time_pattern``; other values become null,
    or with ``strict`` make the read fail.  Lines that cannot be loaded are
    left out (``typed_lines`` gives the reason).  ``line_id`` numbers the rows
    in file and line order.
    """
    checkpoint_root(spark)
    typed = typed_lines(csv_lines(spark, path), time_pattern).checkpoint()
    if strict:
        bad = typed.where(F.col("c_Date").isNotNull() & F.col("sold_at").isNull()).select("c_Date").first()
        if bad:
            raise ValueError(f"unparsable sale time in {path}: {bad[0]!r}")
    return number_lines(sales_with_all_columns(typed))
