"""Reader for the tills' raw CSV exports, kept as lines (export_file, line_no,
line), into typed ledger rows with a quarantine of lines that cannot load.

Everything runs as JVM-side column expressions: fields are split on commas
outside double quotes, unquoted (``""`` stands for a quote), and bound to the
file's header by name.  Each data line meets its file's header through a join
on ``export_file``; adaptive execution broadcasts the header table when it is
small and splits the line side if one file is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.sources.files import write_per_file

# Cells that mean "missing", compared after unquoting.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
]

REQUIRED = ["Date", "Day_Date", "Item", "Price", "Table", "Payment"]

# A comma followed by an even number of quotes up to the end of the line lies
# outside any quoted field.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_DAY = r"^\d{4}-\d{2}-\d{2}$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_INTEGRAL = r"^[+-]?\d+(\.0*)?$"

LEDGER_FIELDS = ["sold_at", "business_date", "item", "price", "table_no", "payment"]


def strip_line(col: str = "line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(col), "\r\\z", "")


def split_fields(line: Column) -> Column:
    """CSV fields of one line as an array of strings, unquoted."""
    parts = F.split(line, _FIELD_SPLIT, -1)
    return F.transform(
        parts,
        lambda f: F.when(
            f.rlike(r'(?s)^".*"$'),
            F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"'),
        ).otherwise(f),
    )


# A double-quoted field, with "" standing for a quote inside it.
_QUOTED = r'"(?:[^"]|"")*"'
# Spark's CSV parser (the one behind spark.read.csv) with the quoting of the
# exports: quotes are doubled, nothing is trimmed, and no cell is null yet.
_CSV = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
}


def field_count(line: Column) -> Column:
    """Number of comma-separated fields of a line (commas inside quotes do
    not separate); linear in the line's length."""
    bare = F.regexp_replace(line, _QUOTED, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def csv_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a line as an array of strings, parsed by
    Spark's CSV reader."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, _CSV)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def null_cell(cell: Column) -> Column:
    """The cell, or null when it is one of the missing-value tokens."""
    return F.when(cell.isNull() | cell.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(
        cell
    )


def parse_time(cell: Column, pattern: str | None = None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or ``T``), or a time in Spark's datetime
    ``pattern`` (without a zone), as ``timestamp_ntz``; anything else is null."""
    if pattern:
        # Read as UTC and counted from 1970, so the session's time zone plays no part.
        micros = F.unix_micros(F.try_to_timestamp(F.concat(cell, F.lit(" +00:00")), F.lit(f"{pattern} XXX")))
        seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.when(
        cell.rlike(_TIME), F.regexp_replace(cell, "T", " ").try_cast("timestamp_ntz")
    )


def parse_day(cell: Column) -> Column:
    """``yyyy-MM-dd`` as a date, else null."""
    return F.when(cell.rlike(_DAY), cell.try_cast("date"))


def parse_decimal(cell: Column) -> Column:
    """A plain decimal number as a double, else null."""
    return F.when(cell.rlike(_DECIMAL), cell.try_cast("double"))


def parse_integral(cell: Column) -> Column:
    """An integer, or a decimal with only zeros after the point, as an int."""
    return F.when(
        cell.rlike(_INTEGRAL), F.regexp_replace(cell, r"\.0*$", "").try_cast("int")
    )


def bind_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its fields bound to its file's header.

    Columns: export_file, line_no, line (carriage return removed), n_fields,
    n_header (null when the file has no header line), missing (a required
    column is absent), the raw cells ``c_<name>`` of the six columns and
    ``more``, a map of the other columns' cells by header name.

    Headers are split with a quote-aware regular expression (there is one per
    file); data lines go through Spark's CSV parser, as wide as the widest
    header, which reads every field a line with the right count can have.
    """
    clean = lines.select("export_file", "line_no", strip_line("line").alias("line"))
    headers = clean.where(F.col("line_no") == 1).select(
        "export_file",
        split_fields(F.regexp_replace("line", "^\\x{FEFF}", "")).alias("header"),
    )
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    data = clean.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "export_file", "left")
    # The parse runs inside a generator: filters on what is derived from it
    # (such as the reject reason) stay above it instead of being pushed below
    # and repeating the parse once per referenced cell.
    bound = joined.select(
        F.inline(
            F.array(
                F.struct(
                    "export_file",
                    "line_no",
                    "line",
                    csv_fields(F.col("line"), width).alias("fields"),
                    field_count(F.col("line")).alias("n_fields"),
                    "header",
                )
            )
        )
    )
    pos = {c: F.array_position(F.col("header"), F.lit(c)) for c in REQUIRED}
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.coalesce(pos[c] == 0, F.lit(True))
    cells = {
        f"c_{c}": null_cell(F.when(pos[c] > 0, F.try_element_at("fields", pos[c].cast("int"))))
        for c in REQUIRED
    }
    # The parser pads or cuts the fields to the widest header; a repeated
    # header name counts once.
    named = F.filter(
        F.arrays_zip(F.array_distinct("header").alias("name"), F.transform(
            F.array_distinct("header"), lambda name: null_cell(F.try_element_at("fields", F.array_position("header", name).cast("int")))
        ).alias("cell")),
        lambda pair: ~pair["name"].isin(*REQUIRED),
    )
    return bound.select(
        F.map_from_entries(named).alias("more"),
        "export_file",
        "line_no",
        "line",
        "n_fields",
        F.size("header").alias("n_header"),
        missing.alias("missing"),
        *[v.alias(k) for k, v in cells.items()],
    )


def typed_lines(lines: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Bound lines with typed values and the reject ``reason`` (null when the
    line loads).  For ``time_pattern`` see :func:`parse_time`."""
    b = bind_lines(lines)
    day, price, table = F.col("c_Day_Date"), F.col("c_Price"), F.col("c_Table")
    typed = b.select(
        "*",
        parse_time(F.col("c_Date"), time_pattern).alias("sold_at"),
        parse_day(day).alias("business_date"),
        F.col("c_Item").alias("item"),
        parse_decimal(price).alias("price"),
        parse_integral(table).alias("table_no"),
        F.col("c_Payment").alias("payment"),
    )
    reason = (
        F.when(F.col("missing") | F.col("n_header").isNull(), F.lit("missing_column"))
        .when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
        .when(day.isNotNull() & F.col("business_date").isNull(), F.lit("bad_day_date"))
        .when(price.isNotNull() & F.col("price").isNull(), F.lit("bad_price"))
        .when(table.isNotNull() & F.col("table_no").isNull(), F.lit("bad_table"))
    )
    with_reason = typed.select("*", reason.alias("reason"))
    # A second generator keeps filters on the reason from repeating the parse.
    return with_reason.select(F.inline(F.array(F.struct(*with_reason.columns))))


def ledger_rows(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed ledger rows, keyed by export_file and line_no."""
    t = typed_lines(lines)
    return t.where(F.col("reason").isNull()).select("export_file", "line_no", *LEDGER_FIELDS)


def master_sales(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`ledger_rows` without the sales that a till exported
    again in another file.

    A till is what precedes the first ``_`` of a file name.  Its sales of equal time,
    item and price are the same ones in each file, so those of the file that holds
    most of them stay (of several, the last by name), however often they occur in
    it.  Sales without a time cannot be told apart and all stay.
    """
    sale = ["till", "sold_at", "item", "price"]
    tilled = rows.withColumn("till", F.substring_index("export_file", "_", 1))
    timed = tilled.where("sold_at IS NOT NULL")
    per_file = timed.groupBy(*sale, "export_file").agg(F.count(F.lit(1)).alias("lines"))
    groups = per_file.groupBy(*sale).agg(F.max(F.struct("lines", "export_file"))["export_file"].alias("kept_file"), F.count(F.lit(1)).alias("files"))
    # Most sales are in one file only and need no look-up.
    named = groups.where("files > 1").select(*[F.col(c).alias(f"_{c}") for c in sale], "kept_file")
    found = tilled.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in sale], "left")
    return found.where(F.col("kept_file").isNull() | (F.col("kept_file") == F.col("export_file"))).select(*rows.columns)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every line that cannot load, with the first reason."""
    t = typed_lines(lines)
    return t.where(F.col("reason").isNotNull()).select("export_file", "line_no", "line", "reason")


def write_loaded(typed: DataFrame, ledger_table: str, quarantine_table: str) -> DataFrame:
    """Write ``typed`` lines to the two tables, both partitioned by export
    file, and return the accepted ones.  What the same files loaded before is
    replaced, in the table that no longer gets rows from them too."""
    accepted = typed.where(F.col("reason").isNull()).select("export_file", "line_no", *LEDGER_FIELDS)
    rejected = typed.where(F.col("reason").isNotNull()).select("export_file", "line_no", "line", "reason")
    files = typed.select("export_file").distinct()
    write_per_file(accepted, files, ledger_table, "export_file", "line_no")
    write_per_file(rejected, files, quarantine_table, "export_file", "line_no")
    return accepted


def sales_with_all_columns(typed: DataFrame) -> DataFrame:
    """Accepted lines with the ledger's columns and one string column for
    every other column that any file carries (null in files without it)."""
    accepted = typed.where(F.col("reason").isNull())
    # Header names are few, however many lines there are.
    names = [r[0] for r in accepted.select(F.explode(F.map_keys("more"))).distinct().collect()]
    taken = {"export_file", "line_no", "line_id", *LEDGER_FIELDS}
    more = [F.try_element_at("more", F.lit(n)).alias(n if n.lower() not in taken else f"{n}_") for n in sorted(names) if n]
    return accepted.select("export_file", "line_no", *LEDGER_FIELDS, *more)


def unparsable_times(lines: DataFrame) -> DataFrame:
    """Lines (with the right field count) whose Date cell is present but is
    not a valid ``yyyy-MM-dd HH:mm:ss`` time."""
    b = bind_lines(lines)
    bad = (
        (F.col("n_fields") == F.col("n_header"))
        & F.col("c_Date").isNotNull()
        & parse_time(F.col("c_Date")).isNull()
    )
    return b.where(bad).select("export_file", "line_no", F.col("c_Date").alias("value"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data-line texts occurring more than once across the exports."""
    data = lines.where(F.col("line_no") > 1).select(
        "export_file", strip_line("line").alias("line")
    ).where(F.col("line") != "")
    per_file = data.groupBy("line", "export_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("export_file").alias("first_file"),
        )
        .where(F.col("copies") >= 2)
    )


# DuckDB SQL stating the same results, used by the tests, over a view ``till_export_lines``.
EXPORT_DUPLICATE_LINES_SQL = """
WITH d AS (
  SELECT export_file, regexp_replace(line, '\\r$', '') AS line
  FROM till_export_lines WHERE line_no > 1
)
SELECT line, count(*) AS copies, count(DISTINCT export_file) AS files, min(export_file) AS first_file
FROM d WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""
