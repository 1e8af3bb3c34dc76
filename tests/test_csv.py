"""Sales CSV files written by the test (made-up sales)."""

import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from pricetrail.plans.reports import price_history_from_csv
from pricetrail.sources.csv import join_broken_lines, read_sales_csv

TEXT = (
    "Payment,Item,Date,Price,Extra,Day_Date,Table\n"
    'Cash,"Oak, Old Btl",2024-03-01 18:00:00,80.0,x,2024-03-01,5\n'
    "NA,Oak Btl,2024-03-02T19:00:00,NaN,,2024-03-02,5.0\n"
    "Card,Oak Btl,junk,90,,2024-03-03,\n"
)


def write(text):
    folder = tempfile.mkdtemp(prefix="sales-csv-")
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_strict_times_and_missing_path(spark):
    with pytest.raises(ValueError):
        read_sales_csv(spark, write(TEXT), strict=True)
    with pytest.raises(Exception):
        read_sales_csv(spark, "/nonexistent/sales.csv").count()


def test_each_file_is_bound_by_its_own_header(spark):
    folder = write(TEXT)
    with open(os.path.join(folder, "other.csv"), "w", encoding="utf-8") as f:
        f.write("Table,Price,Item,Waiter,Day_Date,Payment,Date\n7,12.5,Elm Btl,Kim,2024-03-05,Cash,05.03.2024 20:15\n")
    df = read_sales_csv(spark, folder, time_pattern="dd.MM.yyyy HH:mm")
    rows = {r.item: r for r in df.where("item <> 'Oak Btl'").collect()}
    elm, oak = rows["Elm Btl"], rows["Oak, Old Btl"]
    assert (elm.table_no, elm.price, elm.sold_at, elm.Waiter, elm.Extra) == (7, 12.5, dt.datetime(2024, 3, 5, 20, 15), "Kim", None)
    assert (oak.table_no, oak.price, oak.Extra, oak.Waiter) == (5, 80.0, "x", None)


def test_reports_straight_from_csv_files(spark):
    out = tempfile.mkdtemp(prefix="from-csv-")
    history = price_history_from_csv(spark, write(TEXT + "short line\n"), out, "Btl")
    assert history.count() == 3
    assert {"histories", "Btl_Items.csv", "Btl_Combined_Price_History.csv", "sales", "quarantine"} <= set(os.listdir(out))
    assert spark.read.parquet(f"{out}/quarantine").select("reason").first()[0] == "field_count"
    with pytest.raises(Exception):
        price_history_from_csv(spark, "/nonexistent/sales.csv", out)


def test_line_breaks_in_quoted_fields(spark):
    broken = 'Card,"Elm ""Old""\nBtl, large",2024-03-04 20:00:00,12.5,"a\n\nb",2024-03-04,7\n'
    found = {r.item: r for r in read_sales_csv(spark, write(TEXT + broken + TEXT.split("\n")[1] + "\n")).collect()}
    elm = found['Elm "Old"\nBtl, large']
    assert (elm.price, elm.table_no, elm.Extra, elm.payment) == (12.5, 7, "a\n\nb", "Card")
    assert len(found) == 3


def test_records_are_those_of_a_csv_parser(spark):
    """Compare with Python's parser, in blocks of three lines."""
    rng = random.Random(6)
    cells = ["a", "", 'b"c', '"d"', '"e,f"', '"g\nh"', '"\n\n"', '"i""\n""j"', '"",\n', '"k\nl\nm\nn\no"']
    files = {f"f{i}": "\n".join(",".join(rng.choices(cells, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 12))) + "\n" for i in range(60)}
    rows = [(name, no, line) for name, text in files.items() for no, line in enumerate(text[:-1].split("\n"), 1)]
    lines = spark.createDataFrame(rows, "export_file string, line_no long, line string")
    found: dict[str, list] = {}
    for r in sorted(join_broken_lines(lines, block_lines=3).collect()):
        found.setdefault(r.export_file, []).append(next(csv.reader(io.StringIO(r.line, newline="")), []))
    assert found == {name: list(csv.reader(io.StringIO(text, newline=""))) for name, text in files.items()}


def test_a_quote_that_is_never_closed_joins_nothing(spark):
    lines = [("f", 1, 'a,"b'), ("f", 2, 'c"'), ("f", 3, 'd,"e'), ("f", 4, "g"), ("f", 5, "h")]
    found = join_broken_lines(spark.createDataFrame(lines, "export_file string, line_no long, line string"), block_lines=2)
    assert sorted((r.line_no, r.line) for r in found.collect()) == [(1, 'a,"b\nc"'), (3, 'd,"e'), (4, "g"), (5, "h")]
