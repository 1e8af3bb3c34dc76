"""Raw export reading against Python's csv module."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetrail.sources import exports as X
from pricetrail.sources import read_export_lines
from tests import brute
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reader_matches_python_csv(spark, scale):
    lines = read_export_lines(spark, f"{data_dir()}/{scale}")
    ok, rejected, bad_times = brute.read_exports([tuple(r) for r in lines.collect()])
    assert Counter(tuple(r) for r in X.ledger_rows(lines).collect()) == Counter(ok)
    assert Counter(tuple(r) for r in X.rejected_lines(lines).collect()) == Counter(rejected)
    assert Counter(tuple(r) for r in X.unparsable_times(lines).collect()) == Counter(bad_times)


def test_edge_cases(spark):
    # Made-up export lines: a byte-order mark, carriage returns, quoting,
    # missing-value tokens, reordered and extra columns, and a file that
    # lacks a required column.
    rows = [
        ("a.csv", 1, "﻿Payment,Date,Item,Table,Price,Day_Date,Qty\r"),
        ("a.csv", 2, 'Cash,2024-01-02 10:00:00,"Oak, ""Old"" Btl ",5.0,12.5,2024-01-02,1\r'),
        ("a.csv", 3, "NA,2024-01-02T11:00:00,Oak Btl,,N/A,2024-01-02,\r"),
        ("a.csv", 4, "\r"),
        ("a.csv", 5, "Card,NaT,Oak Btl,7,13,2024-01-02,1"),
        ("a.csv", 6, "Card,2024-02-30 10:00:00,Oak Btl,7,13,2024-01-02"),
        ("a.csv", 7, "Card,2024-01-03 10:00:00,Oak Btl,7.5,13,2024-01-03,1"),
        ("a.csv", 8, "Card,2024-01-03 10:00:00,Oak Btl,7,1e3,2024-01-03,1"),
        ("a.csv", 9, "Card,2024-01-03 10:00:00,Oak Btl,7,13,yesterday,1"),
        ("a.csv", 10, "Card,2024-02-30 10:00:00,Oak Btl,7,13,2024-01-03,1"),
        ("b.csv", 1, "Date,Item,Price"),
        ("b.csv", 2, "2024-01-02 10:00:00,Oak Btl,5"),
    ]
    lines = spark.createDataFrame(rows, "export_file string, line_no int, line string")
    ok, rejected, bad_times = brute.read_exports(rows)
    got_ok = Counter(tuple(r) for r in X.ledger_rows(lines).collect())
    assert got_ok == Counter(ok)
    assert Counter(tuple(r) for r in X.rejected_lines(lines).collect()) == Counter(rejected)
    assert Counter(tuple(r) for r in X.unparsable_times(lines).collect()) == Counter(bad_times)
    reasons = {(r[0], r[1]): r[3] for r in rejected}
    assert reasons == {
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "bad_table",
        ("a.csv", 8): "bad_price",
        ("a.csv", 9): "bad_day_date",
        ("b.csv", 2): "missing_column",
    }
    assert sorted((r[1], r[2]) for r in bad_times) == [(5, "NaT"), (10, "2024-02-30 10:00:00")]
    item = [r for r in ok if r[1] == 2][0]
    assert item[4] == 'Oak, "Old" Btl '


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",), ("d\n\r",)], "line string")
    assert [r[0] for r in lines.select(X.strip_line()).collect()] == ["a\r", "b", "c", "d\n"]


def test_time_patterns_ignore_the_session_zone(spark):
    from pricetrail.sources.exports import parse_time

    cells = spark.createDataFrame([("12.03.2023 02:30",), ("26.03.2023 02:30",), ("31.12.1969 23:59",), ("32.01.2023 10:00",), (None,)], "cell string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = [str(r[0]) for r in cells.select(parse_time(F.col("cell"), "dd.MM.yyyy HH:mm").cast("string")).collect()]
            assert found == ["2023-03-12 02:30:00", "2023-03-26 02:30:00", "1969-12-31 23:59:00", "None", "None"], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
