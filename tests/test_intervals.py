"""Joins of days and intervals against comparing all pairs."""

import datetime as dt
import random

import pytest

from pricetrail.functions.names import spelling_key_of
from pricetrail.operators.intervals import intervals_on_days, overlapping
from pricetrail.operators.list_prices import price_conflicts, repaired_history
from pricetrail.sources import read_stored_history
from tests.conftest import data_dir

DAY = dt.date(2021, 3, 1)


@pytest.fixture(scope="module")
def intervals():
    pick = random.Random(5)
    rows = []
    for number in range(300):
        first = DAY + dt.timedelta(days=pick.randint(-400, 400))
        last = dt.date(2099, 12, 31) if pick.random() < 0.1 else first + dt.timedelta(days=int(pick.paretovariate(0.5)) % 900 - 1)
        rows.append((number, pick.choice("aab"), first, last))
    return rows


def test_each_day_meets_the_intervals_that_hold_it(spark, intervals):
    table = spark.createDataFrame(intervals, "number int, name string, valid_from date, valid_to date")
    days = [(name, DAY + dt.timedelta(days=i)) for name in "abc" for i in range(-500, 500, 3)]
    found = intervals_on_days(spark.createDataFrame([*days, ("a", None)], "name string, day date"), table, ["name"]).collect()
    expected = sorted((name, day, number) for name, day in days for number, own, first, last in intervals if own == name and first <= day <= last)
    assert sorted((r["name"], r["day"], r["interval"]["number"]) for r in found) == expected


def test_each_overlapping_pair_comes_once(spark, intervals):
    table = spark.createDataFrame([r for r in intervals if r[2] <= r[3]], "number int, name string, valid_from date, valid_to date")
    found = sorted((r["one"]["number"], r["other"]["number"]) for r in overlapping(table, ["name"], ["number"]).collect())
    expected = [
        (a[0], b[0]) for a in intervals for b in intervals if a[0] < b[0] and a[1] == b[1] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    assert found == expected


def test_no_days(spark, intervals):
    table = spark.createDataFrame(intervals, "number int, name string, valid_from date, valid_to date")
    assert intervals_on_days(spark.createDataFrame([], "name string, day date"), table, ["name"]).collect() == []


def conflicts(runs):
    """All pairs of runs compared."""
    product = lambda r: spelling_key_of(r["item"]) or ("verbatim", r["item"])
    found = []
    for a in runs:
        for b in runs:
            if (a["item"], a["type"]) < (b["item"], b["type"]) and product(a) == product(b) and None not in (a["price"], b["price"]):
                first, last = max(a["valid_from"], b["valid_from"]), min(a["valid_to"], b["valid_to"])
                if first <= last and a["price"] != b["price"]:
                    found.append((a["item"], a["type"], b["item"], b["type"], first, last, a["price"], b["price"]))
    return sorted(found)


def test_price_conflicts_of_spellings_and_types(spark):
    # A price list made up for this test.
    history = spark.createDataFrame(
        [
            ("Pils Btl", 4.0, 0, dt.date(2021, 1, 1), dt.date(2021, 6, 30), "Btl"),
            ("Pils Btl", 5.0, 0, dt.date(2021, 7, 1), dt.date(2099, 12, 31), "Btl"),
            ("pils btl.", 4.5, 0, dt.date(2021, 6, 1), dt.date(2099, 12, 31), "Btl"),
            ("Pils Btl", 5.0, 0, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "Pils"),
            ("Pils Btl", None, 0, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "None"),
            ("&", 1.0, 0, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "a"),
            ("&", 2.0, 0, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "b"),
            ("&&", 3.0, 0, dt.date(2020, 1, 1), dt.date(2099, 12, 31), "b"),
        ],
        "item string, price double, cost int, valid_from date, valid_to date, type string",
    )
    found = sorted(map(tuple, price_conflicts(history).collect()))
    assert found == conflicts(repaired_history(history).collect())
    assert ("Pils Btl", "Btl", "pils btl.", "Btl", dt.date(2021, 6, 1), dt.date(2021, 6, 30), 4.0, 4.5) in found
    assert len(found) == 5


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_price_conflicts_of_the_stored_history(spark, scale):
    history = read_stored_history(spark, f"{data_dir()}/{scale}")
    assert sorted(map(tuple, price_conflicts(history).collect())) == conflicts(repaired_history(history).collect())
