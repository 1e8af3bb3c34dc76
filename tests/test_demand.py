"""Forecasts, receipt value quantiles and the carrying of values across ranges."""

import datetime as dt

from pyspark.sql import functions as F

from pricetrail.operators.demand import daily_units, item_demand_forecast
from pricetrail.operators.revenue import daily_value_summaries, receipt_values, value_quantiles
from pricetrail.operators.scan import RANGE, latest_value
from pricetrail.sources import read_ledger
from pricetrail.sources.tables import read_table


def test_forecast_beats_repeating_the_last_week(spark, folder_small):
    ledger, charges = read_ledger(spark, folder_small), read_table(spark, folder_small, "till_line_charges")
    found = {(r["item"], r["sale_date"]): r for r in item_demand_forecast(ledger, charges).collect()}
    units = {(r["item"], r["sale_date"]): r["units"] for r in daily_units(ledger, charges).collect()}
    until = min(day for _, day in found) - dt.timedelta(days=1)
    assert len(found) == 28 * len({item for item, day in units if day <= until})
    ours = repeated = 0.0
    for (item, day), row in found.items():
        assert row["forecast"] >= 0 and row["units"] == units.get((item, day), 0)
        same_weekday = until - dt.timedelta(days=(until - day).days % 7)
        ours += (row["forecast"] - row["units"]) ** 2
        repeated += (units.get((item, same_weekday), 0) - row["units"]) ** 2
    assert ours < 0.8 * repeated


def test_later_sales_do_not_change_a_forecast(spark, folder_odd):
    ledger, charges = read_ledger(spark, folder_odd), read_table(spark, folder_odd, "till_line_charges")
    until = dt.date(2023, 9, 30)
    known = ledger.where(F.col("business_date") <= F.lit(until))
    forecasts = [
        {(r["item"], r["sale_date"]): r["forecast"] for r in item_demand_forecast(rows, charges, until).collect()} for rows in (ledger, known)
    ]
    assert forecasts[0] == forecasts[1] != {}
    assert all(r["units"] is None for r in item_demand_forecast(known, charges, until).where(F.col("sale_date") > known.agg(F.max("business_date")).scalar()).collect())


def test_quantiles_of_any_period_come_from_daily_summaries(spark, folder_small):
    ledger, charges = read_ledger(spark, folder_small), read_table(spark, folder_small, "till_line_charges")
    summaries = daily_value_summaries(ledger, charges).checkpoint()
    values = receipt_values(ledger, charges).collect()
    for period in (F.trunc("business_date", "month"), F.trunc("business_date", "year"), F.lit(None).cast("date")):
        named = {r["business_date"]: r["period"] for r in summaries.select("business_date", period.alias("period")).collect()}
        for row in value_quantiles(summaries, period, "period").collect():
            own = [r["value"] for r in values if named[r["business_date"]] == row["period"]]
            assert row["receipts"] == len(own)
            for share, value in ((0.5, row["p50"]), (0.9, row["p90"])):
                assert sum(v < value * (1 - 1e-9) for v in own) <= (share + 0.01) * len(own)
                assert sum(v <= value * (1 + 1e-9) for v in own) >= (share - 0.01) * len(own)


def test_latest_value_crosses_ranges(spark):
    rows = [("ab"[i // 300], i % 300, i if i % 70 in (0, 5) else None) for i in range(600)]
    order = [F.col("at")]
    ranged = spark.createDataFrame([(*row, i // 40) for i, row in enumerate(rows)], f"name string, at int, value int, {RANGE} int")
    for own in (True, False):
        found = latest_value(ranged, ["name"], order, F.col("value"), "latest", own).collect()
        for r in found:
            before = [v for n, at, v in rows if n == r["name"] and v is not None and (at < r["at"] or own and at == r["at"])]
            assert r["latest"] == (before[-1] if before else None)
