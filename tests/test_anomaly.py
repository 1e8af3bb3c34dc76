"""Price anomaly scores on made-up sales."""

import datetime as dt

from pricetrail.operators.anomaly import price_anomaly_scores


def scores(spark, prices):
    """Score one sale a day, or several where a list is given."""
    rows, line = [], 0
    for day, price in enumerate(prices):
        for one in price if isinstance(price, list) else [price]:
            line += 1
            rows.append((line, "Oak Btl", dt.datetime(2024, 1, 1, 20) + dt.timedelta(days=day), one))
    frame = spark.createDataFrame(rows, "line_id long, item string, sold_at timestamp_ntz, price double")
    return [r for r in price_anomaly_scores(frame).orderBy("line_id").collect()]


def test_a_lasting_price_change_is_not_flagged(spark):
    assert not any(r.unusual for r in scores(spark, [10.0] * 20 + [13.0] * 11))


def test_single_errors_are_flagged_and_scores_grow_with_them(spark):
    found = scores(spark, [10.0] * 10 + [[10.0, 100.0]] + [10.0] * 5 + [5.0] + [10.0] * 5 + [11.0] + [10.0] * 3)
    assert [(r.price, round(r.score, 3)) for r in found if r.unusual] == [(100.0, 9.0), (5.0, 0.5)]
    assert [r.score for r in found if r.price == 11.0] == [0.1]


def test_a_lone_sale_is_usual(spark):
    (only,) = scores(spark, [3.0])
    assert (only.usual_price, only.score, only.unusual) == (3.0, 0.0, False)


def test_errors_among_many_sales_of_a_day_are_flagged(spark):
    usual = [10.0] * 100
    found = scores(spark, [usual, usual + [5.0] * 5 + [100.0] * 3, usual])
    assert [r.price for r in found if r.unusual] == [5.0] * 5 + [100.0] * 3


def test_a_price_many_guests_pay_is_usual(spark):
    assert not any(r.unusual for r in scores(spark, [[10.0] * 8, [10.0] * 8 + [5.0] * 4, [10.0] * 8]))


def test_copies_of_an_error_do_not_make_it_usual(spark):
    day = dt.datetime(2024, 1, 1, 20)
    rows = [(i, "Oak Btl", day + dt.timedelta(days=i), 10.0) for i in range(5)] + [(9, "Oak Btl", day + dt.timedelta(days=2), 99.0)] * 3
    frame = spark.createDataFrame(rows, "line_id long, item string, sold_at timestamp_ntz, price double")
    assert [r.line_id for r in price_anomaly_scores(frame).where("unusual").collect()] == [9, 9, 9]
