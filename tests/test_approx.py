"""Approximate aggregates checked against exact answers within their bounds."""

import math
from collections import Counter, defaultdict

from pricetrail.operators import approx
from pricetrail.sources import read_ledger


def test_distinct_items_per_day_within_five_percent(spark, folder_odd):
    led = read_ledger(spark, folder_odd)
    exact = defaultdict(set)
    for d, item in led.select("business_date", "item").collect():
        if d is not None:
            exact[d]
            if item is not None:
                exact[d].add(item)
    got = {r[0]: r[1] for r in approx.distinct_items_per_day(led).collect()}
    assert set(got) == set(exact)
    for d, names in exact.items():
        assert abs(got[d] - len(names)) <= 0.05 * len(names)


def test_heavy_hitters_bounds(spark, folder_odd):
    led = read_ledger(spark, folder_odd)
    counts = Counter(r[0] for r in led.select("item").collect() if r[0] is not None)
    n = sum(counts.values())
    got = {r[0]: r[1] for r in approx.heavy_hitters(led).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.05 * counts[item]


def test_quantiles_are_actual_prices_near_their_rank(spark, folder_odd):
    led = read_ledger(spark, folder_odd)
    prices = defaultdict(list)
    for item, p in led.select("item", "price").collect():
        if item is not None and p is not None and not math.isnan(p):
            prices[item].append(p)
    got = {r[0]: (r[1], r[2]) for r in approx.price_quantiles(led).collect()}
    assert set(got) == set(prices)
    for item, values in prices.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.9), got[item]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
