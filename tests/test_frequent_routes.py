"""Frequent zone routes against a count of every ordered choice of zones."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from fleetlake.operators.routes import frequent_routes, visit_sequences

VISITS = "vin string, zone_ord int, entered_at timestamp, left_at timestamp"


def test_routes_equal_a_count_of_all_orders(spark):
    draw = random.Random(3)
    rows = [(str(i), [draw.choice([1, 1, 2, 3, 4, 5]) for _ in range(draw.randint(0, 7))]) for i in range(80)]
    counts = Counter(route for _, zones in rows for n in (1, 2, 3) for route in set(combinations(zones, n)))
    got = frequent_routes(spark.createDataFrame(rows, "vin string, zones array<int>"), 0.1, 2, 3).collect()
    want = {r: (n, n / 80, n / counts[r[:-1]]) for r, n in counts.items() if len(r) > 1 and n >= 8}
    assert {tuple(r.zones): (r.sequences, r.share, r.follow_share) for r in got} == want
    assert len(got) == len(want) > 10


def test_few_sequences_have_no_frequent_routes(spark):
    rows = spark.createDataFrame([("a", [1, 2])] * 2, "vin string, zones array<int>")
    assert frequent_routes(rows).isEmpty() and frequent_routes(rows.limit(0)).isEmpty()
    assert [tuple(r) for r in frequent_routes(rows.union(rows.limit(1))).collect()] == [([1, 2], 3, 1.0, 1.0)]


def test_visits_in_order_by_month(spark):
    at = lambda month, day: dt.datetime(2025, month, day)
    rows = [("a", 2, at(1, 9), at(1, 9)), ("a", 1, at(1, 3), at(1, 4)), ("a", 1, at(1, 5), at(1, 5)),
            ("a", 1, at(1, 20), at(1, 20)), ("a", 7, at(2, 1), at(2, 1)), ("b", 3, at(1, 1), at(2, 2))]
    got = visit_sequences(spark.createDataFrame(rows, VISITS)).collect()
    assert sorted((r.vin, r.month.month, r.zones) for r in got) == [("a", 1, [1, 2, 1]), ("a", 2, [7]), ("b", 1, [3])]
