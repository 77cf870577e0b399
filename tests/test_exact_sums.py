"""Sums of doubles that no order or partitioning changes, against math.fsum."""

from __future__ import annotations

import math
import random

from linewise.operators.aggregates import exact_sum_per_key
from linewise.plans.readings import series_means_exact_job


def test_equals_fsum_however_the_rows_are_dealt(spark):
    pick = random.Random(8)
    values = {
        "mixed": [pick.gauss(0, 1) * 10 ** pick.randint(-12, 12) for _ in range(3000)],
        "cancel": [1e16, 1.0, -1e16, 1e-3] * 100,
        "tiny": [5e-324] * 7 + [2.2e-308, -1e-310, 0.0, -0.0],
        "huge": [1.7e308, -1.7e308, 1e292, 3.0],
        "powers": [2.0**i for i in range(-1074, 1023, 7)] + [2.0**i - 2.0 ** (i - 53) for i in range(60)],
    }
    rows = [(k, v) for k, own in values.items() for v in own] + [("mixed", None), ("none", None), (None, 1.5)]
    want = {k: (len(own), math.fsum(own)) for k, own in values.items()} | {"none": (0, 0.0), None: (1, 1.5)}
    for parts in (1, 5, 13):
        pick.shuffle(rows)
        df = spark.createDataFrame(rows, "k string, v double").repartition(parts)
        assert {r.k: (r.n, r.total) for r in exact_sum_per_key(df, ["k"], "v").collect()} == want


def test_values_that_are_not_finite(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("a", inf), ("a", 1.0), ("b", inf), ("b", -inf), ("c", nan), ("c", 1.0), ("d", 1.7e308), ("d", 1.7e308)]
    found = {r.k: r.total for r in exact_sum_per_key(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert found["a"] == found["d"] == inf and math.isnan(found["b"]) and math.isnan(found["c"])


def test_means_are_equal_in_every_run(spark):
    pick = random.Random(6)
    rows = [(f"s{i % 3}", pick.gauss(20, 1e5)) for i in range(5000)] + [("empty", None)]
    runs = []
    for parts in (2, 9):
        pick.shuffle(rows)
        df = spark.createDataFrame(rows, "series string, value double").repartition(parts)
        runs.append({r.series: repr(r.mean) for r in series_means_exact_job(df).collect()})
    assert runs[0] == runs[1] and runs[0]["empty"] == "nan"
