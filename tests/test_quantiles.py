"""Monthly quantiles from stored daily summaries against the sorted values."""

from __future__ import annotations

import datetime as dt
import os
import random
from bisect import bisect_left, bisect_right

import pytest

from linewise.plans.readings import daily_summaries_job, monthly_quantiles_job, series_quantiles_monthly
from linewise.sources.tables import SCHEMAS, read_table


def check(readings, found):
    """Every quantile is within a hundredth of n in rank, and n is exact."""
    values = {}
    for r in {r.reading_id: r for r in readings}.values():
        if r.value is not None and r.value == r.value:
            values.setdefault((r.series, r.taken_at.date().replace(day=1)), []).append(r.value)
    assert {(r.series, r.month): r.n for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        own = sorted(values[r.series, r.month])
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert bisect_right(own, v) >= (q - 0.01) * r.n
            assert r.n - bisect_left(own, v) >= (1 - q - 0.01) * r.n


def test_quantiles_of_many_values(spark):
    """Made-up readings with a hot series, ties, late months, repeats, nulls and NaN."""
    pick = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(60_000):
        series = "hot" if i % 3 else f"s{i % 40}"
        value = pick.choice([None, float("nan"), 7.0, 7.0, pick.gauss(0, 1e3), pick.expovariate(1)])
        rows.append((i, series, start + dt.timedelta(minutes=pick.randrange(80_000)), start, value))
    df = spark.createDataFrame(rows + rows[:20_000], SCHEMAS["readings"]).repartition(9)
    check(df.collect(), monthly_quantiles_job(daily_summaries_job(df)).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quantiles_of_the_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    check(read_table(spark, folder, "readings").collect(), series_quantiles_monthly(spark, folder).collect())


def test_no_values(spark):
    df = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), None, None)], SCHEMAS["readings"])
    assert monthly_quantiles_job(daily_summaries_job(df)).count() == 0
