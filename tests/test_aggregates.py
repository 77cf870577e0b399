"""Aggregates, set operations, observation and user extension points."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linewise.operators.aggregates import (
    count_per_key,
    fold_values,
    group_by_key,
    mean_global,
    mean_per_key,
    sum_global,
    sum_per_key,
    without_default,
)
from linewise.operators.custom import (
    MEAN_CALLBACKS,
    MEAN_EXPRESSION,
    SUMMARY_CALLBACKS,
    MergeableAggregate,
    udf_predicate,
    udf_scalar,
    udtf_rows,
)
from linewise.operators.observe import line_metrics, tap_observe
from linewise.operators.setops import branch_labels, union_all
from linewise.plans.readings import mean_report_job

MEAN_INPUT = [15.0, 5.0, 7.0, 7.0, 9.0, 23.0, 13.0, 5.0]


def two_partitions(spark):
    """15 alone in one partition and the other seven in a second one."""
    first = spark.createDataFrame([(15.0,)], "value double").coalesce(1)
    rest = spark.createDataFrame([(v,) for v in MEAN_INPUT[1:]], "value double").coalesce(1)
    return first.union(rest)


def test_mean_report_line(spark):
    rows = mean_report_job(two_partitions(spark)).collect()
    assert [(r.mean, r.line) for r in rows] == [(10.5, "Average: 10.5")]


def test_mean_of_nothing_has_no_row_unless_defaults(spark):
    empty = spark.createDataFrame([], "value double")
    assert mean_global(empty, "value").collect() == []
    (row,) = mean_global(empty, "value", keep_default=True).collect()
    assert math.isnan(row.mean)
    nulls = spark.createDataFrame([(None,), (None,)], "value double")
    assert mean_global(nulls, "value").collect() == []


def test_mean_with_nan_is_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "value double")
    (row,) = mean_global(df, "value").collect()
    assert math.isnan(row.mean)
    (cb,) = MEAN_CALLBACKS.run(df, "value").collect()
    assert math.isnan(cb.mean) and cb.n == 2


def test_sum_global_of_nothing_is_zero(spark):
    empty = spark.createDataFrame([], "value int")
    assert sum_global(empty, F.col("value").cast("bigint")).collect()[0].total == 0


def test_sums_do_not_wrap(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 1), ("k", 2147483647)], "k string, v int")
    assert sum_per_key(df, ["k"], F.col("v").cast("bigint")).collect()[0].total == 4294967295
    lists = spark.createDataFrame([([2147483647, 2147483647, None],), ([],), (None,)], "v array<int>")
    got = [r[0] for r in lists.select(fold_values("v")).collect()]
    assert got == [4294967294, 0, None]


def test_group_then_fold_equals_per_key_sum(spark):
    rows = [("a", 1), ("b", 1), ("a", 1), ("c", 1), ("a", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    pages = group_by_key(df, ["k"], "v").select("k", fold_values("values").alias("n"))
    grouped = sum_per_key(pages, ["k"], "n")
    direct = count_per_key(df, ["k"])
    assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, direct.collect()))


def test_without_default_drops_empty_aggregate(spark):
    empty = spark.createDataFrame([], "value double")
    agg = empty.agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("_n"))
    assert without_default(agg).collect() == []


def test_union_keeps_duplicates(spark):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    assert Counter(r.v for r in union_all([df, df]).collect()) == Counter({1: 2, 2: 2})


def test_branches_may_overlap_in_one_pass(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    out = branch_labels(df, {"small": F.col("v") < 3, "odd": F.col("v") % 2 == 1})
    got = Counter((r.label, r.v) for r in out.collect())
    assert got == Counter({("small", 1): 1, ("small", 2): 1, ("odd", 1): 1, ("odd", 3): 1})


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_callback_mean_matches_builtin(spark, partitions):
    df = spark.createDataFrame(
        [(f"s{i % 4}", float(i) if i % 5 else None) for i in range(200)], "series string, value double"
    ).repartition(partitions)
    expr = {r.series: (r.n, r.mean) for r in MEAN_EXPRESSION.run(df, "value", ["series"]).collect()}
    cb = {r.series: (r.n, r.mean) for r in MEAN_CALLBACKS.run(df, "value", ["series"]).collect()}
    builtin = {r.series: r.m for r in df.groupBy("series").agg(F.avg("value").alias("m")).collect()}
    assert expr.keys() == cb.keys() == builtin.keys()
    for k in builtin:
        assert cb[k][0] == expr[k][0]
        assert cb[k][1] == pytest.approx(builtin[k]) and expr[k][1] == pytest.approx(builtin[k])


def test_callback_mean_global_partition_independent(spark):
    (row,) = MEAN_CALLBACKS.run(two_partitions(spark), "value").collect()
    assert row.mean == 10.5 and row.n == 8
    empty = spark.createDataFrame([], "value double")
    assert MEAN_CALLBACKS.run(empty, "value").collect() == []


def test_callback_flushes_states_at_the_limit(spark):
    small_flush = MergeableAggregate(**{**MEAN_CALLBACKS.__dict__, "flush_keys": 2})
    df = spark.createDataFrame([(f"k{i % 10}", 1.0) for i in range(100)], "k string, value double")
    got = {r.k: r.n for r in small_flush.run(df, "value", ["k"]).collect()}
    assert got == {f"k{i}": 10 for i in range(10)}


def test_callback_keys_stay_exact(spark):
    # Neighbouring integers that are one number as doubles, and null beside NaN.
    rows = [(2**53, float("nan")), (2**53 + 1, None), (None, 1.0), (None, float("nan")), (2**53, float("nan"))]
    df = spark.createDataFrame([(*r, 2.0) for r in rows], "id bigint, x double, value double").repartition(3)
    found = MEAN_CALLBACKS.run(df, "value", ["id", "x"]).collect()
    assert Counter((r.id, str(r.x), r.n) for r in found) == Counter(
        [(2**53, "nan", 2), (2**53 + 1, "None", 1), (None, "1.0", 1), (None, "nan", 1)]
    )


def test_row_generator_gets_exact_integers(spark):
    df = spark.createDataFrame([(2**53 + 1,), (None,)], "id bigint")
    rows = udtf_rows(df, lambda r: [(r["id"], type(r["id"]).__name__)], "id bigint, kind string").collect()
    assert {tuple(r) for r in rows} == {(2**53 + 1, "int"), (None, "NoneType")}


def test_grouped_pages_hold_every_value_once(spark):
    df = spark.createDataFrame([("k", s) for s in "dbca"], "k string, v string").repartition(2)
    pages = group_by_key(df, ["k"], "v").collect()
    assert all(p["values"] == sorted(p["values"]) for p in pages)
    assert sorted(v for p in pages for v in p["values"]) == list("abcd")


def test_summary_callbacks_with_all_null_key(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "series string, value double")
    got = {r.series: r for r in SUMMARY_CALLBACKS.run(df, "value", ["series"]).collect()}
    assert (got["a"].n, got["a"].min_value, got["a"].max_value, got["a"].mean) == (2, 1.0, 3.0, 2.0)
    assert got["b"].n == 0 and got["b"].min_value is None and math.isnan(got["b"].mean)


def test_mean_per_key_nan_for_empty_key(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", None)], "k string, value double")
    got = {r.k: (r.n, r.mean) for r in mean_per_key(df, ["k"], "value").collect()}
    assert got["a"] == (1, 2.0) and got["b"][0] == 0 and math.isnan(got["b"][1])


def test_udf_scalar_predicate_and_udtf(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "value string")
    upper = udf_scalar(lambda s: s.str.upper(), "string")
    assert [r[0] for r in df.select(upper("value")).collect()] == ["A B", "", "C"]
    plain = udf_scalar(lambda s: len(s), "int", vectorized=False)
    assert [r[0] for r in df.select(plain("value")).collect()] == [3, 0, 1]
    kept = udf_predicate(df, F.length("value") > 0)
    assert kept.count() == 2
    rows = udtf_rows(df, lambda r: [(w, len(w)) for w in r["value"].split(" ") if w], "word string, size int")
    assert sorted(map(tuple, rows.collect())) == [("a", 1), ("b", 1), ("c", 1)]


def test_observe_reports_without_second_read(spark, out_dir):
    df = spark.createDataFrame([(1, ""), (2, "abc"), (3, "de")], "line_id bigint, value string")
    observed, observation = tap_observe(df, "probe", line_metrics())
    assert sorted(r.line_id for r in observed.collect()) == [1, 2, 3]
    assert dict(observation.get) == {"rows": 3, "empty_lines": 1, "max_length": 3}


def test_map_entries_round_trip(spark, data_dir):
    import os

    from linewise.operators.records import explode_map_entries, gather_map_entries
    from linewise.sources.tables import read_table

    entries = read_table(spark, os.path.join(data_dir, "sf0.001"), "int_lists", ["map_id", "entry_key", "values"])
    maps = gather_map_entries(entries, ("map_id",), "entry_key", "values")
    back = explode_map_entries(maps, "entries", keep=("map_id",))

    def as_rows(df):
        return Counter((r.map_id, r.entry_key, None if r["values"] is None else tuple(r["values"])) for r in df.collect())

    assert as_rows(back) == as_rows(entries)


def test_score_means_and_rejects_split_the_lines(spark):
    from linewise.plans.numbers import subject_score_means_job, subject_score_rejects_job

    # Invented score lines, malformed ones included.
    values = ["maths,52", "maths,48", " maths,70", "maths, 70", "maths,70.5", "maths,n/a", "maths",
              "", "art,-3,retake", "art,7\r", "art,", ",5"]
    df = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    means = {r.subject: (r.n, r.mean) for r in subject_score_means_job(df).collect()}
    assert means == {"maths": (2, 50.0), " maths": (1, 70.0), "art": (1, -3.0), "": (1, 5.0)}
    rejects = {values[r.line_id]: r.reason for r in subject_score_rejects_job(df).collect()}
    assert rejects == {"maths, 70": "score", "maths,70.5": "score", "maths,n/a": "score", "maths": "fields",
                       "": "fields", "art,7\r": "score", "art,": "fields"}
    assert sum(n for n, _ in means.values()) + len(rejects) == len(values)
