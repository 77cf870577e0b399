"""Property tests over generated lines: split rules, branch merging, partitioning.

Each example builds one DataFrame from a generated list of lines, so Spark
runs once per example.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewise.functions.text import field_at, field_count, has_fields, split_fields, token_count
from linewise.operators.setops import union_all
from linewise.plans import dept

# Made-up line text over the characters that matter to splitting and trimming.
ALPHABET = st.sampled_from(list("ab, \t\r\xa0") + ["Accounts", "HR", "é"])
LINE = st.lists(ALPHABET, max_size=12).map("".join)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def java_split(line: str, sep: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_split_functions_agree_with_java(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, value string")
    rows = df.select(
        "id",
        split_fields("value").alias("fields"),
        field_count("value").alias("n"),
        has_fields("value", 4).alias("four"),
        field_at("value", 3).alias("f3"),
        token_count("value").alias("tokens"),
    ).collect()
    for row in rows:
        line = lines[row.id]
        fields = java_split(line, ",")
        assert row.fields == fields
        assert row.n == len(fields)
        assert row.four == (len(fields) >= 4)
        assert row.f3 == (fields[3] if len(fields) > 3 else None)
        assert row.tokens == len(java_split(line, " "))


RECORD = st.tuples(
    st.sampled_from(["Ada", " Ada", "", "Bo"]),
    st.sampled_from(["Accounts", " Accounts", "HR\t", "hr", "HR", "Finance", "Accounts\xa0"]),
    st.booleans(),
).map(lambda t: f"1,{t[0]},x,{t[1]}" + (",1-01-2024" if t[2] else ""))


def lines_frame(spark, values, partitions):
    rows = [(i, "f.txt", i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, value string")
    return df.repartition(partitions)


@SETTINGS
@given(st.lists(RECORD, max_size=60), st.integers(min_value=1, max_value=6))
def test_one_scan_branches_equal_union_of_branches(spark, records, partitions):
    df = lines_frame(spark, records, partitions)
    merged = dept.label_counts_job(df, "drop")
    separate = union_all(
        [dept.label_counts_job(df, "drop", labels=[label]) for label in ("Accounts", "HR")]
    )
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, separate.collect()))


@SETTINGS
@given(st.lists(RECORD, max_size=60), st.integers(min_value=1, max_value=6))
def test_counts_do_not_depend_on_partitioning(spark, records, partitions):
    one = dept.name_counts_job(lines_frame(spark, records, 1), "drop")
    many = dept.name_counts_job(lines_frame(spark, records, partitions), "drop")
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, many.collect()))
    expected = Counter(r.split(",")[1] for r in records if r.split(",")[3] == "Accounts")
    assert Counter({r.name: r.n for r in one.collect()}) == expected


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), max_size=50))
def test_int_total_is_exact(spark, values):
    from linewise.plans.numbers import int_total_job

    df = spark.createDataFrame([(v,) for v in values], "value int")
    (row,) = int_total_job(df).collect()
    assert row.total == sum(values) and row.line == str(sum(values))


def test_fields_joined_give_the_line_without_trailing_commas(spark):
    values = ["a,b,,", ",x", "", ",,", "p,q"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [",".join(r[0]) for r in df.select(split_fields("value")).collect()]
    assert got == [v.rstrip(",") for v in values]
    assert df.where(F.col("value") == "").count() == 1
