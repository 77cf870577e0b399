"""Record operators on small made-up lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from linewise.operators.records import (
    filter_equals,
    filter_trimmed_equals,
    flat_map_tokens,
    key_by,
    map_constant,
    map_elements,
    split_records,
    with_field_count,
    with_token_count,
)
from linewise.operators.setops import branch_frames


def frame(spark):
    # made-up record lines with padding and a short line
    values = ["1,Ada,x,Accounts", "2,Bo,x, HR ", "3,Cy,x,hr", "a,b"]
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")


def test_split_and_count_fields(spark):
    rows = split_records(frame(spark)).collect()
    assert [r.n_fields for r in rows] == [4, 4, 4, 2]
    assert rows[1].fields == ["2", "Bo", "x", " HR "]
    assert [r.n_fields for r in with_field_count(frame(spark)).collect()] == [4, 4, 4, 2]


def test_filters_and_keys(spark):
    df = split_records(frame(spark)).withColumn("department", F.get("fields", 3))
    assert [r.line_id for r in filter_equals(df, "department", "Accounts").collect()] == [0]
    assert [r.line_id for r in filter_trimmed_equals(df, "department", ["HR"]).collect()] == [1]
    keyed = key_by(df.where(F.col("n_fields") >= 4), {"name": F.get("fields", 1)}).collect()
    assert [(r.name, r.value) for r in keyed] == [("Ada", 1), ("Bo", 1), ("Cy", 1)]


def test_constants_tokens_and_maps(spark):
    df = frame(spark)
    assert [r.one for r in map_constant(df).collect()] == [1, 1, 1, 1]
    assert dict(map_constant(df).dtypes)["one"] == "bigint"
    words = spark.createDataFrame([(1, "a  b"), (2, "   ")], "line_id bigint, value string")
    rows = flat_map_tokens(words, keep=("line_id",)).collect()
    assert [(r.line_id, r.position, r.token) for r in rows] == [(1, 0, "a"), (1, 1, ""), (1, 2, "b")]
    assert [r.n_tokens for r in with_token_count(words).collect()] == [3, 0]
    upper = map_elements(df, {"shout": F.upper("value")}, keep=("line_id",)).collect()
    assert upper[0].shout == "1,ADA,X,ACCOUNTS"


def test_branch_frames_may_overlap(spark):
    df = frame(spark)
    branches = branch_frames(df, {"low": F.col("line_id") < 2, "odd": F.col("line_id") % 2 == 1})
    got = {k: sorted(r.line_id for r in v.collect()) for k, v in branches.items()}
    assert got == {"low": [0, 1], "odd": [1, 3]}
    assert Counter(len(v) for v in got.values()) == Counter({2: 2})
