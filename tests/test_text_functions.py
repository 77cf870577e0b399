"""Splitting, trimming, token counting and rendering, on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.functions.render import double_text, java_double_string, list_text
from linewise.functions.text import (
    field_at,
    field_count,
    java_trim,
    split_fields,
    strip_final_cr,
    token_count,
    tokens,
)


def java_split(line: str, sep: str) -> list[str]:
    """Java's String.split with a one-character literal separator, for comparison."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ODD_LINES = [
    "1,Ada,x,Accounts",
    "2,Ada,x,Accounts,extra",
    "3,Bo,x, Accounts",
    "4,Cy,x,HR\t",
    "8, Ada,x,Accounts,,",
    '9,"Ed,Jr",x,Accounts',
    "",
    ",,,",
    "a,b,c,",
    ",a",
    "a,,b",
    "1,Ada,x",
    "x ,y,z,w\r",
]


def test_field_split_matches_java(spark):
    df = spark.createDataFrame([(v,) for v in ODD_LINES], "value string")
    rows = df.select("value", split_fields("value").alias("f"), field_count("value").alias("n")).collect()
    for row in rows:
        expected = java_split(row.value, ",")
        assert row.f == expected, row.value
        assert row.n == len(expected), row.value


def test_null_lines_stay_null(spark):
    df = spark.createDataFrame([(None,)], "value string")
    row = df.select(field_count("value").alias("n"), token_count("value").alias("t"), field_at("value", 0).alias("f")).first()
    assert (row.n, row.t, row.f) == (None, None, None)


def test_field_at_null_when_short(spark):
    df = spark.createDataFrame([(v,) for v in ["a,b,c,", "a,b,c,d", "", ",,,"]], "value string")
    got = [r[0] for r in df.select(field_at("value", 3)).collect()]
    assert got == [None, "d", None, None]
    got0 = [r[0] for r in df.select(field_at("value", 0)).collect()]
    assert got0 == ["a", "a", "", None]


TOKEN_CASES = [
    ("a b", 2),
    ("a  b", 3),
    (" a", 2),
    ("a  ", 1),
    ("   ", 0),
    ("", 1),
    ("a\tb", 1),
    ("a b c\r", 2),
]


def test_token_counts_follow_java_split(spark):
    df = spark.createDataFrame([(line,) for line, _ in TOKEN_CASES], "value string")
    rows = df.select("value", token_count("value").alias("n"), tokens("value").alias("t")).collect()
    for row, (_, expected) in zip(rows, TOKEN_CASES):
        assert row.n == expected, repr(row.value)
        assert row.t == java_split(row.value, " "), repr(row.value)
    assert sum(n for _, n in TOKEN_CASES[:7]) == 10


def test_java_trim_keeps_no_break_space(spark):
    values = ["\t Accounts\r", "Accounts ", "\x00HR\x1f", " ", ""]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(java_trim("value")).collect()]
    assert got == ["Accounts", "Accounts ", "HR", "", ""]


def test_strip_final_cr_removes_one(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("",)], "value string")
    got = [r[0] for r in df.select(strip_final_cr("value")).collect()]
    assert got == ["a", "a\r", "a\rb", ""]


@pytest.mark.parametrize(
    "value, text",
    [
        (10.5, "10.5"),
        (49.0, "49.0"),
        (0.001, "0.001"),
        (1e-5, "1.0E-5"),
        (12500000.0, "1.25E7"),
        (1e7, "1.0E7"),
        (9999999.0, "9999999.0"),
        (-2.5e-4, "-2.5E-4"),
        (2.82879384806159e17, "2.82879384806159E17"),
        (1e23, "1.0E23"),
        (float("nan"), "NaN"),
        (float("inf"), "Infinity"),
        (0.0, "0.0"),
        (-0.0, "-0.0"),
        (123.456, "123.456"),
    ],
)
def test_java_double_string(value, text):
    assert java_double_string(value) == text
    if text not in ("NaN", "Infinity"):
        assert float(text) == value


def test_double_text_column_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(10.5,), (None,), (float("nan"),)], "d double")
    got = [r[0] for r in df.select(double_text("d")).collect()]
    assert got == ["10.5", None, "NaN"]


def test_list_text_renders_java_lists(spark):
    df = spark.createDataFrame(
        [([1, 2, 3],), ([],), (None,), ([None, -2147483648],)], "v array<int>"
    )
    got = [r[0] for r in df.select(list_text("v")).collect()]
    assert got == ["[1, 2, 3]", "[]", "null", "[null, -2147483648]"]


def test_number_text_passes_null(spark):
    df = spark.createDataFrame([(-2147483648,), (None,), (0,)], "v int")
    got = [r[0] for r in df.select(F.col("v").cast("string")).collect()]
    assert got == ["-2147483648", None, "0"]
