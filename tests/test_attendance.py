"""Attendance from lines with quotes, repeats, gaps and unreal days."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linewise.functions.text import piece_text, quoted_pieces
from linewise.operators.custom import udtf_per_key
from linewise.plans import attendance
from linewise.sources.tables import LINE_TABLE_SCHEMA

D = dt.date


def line_table(spark, values, start=dt.datetime(2024, 5, 1)):
    """Made-up lines, each landing a day after the one before."""
    rows = [(i, "f.txt", i + 1, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_TABLE_SCHEMA)


@pytest.mark.parametrize(
    "line, fields",
    [
        ('1,"Ada, Jr",3', ["1", "Ada, Jr", "3"]),
        ('1,"a ""q"" b",', ["1", 'a "q" b', ""]),
        ('"","""",""""""', ["", '"', '""']),
        ('a"b, "c",d', ['a"b', ' "c"', "d"]),
        ("", [""]),
        (",,", ["", "", ""]),
        ('1,"open,3', None),
        ('1,"a"x,3', None),
        ('1,"a" ,3', None),
        ('1,"a"\r', None),
        ('"', None),
        ("ä, b\r", ["ä", " b\r"]),
        ('"' + 'x""' * 20_000 + '",y', ['x"' * 20_000, "y"]),
    ],
)
def test_quoted_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "v string").select(quoted_pieces("v").alias("p"))
    found = df.select(F.transform("p", piece_text)).first()[0]
    assert found == fields


def test_load_keeps_each_attendance_once(spark, tmp_path):
    values = [
        '1,"Ada, Jr",10,Sales,5-01-2024',
        '1,"Ada, Jr",10,Sales,5-01-2024',
        " 1 ,Ada, 10,Sales\t,05-01-2024\r",
        '1,"Ada,10,Sales,5-01-2024',
        "1,Ada,10,Sales,31-02-2024",
        "1,Ada,10,Sales",
        "",
        '1,"5-01-2024",,,"5-01-2024",note',
    ]
    lines = line_table(spark, values)
    lines.write.parquet(f"{tmp_path}/dept_lines.parquet")
    out = f"{tmp_path}/out"
    found = {tuple(r) for r in attendance.dept_attendance_load(spark, str(tmp_path), out).collect()}
    day, first = D(2024, 1, 5), dt.datetime(2024, 5, 1)
    assert found == {
        ("1", "Ada, Jr", "10", "Sales", day, first),
        ("1", "Ada", "10", "Sales", day, first + dt.timedelta(days=2)),
        ("1", "5-01-2024", "", "", day, first + dt.timedelta(days=7)),
    }
    aside = attendance.unreadable_lines(spark, out)
    assert sorted(r.line_id for r in aside.collect()) == [3, 4, 5, 6]
    # The same files once more, later: nothing changes.
    again = lines.unionByName(lines.withColumn("loaded_at", F.expr("loaded_at + interval 9 days")))
    kept = attendance.attendance_rows_job(again).where("_kind = 'attendance'")
    assert {tuple(r) for r in kept.select(*attendance.ATTENDANCE_KEYS, "first_loaded_at").collect()} == found


def test_runs_cross_months_and_leap_days(spark):
    days = ["29-02-2024", "28-02-2024", "1-03-2024", "28-02-2024", "01-03-2024", "31-12-2023", "1-01-2024", "30-02-2024"]
    values = [f"A,x,1,HR,{d}" for d in days] + ["a,x,1,HR,1-03-2024 ", ",,,,2-03-2024", "B,x,1,HR", ""]
    found = attendance.attendance_runs_job(line_table(spark, values)).collect()
    assert Counter(tuple(r) for r in found) == Counter([
        ("A", D(2023, 12, 31), D(2024, 1, 1), 2, None),
        ("A", D(2024, 2, 28), D(2024, 3, 1), 3, 57),
        ("a", D(2024, 3, 1), D(2024, 3, 1), 1, None),
        ("", D(2024, 3, 2), D(2024, 3, 2), 1, None),
    ])


def test_holidays(spark):
    listed = {(r.day, r.holiday) for r in attendance.holidays(spark).where("year(day) in (2024, 2025, 1961, 2038)").collect()}
    for sunday in (D(2024, 3, 31), D(2025, 4, 20), D(1961, 4, 2), D(2038, 4, 25)):
        assert (sunday - dt.timedelta(days=2), "Good Friday") in listed
        assert (sunday + dt.timedelta(days=1), "Easter Monday") in listed
    assert len(listed) == 16
    values = ["1,x,1,HR,29-03-2024", "1,y,2,IT, 29-03-2024", "1,x,1,HR,30-03-2024", "2,x,1,HR,1-01-2025", "2,x,1,HR,25-12-24"]
    found = attendance.holiday_attendance_job(line_table(spark, values)).collect()
    assert sorted(map(tuple, found)) == [("1", D(2024, 3, 29), "Good Friday"), ("2", D(2025, 1, 1), "New Year")]


def test_row_generator_per_key(spark):
    rows = [(k, i, float("nan") if k == 2 else float(k)) for i in range(50) for k in (1, 2)]
    df = spark.createDataFrame(rows, "k int, i int, x double").repartition(7)

    def steps(own):
        before = None
        for x, k, i in own:
            if before is not None and i != before + 1:
                raise ValueError("rows out of order")
            before = i
        yield k, before + 1

    found = udtf_per_key(df, steps, "k int, n int", ["x"], ["i"]).collect()
    assert sorted(map(tuple, found)) == [(1, 50), (2, 50)]
    empty = udtf_per_key(df.where("i < 0"), steps, "k int, n int", ["x"], ["i"])
    assert empty.count() == 0


def test_attendance_rows_are_grouped_by_narrow_keys(spark):
    lines = line_table(spark, [])
    plan = attendance.attendance_rows_job(lines)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.search(r"Aggregate \[([^\]]*)\]", plan)[1].split(", ")
    assert len(keys) == len(attendance.ATTENDANCE_KEYS) + 1


def test_unsorted_writes_puts_the_setting_back(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with attendance.unsorted_writes(spark, 2):
        assert spark.conf.get(setting) == "2"
    assert spark.conf.get(setting) == before
