"""Attendance from department record lines.

A line ``employee,name,dept_id,department,day`` records that an employee was
there on a day.  Lines are repeated, files are delivered twice and land late, so
every job works on distinct employees and days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import field_at, java_trim, piece_text, quoted_pieces
from linewise.operators.custom import udtf_per_key
from linewise.plans.dept import DAY_FORMAT, DAY_PATTERN, QUARANTINE_COLUMNS, read_quarantine, read_routed
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table

ATTENDANCE_KEYS = ("employee", "name", "dept_id", "department", "day")


def calendar_day(text: Column) -> Column:
    """The day that ``text`` holds as d-mm-yyyy between blanks; null if it is no real day."""
    trimmed = java_trim(text)
    return F.when(trimmed.rlike(DAY_PATTERN), F.try_to_date(trimmed, DAY_FORMAT))


def attendance_rows_job(lines: DataFrame) -> DataFrame:
    """Distinct attendances and unreadable lines, as rows of one aggregation.

    Quoted fields may hold commas.  ``_kind`` is ``attendance`` for a row with
    the trimmed fields, the day and first_loaded_at, its earliest delivery, and
    ``short`` for a line with a broken quote or without a real day, which keeps
    its own columns.  Every line is parsed once.
    """
    pieces = lines.withColumn("_pieces", quoted_pieces("value"))

    def field(i: int) -> Column:
        return java_trim(piece_text(F.get("_pieces", F.lit(i))))

    parsed = pieces.withColumn("_day", calendar_day(field(4)))
    readable = F.col("_day").isNotNull()
    fields = [F.when(readable, field(i)).alias(k) for i, k in enumerate(ATTENDANCE_KEYS[:4])]
    tagged = parsed.select(
        *fields,
        F.col("_day").alias("day"),
        F.when(~readable, F.struct(*QUARANTINE_COLUMNS)).alias("_line"),
        "loaded_at",
    )
    # Nearly every row is a group of its own, so the keys stay narrow: one null stands for all columns of a line.
    rows = tagged.groupBy(*ATTENDANCE_KEYS, "_line").agg(F.min("loaded_at").alias("first_loaded_at"))
    return rows.select(
        F.when(F.col("_line").isNull(), "attendance").otherwise("short").alias("_kind"),
        *ATTENDANCE_KEYS,
        *[F.col(f"_line.{c}").alias(c) for c in QUARANTINE_COLUMNS],
        "first_loaded_at",
    )


def attendance_runs_job(lines: DataFrame) -> DataFrame:
    """employee, first_day, last_day, n_days and days_absent of every run of consecutive days.

    ``days_absent`` is null for an employee's first run.  Lines without a real
    day are skipped.  Repeats go before the days are handed to Python, so an
    employee is never more than one row per calendar day there.
    """
    days = lines.select(field_at("value", 0).alias("employee"), calendar_day(field_at("value", 4)).alias("day"))
    return udtf_per_key(
        days.where("day is not null").distinct(),
        day_runs,
        "employee string, first_day date, last_day date, n_days bigint, days_absent bigint",
        keys=["employee"],
        order=["day"],
    )


def day_runs(days: Iterable[tuple[str, dt.date]]) -> Iterator[tuple]:
    """Join one employee's days, in order, into runs."""
    first = last = absent = None
    for employee, day in days:
        if last is not None and (gap := (day - last).days) > 1:
            yield employee, first, last, (last - first).days + 1, absent
            first, absent = None, gap - 1
        first, last = first or day, day
    yield employee, first, last, (last - first).days + 1, absent


def easter_sunday(year: Column) -> Column:
    """Easter Sunday of a year in the Gregorian calendar of the Western churches.

    The full moon after 21 March follows from the year's place in the 19-year
    moon cycle, corrected once a century; Easter is the Sunday after it.
    """
    century = F.floor(year / 100)
    place = year % 19
    leap_days = century - F.floor(century / 4)  # century years that had no leap day
    moon_shift = F.floor((8 * century + 13) / 25)
    age = F.pmod(19 * place + leap_days - moon_shift + 15, F.lit(30))
    # The two latest full moons are moved forward so that no moon cycle repeats a date.
    age = age - F.when((age == 29) | ((age == 28) & (place > 10)), 1).otherwise(0)
    full_moon = F.date_add(F.make_date(year, F.lit(3), F.lit(21)), age.cast("int"))
    return F.next_day(full_moon, "Sunday")


def holidays(spark: SparkSession) -> DataFrame:
    """day and holiday: the public holidays of the years 1 to 9999, about 40,000 rows."""
    years = spark.range(1, 10_000).select(F.col("id").alias("year"), easter_sunday(F.col("id")).alias("easter"))
    named = {
        "New Year": F.make_date("year", F.lit(1), F.lit(1)),
        "Good Friday": F.date_sub("easter", 2),
        "Easter Monday": F.date_add("easter", 1),
        "Christmas": F.make_date("year", F.lit(12), F.lit(25)),
    }
    return years.select(F.explode(F.create_map(*[c for k, v in named.items() for c in (v, F.lit(k))])).alias("day", "holiday"))


def holiday_attendance_job(lines: DataFrame) -> DataFrame:
    """employee, day and holiday: who was there on a public holiday."""
    days = lines.select(field_at("value", 0).alias("employee"), calendar_day(field_at("value", 4)).alias("day"))
    return days.join(F.broadcast(holidays(lines.sparkSession)), "day").select("employee", "day", "holiday").distinct()


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let tasks write to up to ``folders`` partition folders at once.

    Otherwise each task first sorts its rows by folder, which takes as much
    memory again as its aggregation.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, folders)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def dept_attendance_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed attendance table; unreadable lines are stored beside it for review.

    Read them with :func:`unreadable_lines`.
    """
    out = out_dir or fresh_dir(spark, "dept_attendance_load")
    rows = attendance_rows_job(read_table(spark, base_dir, "dept_lines"))
    with unsorted_writes(spark, 2):
        rows.write.partitionBy("_kind").mode("errorifexists").parquet(f"{out}/routed")
    return read_routed(spark, out, "attendance", rows.schema).select(*ATTENDANCE_KEYS, "first_loaded_at")


def unreadable_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that :func:`dept_attendance_load` set aside in ``out_dir``."""
    return read_quarantine(spark, out_dir)


def _values(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dept_lines", ["value"])


def dept_attendance_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee's runs of consecutive attendance days."""
    return attendance_runs_job(_values(spark, base_dir))


def dept_holiday_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who attended on a public holiday."""
    return holiday_attendance_job(_values(spark, base_dir))
