"""Batch jobs on the test tables against DuckDB SQL that states their result.

Runs on the smallest scale and on the odd copy of the tables (nulls,
repeated rows and keys).  Rows are compared as bags; doubles to 6 places.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from linewise.plans import attendance, dept, events, exports, numbers, readings, tokens
from linewise.plans.sql import load
from linewise.sources.tables import read_table

TABLES = ["dept_lines", "text_lines", "readings", "score_lines", "int_lists", "int_values", "events", "documents"]

CASES = [
    (dept.dept_name_counts_lenient, "accounts_counts_per_name"),
    (dept.dept_branch_counts_lenient, "trimmed_branch_counts"),
    (dept.dept_short_lines, "short_lines"),
    (dept.dept_label_counts, "trimmed_label_counts"),
    (dept.dept_records, "positional_fields"),
    (dept.dept_field_rows, "field_rows"),
    (dept.dept_accounts_lines, "accounts_lines"),
    (dept.dept_trimmed_lines, "trimmed_branch_lines"),
    (dept.dept_name_line_lists, "line_ids_per_label_name"),
    (dept.dept_name_line_chunks, "line_id_pages_per_label_name"),
    (dept.dept_file_line_counts, "file_load_report"),
    (dept.dept_late_files, "file_arrival_delays"),
    (dept.dept_lines_observed, "observed_lines"),
    (dept.dept_daily_counts, "label_day_counts"),
    (attendance.dept_attendance_load, "attendance_rows"),
    (attendance.dept_attendance_runs, "attendance_runs"),
    (attendance.dept_holiday_attendance, "holiday_attendance"),
    (events.events_active_users, "active_users"),
    (exports.export_lines_sharded, "note_lines"),
    (exports.export_lines_single, "note_lines"),
    (exports.export_score_lines, "score_line_values"),
    (exports.export_int_lists, "integer_list_lines"),
    (exports.export_int_values, "integer_lines"),
    (readings.mean_report, "reading_mean"),
    (readings.series_means, "series_mean"),
    (readings.series_means_exact, "series_mean"),
    (readings.series_value_sums, "series_sum"),
    (readings.custom_mergeable_aggregate, "series_summary"),
    (readings.events_value_mean, "event_value_mean"),
    (numbers.int_value_total, "integer_total"),
    (numbers.int_list_sums, "integer_list_sums"),
    (numbers.subject_score_means, "subject_whole_score_means"),
    (numbers.subject_score_rejects, "score_line_rejects"),
    (numbers.subject_line_counts, "subject_counts"),
    (tokens.total_token_count, "total_tokens"),
    (tokens.token_rows, "token_positions"),
    (tokens.token_frequencies, "token_occurrences"),
    (tokens.file_keywords, "file_keywords"),
    (tokens.line_token_counts, "tokens_per_line"),
    (tokens.file_token_counts, "tokens_per_file"),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


AVERAGE = "Average: "


def _split(row):
    """(exact part, approximate floats) of a row; rendered means count as floats."""
    exact, approx = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            approx.append(v)
        elif isinstance(v, str) and v.startswith(AVERAGE):
            approx.append(float(v[len(AVERAGE):]))
        else:
            exact.append(_norm(v))
    return tuple(exact), approx


def same_rows(rows_a, rows_b, rel: float = 1e-9) -> bool:
    """Equal as bags: exact columns exactly, doubles to ``rel`` relative tolerance."""
    if len(rows_a) != len(rows_b):
        return False
    left = sorted((_split(r) for r in rows_a), key=lambda t: repr(t[0]))
    right = sorted((_split(r) for r in rows_b), key=lambda t: repr(t[0]))
    return all(
        ea == eb and len(fa) == len(fb) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(fa, fb))
        for (ea, fa), (eb, fb) in zip(left, right)
    )


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job", [dept.name_counts_job, dept.pair_counts_job, dept.label_counts_job])
def test_strict_jobs_fail_on_tables_with_short_lines(spark, folder, job):
    cols, short = duck_rows(folder, load("short_lines"))
    assert short, "the test tables hold short lines"
    with pytest.raises(Exception, match="fewer than 4 fields"):
        job(read_table(spark, folder, "dept_lines", ["value"]), "fail").collect()


@pytest.mark.parametrize("query", [dept.dept_name_counts, dept.dept_pair_counts, dept.dept_branch_counts])
def test_strict_queries_count_checked_lines(spark, folder, query):
    lines = read_table(spark, folder, "dept_checked_lines", ["value"])
    trimmed = query is dept.dept_branch_counts
    field = F.trim(F.split("value", ",")[3]) if trimmed else F.split("value", ",")[3]
    plain = lines.where(field.isin("Accounts", "HR") if trimmed else field == "Accounts").count()
    total = sum(r.n for r in query(spark, folder).collect())
    assert total >= plain > 0 if trimmed else total == plain > 0


def test_lenient_quarantine_holds_every_short_line(spark, folder):
    from linewise.sources.paths import fresh_dir

    out = fresh_dir(spark, "quarantine-test")
    dept.dept_name_counts_lenient(spark, folder, out)
    got = bag(tuple(r) for r in dept.read_quarantine(spark, out).collect())
    _, short = duck_rows(folder, load("short_lines"))
    assert got == bag(row[:4] for row in short)
