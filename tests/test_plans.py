"""Plan shape: one scan, pruned columns, partial aggregation, no Python in hot paths."""

from __future__ import annotations

import os

import pytest

from linewise.plans import dept, numbers, readings, tokens
from linewise.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def scans(text: str) -> int:
    return text.count("Scan parquet")


def test_name_counts_one_scan_partial_aggregate(spark, folder):
    lines = read_table(spark, folder, "dept_lines", ["value"])
    text = plan(dept.name_counts_job(lines, "fail"))
    assert scans(text) == 1
    assert "partial_count" in text
    assert "ReadSchema: struct<value:string>" in text
    assert "EvalPython" not in text


def test_branch_counts_read_once(spark, folder):
    lines = read_table(spark, folder, "dept_lines", ["value"])
    text = plan(dept.label_counts_job(lines, "drop"))
    assert scans(text) == 1
    assert "Union" not in text
    assert "partial_count" in text


def test_token_total_needs_no_explode(spark, folder):
    lines = read_table(spark, folder, "text_lines", ["value"])
    text = plan(tokens.total_token_count_job(lines))
    assert "Generate" not in text
    assert "partial_sum" in text


def test_token_frequencies_aggregate_before_shuffle(spark, folder):
    lines = read_table(spark, folder, "text_lines", ["value"])
    text = plan(tokens.token_frequencies_job(lines))
    assert text.index("partial_count") > text.index("Exchange")  # partial sits below the exchange


def test_means_use_builtin_partial_aggregates(spark, folder):
    values = read_table(spark, folder, "readings", ["series", "value"])
    text = plan(readings.series_means_job(values))
    assert "partial_sum" in text and "partial_count" in text
    assert "EvalPython" not in text
    report = plan(readings.mean_report_job(values.select("value")))
    # the only Python step renders the single result row, above the aggregate
    assert report.index("ArrowEvalPython") < report.index("HashAggregate")


def test_int_list_fold_stays_in_jvm(spark, folder):
    entries = read_table(spark, folder, "int_lists", ["entry_id", "map_id", "entry_key", "values"])
    text = plan(numbers.int_list_sums_job(entries))
    assert "EvalPython" not in text and "Exchange" not in text


def test_lenient_counts_and_quarantine_share_one_scan(spark, folder):
    lines = read_table(spark, folder, "dept_lines", list(dept.QUARANTINE_COLUMNS))
    routed = dept.routed_counts(lines, {"name": dept.field_at("value", 1, checked=True)},
                                dept.field_at("value", 3, checked=True) == dept.ACCOUNTS)
    text = plan(routed)
    assert scans(text) == 1
    assert "Join" not in text and "Union" not in text
    assert "partial_count" in text and "EvalPython" not in text
