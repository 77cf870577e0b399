"""Run folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from linewise.sources.paths import fresh_dir, shared_root, table_path


def test_fresh_dirs_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/linewise/job/") and second.startswith(f"{root}/linewise/job/")


def test_table_path():
    assert table_path("/data/in/", "dept_lines") == "/data/in/dept_lines.parquet"
