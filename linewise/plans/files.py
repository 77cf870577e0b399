"""Jobs that start from folders of text files rather than tables.

* :func:`ingest_text_files` turns a folder of text files into a table of
  (source_file, line_no, value), numbering lines without sending a file
  through one task (see :mod:`linewise.sources.text_files`).
* :func:`record_name_counts` and :func:`record_branch_counts` run the
  department counts over record lines read from text files; lines too short
  to hold a department are skipped (``policy="drop"``) or stop the job
  (``policy="fail"``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linewise.plans.dept import label_counts_job, name_counts_job
from linewise.plans.publish import publish, write_table
from linewise.sources.text_files import read_lines, read_numbered_lines


def ingest_text_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store every line of every file in ``folder`` with its file name and line number."""
    return write_table(read_numbered_lines(spark, folder), f"{out_dir}/table")


def record_name_counts(
    spark: SparkSession, folder: str, department: str, out_dir: str, policy: str = "drop"
) -> DataFrame:
    """name, n, line: record lines whose field 3 is exactly ``department``, per field 1.

    Written as text shards of ``name: n``.
    """
    lines = read_lines(spark, folder, strip_cr=True)
    return publish(name_counts_job(lines, policy, department), out_dir, "line", "shards")


def record_branch_counts(
    spark: SparkSession, folder: str, labels: Sequence[str], out_dir: str, policy: str = "drop"
) -> DataFrame:
    """label, name, n, line for the trimmed field 3 in ``labels``, in one ``.txt`` file."""
    lines = read_lines(spark, folder, strip_cr=True)
    return publish(label_counts_job(lines, policy, labels), out_dir, "line", "single")
