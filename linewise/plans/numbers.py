"""Jobs over integer collections and ``subject,score`` lines.

Integer sums are exact 64-bit sums: inputs are widened before adding, so
values near the 32-bit limits never wrap.  Folding a stored list uses the
higher-order ``aggregate`` function, evaluated per row inside the JVM.
Score lines are parsed with the record split and a whole-number pattern;
anything else is set aside, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import field_at, has_fields, prefix_before
from linewise.operators.aggregates import count_per_key, fold_values, mean_per_key, sum_global
from linewise.sources.tables import read_table

# A whole number: optional minus sign, then ASCII digits, and nothing else
# (\A and \z anchor at the true ends, so a trailing carriage return fails).
WHOLE_NUMBER = r"\A-?[0-9]+\z"


def int_total_job(values: DataFrame) -> DataFrame:
    """One row: total (0 for no values) and line, its decimal text."""
    total = sum_global(values.select(F.col("value").cast("bigint").alias("v")), "v", "total")
    return total.withColumn("line", F.col("total").cast("string"))


def int_list_sums_job(entries: DataFrame) -> DataFrame:
    """entry_id, map_id, entry_key, total and n (non-null elements) per list; null list gives nulls."""
    values = F.col("values")
    present = F.filter(values, lambda x: x.isNotNull())
    return entries.select(
        "entry_id",
        "map_id",
        "entry_key",
        fold_values(values).alias("total"),
        F.when(values.isNotNull(), F.size(present)).cast("int").alias("n"),
    )


def subject_line_counts_job(lines: DataFrame) -> DataFrame:
    """subject (text before the first comma), n rows."""
    return count_per_key(lines.select(prefix_before("value").alias("subject")), ["subject"])


def subject_score_means_job(lines: DataFrame) -> DataFrame:
    """subject, n, mean over lines whose field 1 is a whole number."""
    score = field_at("value", 1, checked=True)
    counted = lines.where(has_fields("value", 2) & score.rlike(WHOLE_NUMBER)).select(
        field_at("value", 0, checked=True).alias("subject"),
        score.cast("double").alias("score"),
    )
    return mean_per_key(counted, ["subject"], "score")


def subject_score_rejects_job(lines: DataFrame) -> DataFrame:
    """line_id, value, reason of the score lines the means set aside.

    ``reason`` is ``fields`` for a line with fewer than two fields and
    ``score`` for a line whose field 1 is not a whole number.
    """
    two = has_fields("value", 2)
    score = field_at("value", 1, checked=True)
    reason = F.when(~two, F.lit("fields")).when(~score.rlike(WHOLE_NUMBER), F.lit("score"))
    return lines.select("line_id", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def int_value_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 64-bit total of all integers."""
    return int_total_job(read_table(spark, base_dir, "int_values", ["value"]))


def int_list_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each stored integer list."""
    return int_list_sums_job(
        read_table(spark, base_dir, "int_lists", ["entry_id", "map_id", "entry_key", "values"])
    )


def subject_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw score lines per subject field."""
    return subject_line_counts_job(read_table(spark, base_dir, "score_lines", ["value"]))


def subject_score_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score lines not counted by the subject means, with the reason."""
    return subject_score_rejects_job(read_table(spark, base_dir, "score_lines", ["line_id", "value"]))


def subject_score_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean whole-number score per subject."""
    return subject_score_means_job(read_table(spark, base_dir, "score_lines", ["value"]))
