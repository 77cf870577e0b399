"""Writing a job's result once and deriving its text output from it.

A job's result is written as a Parquet table first; that one action runs the
whole plan.  Text outputs are then written from the stored table, which is
cheap (one column, already aggregated) and never recomputes the plan.  The
returned DataFrame reads the stored table, so callers can inspect or collect
the result without running the job again, and the stored table cuts the
lineage: losing an executor later re-reads the table, not the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linewise.sources.text_sink import write_text_shards, write_text_single

TEXT_LAYOUTS = (None, "shards", "single")


def publish(
    df: DataFrame,
    out_dir: str,
    line: str | None = None,
    layout: str | None = None,
    table: str = "table",
) -> DataFrame:
    """Store ``df`` under ``out_dir/table``; write column ``line`` as text under ``out_dir/text``.

    ``layout`` is ``"shards"`` (one file per task), ``"single"`` (one file)
    or None (no text).  Null lines are left out of the text.
    """
    if layout not in TEXT_LAYOUTS:
        raise ValueError(f"layout must be one of {TEXT_LAYOUTS}")
    spark = df.sparkSession
    table_dir = f"{out_dir}/{table}"
    df.write.mode("errorifexists").parquet(table_dir)
    stored = spark.read.schema(df.schema).parquet(table_dir)
    if layout is not None:
        writer = write_text_shards if layout == "shards" else write_text_single
        writer(stored, line, f"{out_dir}/text", nulls="skip")
    return stored


def publish_stored(stored: DataFrame, out_dir: str, line: str, layout: str) -> DataFrame:
    """Write column ``line`` of an already stored result as text; returns ``stored``.

    For results read back from a table the job wrote itself, so the text
    comes from the stored rows and the plan is not run again.
    """
    if layout not in TEXT_LAYOUTS[1:]:
        raise ValueError(f"layout must be one of {TEXT_LAYOUTS[1:]}")
    writer = write_text_shards if layout == "shards" else write_text_single
    writer(stored, line, f"{out_dir}/text", nulls="skip")
    return stored


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return a frame reading it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
