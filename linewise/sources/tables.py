"""Readers for the input tables, with declared schemas.

Schemas are declared, never inferred, so a job fails fast on a table of the
wrong shape and Spark never samples files to guess types.  Column selection
happens right after the read, so the Parquet scan only reads what a job uses
(``ReadSchema`` in the plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linewise.sources.paths import table_path

# Schemas of the line-oriented input tables.
LINE_TABLE_SCHEMA = (
    "line_id bigint, source_file string, line_no bigint, loaded_at timestamp_ntz, value string"
)
SCHEMAS = {
    "dept_lines": LINE_TABLE_SCHEMA,
    "dept_checked_lines": LINE_TABLE_SCHEMA,
    "text_lines": LINE_TABLE_SCHEMA,
    "readings": "reading_id bigint, series string, taken_at timestamp_ntz, "
    "loaded_at timestamp_ntz, value double",
    "score_lines": "line_id bigint, loaded_at timestamp_ntz, value string",
    "int_lists": "entry_id bigint, map_id bigint, entry_key string, values array<int>",
    "int_values": "value_id bigint, value int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``base_dir``, keeping only ``columns``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
