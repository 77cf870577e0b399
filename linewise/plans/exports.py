"""Exporting collections as text lines.

Values are rendered to strings at the sink and written unchanged: strings as
they are, integers in decimal (null stays null and is left out of the file),
lists of integers as ``key: [1, 2, 3]``.  Sharded exports write in parallel,
one file per task; single-file exports keep the upstream work parallel and
write with one task.  Each export returns what it wrote, read back from the
files (split at line feeds only), or the stored rendered table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.render import list_text, number_text
from linewise.operators.records import map_elements
from linewise.plans.publish import publish
from linewise.sources.paths import fresh_dir
from linewise.operators.setops import union_all
from linewise.sources.tables import read_table
from linewise.sources.text_files import read_lines
from linewise.sources.text_sink import write_text_shards, write_text_single


def export_lines(df: DataFrame, line: str, out_dir: str, single: bool = False) -> DataFrame:
    """Write column ``line`` unchanged as text and return the lines read back as ``line``."""
    writer = write_text_single if single else write_text_shards
    writer(df, line, out_dir)
    return read_lines(df.sparkSession, out_dir).select(F.col("value").alias("line"))


def int_list_lines_job(entries: DataFrame) -> DataFrame:
    """entry_id, line: ``entry_key: [v1, v2, ...]`` per map entry (``null`` for a null list)."""
    return entries.select(
        "entry_id", F.concat(F.col("entry_key"), F.lit(": "), list_text("values")).alias("line")
    )


def int_value_lines_job(values: DataFrame) -> DataFrame:
    """value_id, line: the integer in decimal, null for null."""
    return values.select("value_id", number_text("value").alias("line"))


def export_lines_sharded(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text line values written unchanged as ``.txt`` shards."""
    out = out_dir or fresh_dir(spark, "export_lines_sharded")
    lines = read_table(spark, base_dir, "text_lines", ["value"])
    return export_lines(lines, "value", out)


def export_lines_single(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text line values written unchanged into one ``.txt`` file."""
    out = out_dir or fresh_dir(spark, "export_lines_single")
    lines = read_table(spark, base_dir, "text_lines", ["value"])
    return export_lines(lines, "value", out, single=True)


def export_score_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw ``subject,score`` strings through an identity step into one ``.txt`` file."""
    out = out_dir or fresh_dir(spark, "export_score_lines")
    raw = read_table(spark, base_dir, "score_lines", ["value"])
    lines = map_elements(raw, {"line": F.col("value")})
    return export_lines(lines, "line", out, single=True)


def export_int_lists(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map entries of integer lists as ``key: [1, 2, 3]`` lines in one ``.txt`` file."""
    out = out_dir or fresh_dir(spark, "export_int_lists")
    entries = read_table(spark, base_dir, "int_lists", ["entry_id", "entry_key", "values"])
    return publish(int_list_lines_job(entries), out, "line", "single")


def export_int_values(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integers as decimal lines in one ``.txt`` file; null values give null lines, not written."""
    out = out_dir or fresh_dir(spark, "export_int_values")
    values = read_table(spark, base_dir, "int_values", ["value_id", "value"])
    return publish(int_value_lines_job(values), out, "line", "single")


def export_collections_sharded(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score lines, integer lists and integers as text, each in its own folder of shards.

    Returns collection (the table's name) and line, read back from the files.
    Null integers are left out.
    """
    out = out_dir or fresh_dir(spark, "export_collections_sharded")
    collections = {
        "score_lines": read_table(spark, base_dir, "score_lines", ["value"]).withColumnRenamed("value", "line"),
        "int_lists": int_list_lines_job(read_table(spark, base_dir, "int_lists")),
        "int_values": int_value_lines_job(read_table(spark, base_dir, "int_values")).where("line is not null"),
    }
    return union_all(
        [
            export_lines(lines, "line", f"{out}/{name}").select(F.lit(name).alias("collection"), "line")
            for name, lines in collections.items()
        ]
    )
