"""Reading folders of text files as lines, with file name and line number.

``spark.read.text`` gives one row per line but no line numbers.  Numbering
lines must not funnel a file through one task, because a single file can be
larger than a task should hold.  The reader therefore numbers lines per input
split, and turns split-local numbers into file-wide ones with a tiny table of
one row per split:

1. scan the folder once; tag each line with its file, the byte offset of its
   split (``_metadata.file_block_start``) and ``monotonically_increasing_id``,
   which is consecutive within a split, and store the tagged lines: Spark cuts
   files into other splits when the number of cores changes, so a second scan
   need not find the same ones;
2. aggregate the stored lines to one row per split: its first id and its line
   count;
3. a window over the splits of each file turns the counts into the number of
   lines before each split;
4. send that split table to the lines and add the position within the split, so
   that no line moves.  Of a table of very many splits, the lines are read once
   for each part that fits.

Lines end at a line feed only.  A carriage return just before the line feed is
dropped, other carriage returns stay part of the line.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import strip_final_cr
from linewise.sources.paths import fresh_dir

TEXT_SCHEMA = "value string"
#: Splits sent to all executors together, about 200 bytes each; with splits of 128 MB these are 25 TB of text.
SPLITS_AT_ONCE = 200_000
OPEN_COST = "spark.sql.files.openCostInBytes"


def read_lines(spark: SparkSession, path: str, strip_cr: bool = False) -> DataFrame:
    """All lines under ``path`` as one ``value`` column (no file or position).

    Lines end at line feeds only.  With ``strip_cr`` a carriage return just
    before the line feed is dropped (CRLF files); otherwise it stays.
    """
    raw = spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(path)
    return raw.select(strip_final_cr("value").alias("value")) if strip_cr else raw


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _small_files_together(spark: SparkSession) -> Iterator[None]:
    """Let a task read some hundred small files, unless the session says what opening a file costs.

    By default Spark takes opening a file for as long as reading 4 MB, so that a
    task gets 32 small files at most, and starting tasks and storing what each
    has read takes longer than the reading.
    """
    given = spark.conf.get(OPEN_COST, None) is not None
    if not given:
        spark.conf.set(OPEN_COST, "256k")
    try:
        yield
    finally:
        if not given:
            spark.conf.unset(OPEN_COST)


def number_lines(tagged: DataFrame, splits_at_once: int = SPLITS_AT_ONCE) -> DataFrame:
    """Add ``line_no`` to lines tagged with ``_file``, ``_block`` and ``_rid``.

    ``_rid`` must be consecutive within each (``_file``, ``_block``) split, in
    file order, as ``monotonically_increasing_id`` is inside one scan task.
    The lines are read once and stored, with the table of splits, under the
    session's shared checkpoint folder; the result reads those stored rows.
    """
    out = fresh_dir(tagged.sparkSession, "numbered_lines")
    lines = _stored(tagged, f"{out}/lines")
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        lines.groupBy("_file", "_block")
        .agg(F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    splits = _stored(splits, f"{out}/splits")
    parts = -(-splits.count() // splits_at_once) or 1
    part = F.pmod(F.xxhash64("_file", "_block"), F.lit(parts))
    sent = [F.broadcast(splits.where(part == i)) for i in range(parts)]
    placed = reduce(DataFrame.unionAll, [lines.join(s, ["_file", "_block"]) for s in sent])
    return placed.withColumn("line_no", F.col("_offset") + (F.col("_rid") - F.col("_first_rid")) + 1)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file in ``folder``: source_file, line_no, value.

    ``source_file`` is the file name without its folder and ``line_no`` the
    1-based position of the line in its file.
    """
    raw = spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(folder)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        strip_final_cr("value").alias("value"),
    )
    with _small_files_together(spark):
        numbered = number_lines(tagged)
    return numbered.select(
        F.col("_name").alias("source_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        "value",
    )
