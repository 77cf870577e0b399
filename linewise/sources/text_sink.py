"""Writing one string column as text lines.

Spark writes a folder of ``part-*.txt`` files, one per task, committed
atomically by the output committer: a failed job leaves no committed part
files.  Two layouts are offered:

* :func:`write_text_shards` - one file per partition, written in parallel.
  This is the layout to use for anything large.
* :func:`write_text_single` - exactly one ``.txt`` file.  The upstream work
  stays parallel (``repartition(1)`` adds a shuffle rather than pulling the
  whole plan into one task, as ``coalesce(1)`` would), but one task writes
  every line, so it suits results whose size is bounded (reports, totals).

Null lines are refused or skipped, never written as blank lines.
:func:`name_shards` gives the committed files ``prefix-SSSSS-of-NNNNN``
names after the write, for consumers that expect them.  Reading back uses
:func:`linewise.sources.text_files.read_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


NULL_POLICIES = ("fail", "skip")


def _line_frame(df: DataFrame, line: Column | str, nulls: str) -> DataFrame:
    if nulls not in NULL_POLICIES:
        raise ValueError(f"nulls must be one of {NULL_POLICIES}")
    c = (F.col(line) if isinstance(line, str) else line).cast("string")
    lines = df.select(c.alias("value"))
    if nulls == "skip":
        return lines.where(F.col("value").isNotNull())
    message = F.lit("null line: render nulls explicitly or skip them")
    return lines.where(F.when(F.col("value").isNull(), F.raise_error(message)).otherwise(F.lit(True)))


def write_text_shards(
    df: DataFrame, line: Column | str, out_dir: str, nulls: str = "fail", even: bool = False
) -> str:
    """Write column ``line`` of ``df`` as ``.txt`` shards in ``out_dir``.

    A null line fails the job (``nulls="fail"``) or is left out (``"skip"``);
    it is never written as a blank line that would read back as a value.
    ``even`` deals the lines out anew, so that shards get about the size that
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` asks for, however
    unequal the partitions of ``df`` are; that shuffles all lines once.
    """
    lines = _line_frame(df, line, nulls)
    if even:
        lines = lines.hint("rebalance")
    lines.write.option("lineSep", "\n").mode("errorifexists").text(out_dir)
    return out_dir


def write_text_single(df: DataFrame, line: Column | str, out_dir: str, nulls: str = "fail") -> str:
    """Write column ``line`` of ``df`` into exactly one ``.txt`` file in ``out_dir``."""
    writer = _line_frame(df, line, nulls).repartition(1).write
    writer.option("lineSep", "\n").option("maxRecordsPerFile", 0).mode("errorifexists").text(out_dir)
    return out_dir


def name_shards(spark: SparkSession, out_dir: str, prefix: str, suffix: str = ".txt") -> list[str]:
    """Rename the committed part files in ``out_dir`` to ``<prefix>-SSSSS-of-NNNNN<suffix>``.

    ``NNNNN`` is the number of files actually written; a single file becomes
    ``<prefix><suffix>``.  Renames are metadata operations on the files this
    job wrote; on object stores they are copies and not atomic.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(
        (st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    names = (
        [f"{prefix}{suffix}"]
        if len(parts) == 1
        else [f"{prefix}-{i:05d}-of-{len(parts):05d}{suffix}" for i in range(len(parts))]
    )
    for part, name in zip(parts, names):
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(folder, name))
    return names
