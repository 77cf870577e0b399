"""Write-once outputs for work that may be retried.

A retried batch (after a crash, a lost executor or a restart) must not
count twice, and the library never deletes what an earlier run wrote.  So
each attempt writes a new folder, ``<parent>/<unit>/attempt=<id>``, and is
only visible once Spark's output committer has written its ``_SUCCESS``
marker.  Readers take, per unit (a batch, a version), the latest committed
attempt; attempts of the same unit hold the same rows, because the unit's
input is fixed before it runs.  Listing uses one file-system glob and reads
no data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ATTEMPT = "attempt="


def new_attempt_id() -> str:
    """A fresh attempt id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_attempt(df: DataFrame, unit_dir: str, attempt_id: str | None = None) -> str:
    """Write ``df`` as Parquet into a new attempt folder of ``unit_dir``; returns its path."""
    path = f"{unit_dir.rstrip('/')}/{ATTEMPT}{attempt_id or new_attempt_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_attempts(spark: SparkSession, parent: str) -> dict[str, str]:
    """Latest committed attempt folder per unit folder name directly under ``parent``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{parent.rstrip('/')}/*/{ATTEMPT}*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    latest: dict[str, str] = {}
    for status in statuses:
        attempt_dir = status.getPath().getParent()
        unit = attempt_dir.getParent().getName()
        path = attempt_dir.toString()
        if unit not in latest or attempt_dir.getName() > latest[unit].rsplit("/", 1)[-1]:
            latest[unit] = path
    return latest


def read_committed(spark: SparkSession, parent: str, schema: str) -> DataFrame:
    """All units' latest committed attempts under ``parent`` as one frame (empty if none)."""
    paths = sorted(committed_attempts(spark, parent).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
