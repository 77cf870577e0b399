"""Where jobs put their outputs.

Jobs never pick a machine-local temporary folder: on a cluster every
executor must see the same path.  Outputs go under the shared folder the
session names in ``spark.checkpoint.dir`` (HDFS, an object store, or a local
path in single-machine runs), in a fresh sub-folder per run, unless the
caller passes an explicit location.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_root(spark)}/linewise/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of input table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
