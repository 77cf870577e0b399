"""Observing a dataset while it passes through a job.

``DataFrame.observe`` computes named aggregates as a side effect of whatever
action consumes the frame: no second read of the input, no change to the
rows.  The figures are available once that action finishes.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def line_metrics(line: str = "value") -> dict[str, Column]:
    """Row count, empty-line count and longest line length (in characters)."""
    v = F.col(line)
    return {
        "rows": F.count(F.lit(1)),
        "empty_lines": F.count_if(v == ""),
        "max_length": F.coalesce(F.max(F.length(v)), F.lit(0)),
    }


def tap_observe(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach ``metrics`` to ``df``; returns the observed frame and its Observation."""
    observation = Observation(name)
    observed = df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()])
    return observed, observation


def report(observation: Observation, path: str | None = None, spark=None) -> dict:
    """Log the observed figures, blocking until the consuming action has run.

    When ``path`` is given the figures are also written there as one JSON
    line, through the file-system API (no Spark job), next to the job's
    output.
    """
    figures = dict(observation.get)
    log.info("observed %s: %s", path or "metrics", figures)
    if path is not None and spark is not None:
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        stream = fs.create(target, False)
        try:
            stream.write(bytearray((json.dumps(figures, sort_keys=True) + "\n").encode("utf-8")))
        finally:
            stream.close()
    return figures
