"""Small collections built from literal values.

For demos, tests and lookup data.  Duplicates are kept.  Integer sequences
of any size come from ``spark.range`` so they are generated on the executors,
not shipped from the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inline_table(spark: SparkSession, values: Iterable, value_type: str = "string") -> DataFrame:
    """A one-column (``value``) table holding ``values`` in the given Spark type."""
    return spark.createDataFrame([(v,) for v in values], f"value {value_type}")


def integer_range(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """Integers ``start`` to ``end - 1`` as an ``int`` ``value`` column, made on the executors."""
    return spark.range(start, end, 1, num_partitions).select(F.col("id").cast("int").alias("value"))
