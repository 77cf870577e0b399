"""Exactly-once result tables for streaming jobs built on additive states.

Every streaming job here keeps mergeable partial states: counts, token
totals, or (sum, count) pairs for means.  Each micro-batch is aggregated on
its own (a partial aggregate, so hot keys cost one row per task) and the
batch's partial states are written to a new attempt folder of
``batch_id=<id>`` (see :mod:`linewise.sources.attempts`).  A batch that is
replayed after a failure writes another attempt with the same rows, and
readers take one committed attempt per batch, so every batch counts exactly
once however often the job stops, crashes or restarts.  Structured
Streaming's checkpoint decides which batch comes next and which input files
belong to it.

Batches are kept in ranges of ``compact_every``, ``range=<k>``.  The last batch
of a range sums everything so far into ``upto=<id>``, so the current result is
the latest such snapshot plus the batches after it, and only the two newest
ranges are ever listed.  A table without keys (a global total) stores its one
summed row after every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.attempts import committed_attempts, write_attempt

BATCH = "batch_id="
SNAPSHOT = "upto="


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (HDFS, object store, local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class AdditiveTable:
    """A per-key table of summed states maintained batch by batch.

    ``keys`` are the grouping columns (empty for a global total), ``states``
    the additive columns and ``schema`` the DDL schema of keys and states.
    Batches come in the order of their ids, without gaps, as Structured
    Streaming numbers them.
    """

    def __init__(self, path: str, keys: Sequence[str], states: Sequence[str], schema: str, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.states = list(states)
        self.schema = schema
        self.compact_every = compact_every

    def range_folder(self, batch_id: int) -> str:
        """Folder of the range that ``batch_id`` falls in."""
        return f"{self.path}/range={batch_id // self.compact_every}"

    def write_batch(self, partial: DataFrame, batch_id: int) -> None:
        """Store the partial states of micro-batch ``batch_id`` as a new attempt."""
        write_attempt(partial.select(*self.keys, *self.states), f"{self.range_folder(batch_id)}/{BATCH}{batch_id}")
        if not self.keys or (batch_id + 1) % self.compact_every == 0:
            self.compact(partial.sparkSession, batch_id)

    def last_batch(self, spark: SparkSession) -> int | None:
        """Id of the latest stored batch, None before the first.

        Ranges have no gaps, so doubling steps and halving find the newest one
        with few look-ups.
        """

        def started(k: int) -> bool:
            return path_exists(spark, f"{self.path}/range={k}")

        if not started(0):
            return None
        high = 1
        while started(high):
            high *= 2
        low = high // 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if started(middle) else (low, middle)
        # The newest range may hold nothing but a batch that failed.
        ids = _ids(self._units(spark, (low + 1) * self.compact_every - 1), BATCH)
        return max(ids, default=None)

    def _units(self, spark: SparkSession, batch_id: int) -> dict[str, str]:
        """Committed folders of the range of ``batch_id`` and of the one before."""
        units = {}
        for first in (batch_id - self.compact_every, batch_id):
            if first >= 0:
                units |= committed_attempts(spark, self.range_folder(first))
        return units

    def _sums(self, spark: SparkSession, upto: int | None) -> DataFrame:
        """The states of all batches up to ``upto``, summed per key."""
        paths = []
        if upto is not None and upto >= 0:
            units = self._units(spark, upto)
            base = max((i for i in _ids(units, SNAPSHOT) if i <= upto), default=-1)
            paths = [units[f"{BATCH}{i}"] for i in sorted(_ids(units, BATCH)) if base < i <= upto]
            if base >= 0:
                paths.append(units[f"{SNAPSHOT}{base}"])
        rows = spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)
        return rows.groupBy(*self.keys).agg(*[F.sum(s).alias(s) for s in self.states])

    def compact(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """Sum all batches up to ``upto`` (default: the latest) into a snapshot; returns that batch id."""
        last = self.last_batch(spark) if upto is None else upto
        if last is not None:
            write_attempt(self._sums(spark, last), f"{self.range_folder(last)}/{SNAPSHOT}{last}")
        return last

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The summed states per key, of all batches or of those before batch ``before``.

        Without keys: one row, of zeros when there is no such batch.
        """
        summed = self._sums(spark, self.last_batch(spark) if before is None else before - 1)
        if self.keys:
            return summed
        return summed.select(*[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in self.states])


def _ids(units: dict[str, str], kind: str) -> list[int]:
    return [int(unit[len(kind):]) for unit in units if unit.startswith(kind)]
