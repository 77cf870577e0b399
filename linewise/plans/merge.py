"""A persistent per-name count table kept up to date batch by batch.

Each landed batch of department lines is counted on its own (exact
``Accounts`` in field 3, short lines set aside in the same pass) and merged into
the stored table: a new name is inserted, an existing name gets the batch
count added, and ``last_loaded_at`` keeps the latest arrival time of a
counted line.

The table is stored as numbered versions (``versions/v=<k>/attempt=<id>``)
plus a ledger with one marker file per version, which names the merged batch
and its attempt.  A merge writes version ``k + 1`` from version ``k`` and the
batch into a new attempt folder, and only then claims the version by creating
its marker.  Of two merges at the same time one gets the marker; the other
starts again from the new version, so no batch is lost.  A merge that dies half
way leaves an attempt no marker names, which readers never see, and a batch
already in the ledger is skipped, so merging it twice changes nothing.
Nothing is overwritten or deleted.

Every merge rewrites the table, so batches that have piled up are merged together
(:meth:`CountTable.merge_backlog`): one version takes them all in, and a list
stored beside it records each of them as merged.

The merge is an upsert written as one aggregation: the current rows and the
batch counts (one row per name and arrival time) are unioned and summed per
name.  Names only in the batch are inserted, names in both get the counts
added; it costs one shuffle on ``name`` with partial aggregation, and no
join.
"""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import field_at
from linewise.plans.dept import ACCOUNTS, QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, routed_counts
from linewise.sources.attempts import ATTEMPT, new_attempt_id, write_attempt

TABLE_SCHEMA = "name string, n bigint, last_loaded_at timestamp_ntz"
#: Stands in a marker for the batches that a backlog's stored list names.
BACKLOG = "*"
BATCH_IDS_SCHEMA = "batch string"
ROUTED_SCHEMA = f"_kind string, name string, loaded_at timestamp_ntz, {QUARANTINE_SCHEMA}, n bigint"


def routed_batch(lines: DataFrame, department: str = ACCOUNTS) -> DataFrame:
    """One pass over a batch: its counts per name and arrival time, and its short lines."""
    keys = {"name": field_at("value", 1, checked=True), "loaded_at": F.col("loaded_at")}
    return routed_counts(lines, keys, field_at("value", 3, checked=True) == department)


class CountTable:
    """Stored per-name counts with a ledger of merged batches.

    Markers never change, so each one is read once per ``CountTable``;
    checking and recording a batch costs no Spark job until a backlog has been
    merged, whose list is looked up with Spark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._entries: list[tuple[int, str, str]] = []

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def ledger(self) -> list[tuple[int, str, str]]:
        """(version, attempt, batch) of every merge, oldest first; ``BACKLOG`` for many batches."""
        while True:
            version = len(self._entries)
            marker, fs = self._fs(f"{self.path}/ledger/{version:012d}")
            if not fs.exists(marker):
                return list(self._entries)
            stream = fs.open(marker)
            try:
                text = bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
            if text.endswith("\n"):
                attempt, batch = text.rstrip("\n").split(".", 1)
                self._entries.append((version, attempt, batch))
            else:  # its writer has created the marker and is about to fill it
                time.sleep(0.05)

    def _claim(self, version: int, attempt: str, batch: str) -> bool:
        """Create the marker of ``version``; False if another merge has."""
        marker, fs = self._fs(f"{self.path}/ledger/{version:012d}")
        try:
            stream = fs.create(marker, False)
        except Py4JJavaError:
            if fs.exists(marker):
                return False
            raise
        stream.write(bytearray(f"{attempt}.{batch}\n".encode()))
        stream.close()
        return True

    def current_version(self) -> int | None:
        """Number of the current stored version, None before the first merge."""
        entries = self.ledger()
        return entries[-1][0] if entries else None

    def merged(self, batch: str) -> bool:
        """Whether ``batch`` is already in the ledger."""
        if any(b == _safe(batch) for _, _, b in self.ledger()):
            return True
        lists = self._backlogs("ids")
        return bool(lists) and not self._listed(lists).where(F.col("batch") == batch).isEmpty()

    def _backlogs(self, part: str) -> list[str]:
        """Folders with one ``part`` (``ids`` or ``routed``) of every merged backlog."""
        return [f"{self.path}/backlogs/{part}/{ATTEMPT}{a}" for _, a, batch in self.ledger() if batch == BACKLOG]

    def _listed(self, lists: list[str]) -> DataFrame:
        return self.spark.read.schema(BATCH_IDS_SCHEMA).parquet(*lists)

    def merged_batches(self) -> DataFrame:
        """The id of every merged batch, as ``batch``."""
        single = [(bytes.fromhex(b).decode(),) for _, _, b in self.ledger() if b != BACKLOG]
        lists = self._backlogs("ids")
        if lists and not single:
            return self._listed(lists)
        ids = self.spark.createDataFrame(single, BATCH_IDS_SCHEMA)
        return ids.unionByName(self._listed(lists)) if lists else ids

    def read(self) -> DataFrame:
        """The current counts: name, n, last_loaded_at."""
        entries = self.ledger()
        if not entries:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        version, attempt, _ = entries[-1]
        return self.spark.read.schema(TABLE_SCHEMA).parquet(
            f"{self.path}/versions/v={version}/{ATTEMPT}{attempt}"
        )

    def merge(self, lines: DataFrame, batch: str, department: str = ACCOUNTS) -> bool:
        """Merge one batch of lines; returns False when ``batch`` was merged before."""
        if self.merged(batch):
            return False
        attempt = new_attempt_id()
        path = write_attempt(routed_batch(lines, department), f"{self.path}/batches/batch={_safe(batch)}", attempt)
        while not self.merged(batch):
            if self._add(path, attempt, len(self.ledger()), _safe(batch)):
                return True
        return False

    def merge_backlog(self, lines: DataFrame, batch: Column, department: str = ACCOUNTS) -> bool:
        """Merge all batches in ``lines`` that were not merged before; False when there are none.

        ``batch`` gives the id of each line's batch; lines without one belong to
        no batch and are left out.  The lines are counted in one pass, so the
        work depends on their number and not on that of the batches.
        """
        landed = lines.withColumn("batch", batch.cast("string")).where("batch is not null")
        while True:
            version, attempt = len(self.ledger()), new_attempt_id()
            ids = landed.select("batch").distinct().join(self.merged_batches(), "batch", "left_anti")
            ids = self._listed([write_attempt(ids, f"{self.path}/backlogs/ids", attempt)])
            if ids.isEmpty():
                return False
            routed = routed_batch(landed.join(ids, "batch", "left_semi"), department)
            path = write_attempt(routed, f"{self.path}/backlogs/routed", attempt)
            if self._add(path, attempt, version, BACKLOG):
                return True

    def _add(self, routed: str, attempt: str, version: int, batch: str) -> bool:
        """Write ``version`` from the one before and the counts in ``routed``; False if it is taken."""
        stored = self.spark.read.schema(ROUTED_SCHEMA).parquet(routed).where(F.col("_kind") == "count")
        counts = stored.select("name", "n", F.col("loaded_at").alias("last_loaded_at"))
        merged = (
            self.read()
            .unionByName(counts)
            .groupBy("name")
            .agg(
                F.sum("n").cast("bigint").alias("n"),
                F.max("last_loaded_at").alias("last_loaded_at"),
            )
        )
        write_attempt(merged, f"{self.path}/versions/v={version}", attempt)
        return self._claim(version, attempt, batch)

    def quarantine(self) -> DataFrame:
        """Short lines of every merged batch, from the attempts the ledger names."""
        paths = self._backlogs("routed") + [
            f"{self.path}/batches/batch={batch}/{ATTEMPT}{attempt}"
            for _, attempt, batch in self.ledger()
            if batch != BACKLOG
        ]
        if not paths:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        stored = self.spark.read.schema(ROUTED_SCHEMA).parquet(*paths)
        return stored.where(F.col("_kind") == "short").select(*QUARANTINE_COLUMNS)


def _safe(batch: str) -> str:
    """A file-name form of a batch id that no other id shares (hex of its UTF-8 bytes)."""
    return batch.encode("utf-8").hex()
