"""Hard negatives: rows of another label that score almost like an anchor's positives.

Vectors are read by column.  For each anchor the dimensions come in descending
order of the anchor's magnitude, and after each few of them the least and the
most that the remaining ones can still add bound every row's score.  Rows that
can no longer reach a wanted window of scores, or the rows already found in it,
drop out; the scores of those left are exact in the end.

One pass finds each anchor's positives, a second one the negatives in the
windows that the positives' scores set.  Anchors are sent to the tasks in slices
of bounded size, and every slice meets all rows in a few long streams, so that
what the streams find stays small beside the vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.sources.paths import fresh_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Anchors that a task compares at once, and the slices that are on their way together.
SLICE_ANCHORS = 1024
WAVE_SLICES = 32
#: Streams in which a slice meets the rows; each keeps its own best lists.
STREAMS = 16
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Larger components are left out: the scores of 512 of them still fit 64 bits.
LARGEST_COMPONENT = 1 << 27

FOUND = "array<struct<score: bigint, id: bigint>>"


@dataclass
class Window:
    """The best ``size`` rows so far with scores from ``low`` to ``high``."""

    low: float
    high: float
    size: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def least(self) -> float:
        """A row must reach this score to be wanted."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.size else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows; repeated ones count once, equal scores go by smaller id."""
        inside = (scores >= self.least) & (scores <= self.high)
        if inside.any():
            rows = np.stack([-np.append(self.scores, scores[inside]), np.append(self.ids, ids[inside])], axis=1)
            rows = np.unique(rows, axis=0)[: self.size]
            self.scores, self.ids = -rows[:, 0], rows[:, 1]


@dataclass(frozen=True)
class Block:
    """Vectors by column, with the least and the largest component of each."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
        columns = np.ascontiguousarray(vectors.T)
        return cls(ids, labels, columns, columns.min(axis=1), columns.max(axis=1))


def scan(block: Block, anchor: np.ndarray, rows: np.ndarray, windows: list[Window]) -> None:
    """Put the rows of ``block`` numbered ``rows`` into the windows that their scores fall in."""
    dims = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * block.least, anchor * block.most
    # What the dimensions from each place on can still add.
    low, high = (np.append(np.cumsum(f(*ends)[dims][::-1])[::-1], 0) for f in (np.minimum, np.maximum))
    score = np.zeros(len(rows), block.columns.dtype)
    whole = len(rows) == len(block.ids)
    for start in range(0, len(dims), STEP):
        read = dims[start : start + STEP]
        part = block.columns[read]
        score += anchor[read] @ (part if whole else part[:, rows])
        done = min(start + STEP, len(dims))
        wanted = np.zeros(len(rows), bool)
        for w in windows:
            wanted |= (score + high[done] >= w.least) & (score + low[done] <= w.high)
        if not wanted.all():
            rows, score, whole = rows[wanted], score[wanted], False
            if not len(rows):
                return
    scores = score.astype(np.int64)
    for w in windows:
        w.add(scores, block.ids[rows])


def _matrix(values: np.ndarray, lengths: np.ndarray, dims: int = 1) -> np.ndarray:
    """Vectors as rows of at least ``dims`` components; missing ones are zero."""
    out = np.zeros((len(lengths), max(dims, lengths.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _best(rows: DataFrame, anchors, make_windows: Callable, same_label: bool) -> DataFrame:
    """What one pass over ``rows`` finds for a slice of anchors: anchor_id, place and found.

    ``place`` numbers an anchor's windows.
    """
    schema = pa.schema(
        [("anchor_id", pa.int64()), ("place", pa.int32())]
        + [("found", pa.list_(pa.struct([("score", pa.int64()), ("id", pa.int64())])))]
    )

    def visit(batches):
        own = [(a, make_windows(a)) for a in anchors.value]
        lengths = np.array([len(a["vector"]) for a, _ in own], np.int64)
        known = _matrix(np.array([x for a, _ in own for x in a["vector"]], np.int64), lengths)
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("vector")
            values = column.flatten().to_numpy(zero_copy_only=False)
            matrix = _matrix(values, np.diff(column.offsets.to_numpy()), known.shape[1])
            vectors = np.pad(known, ((0, 0), (0, matrix.shape[1] - known.shape[1])))
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(matrix).max()) * matrix.shape[1]
            kind = np.float64 if largest < 2**53 else np.int64  # both add up exactly
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            block = Block.of(ids, labels, matrix.astype(kind))
            for (a, windows), vector in zip(own, vectors.astype(kind), strict=True):
                same = labels == a["label"]
                chosen = np.flatnonzero(same & (ids != a["id"]) if same_label else ~same)
                if windows and len(chosen):
                    scan(block, vector, chosen, windows)
        found = [(a["id"], place, w) for a, windows in own for place, w in enumerate(windows) if len(w.ids)]
        lists = [[{"score": s, "id": i} for s, i in zip(w.scores.tolist(), w.ids.tolist(), strict=True)] for *_, w in found]
        columns = [a for a, *_ in found], [p for _, p, _ in found], lists
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)

    return rows.coalesce(STREAMS).mapInArrow(visit, f"anchor_id long, place int, found {FOUND}")


def _merged(found: DataFrame, size: int) -> DataFrame:
    """One list per anchor and place: the best rows of all streams."""
    order = F.transform(F.flatten(F.collect_list("found")), lambda x: F.struct((-x["score"]).alias("s"), x["id"].alias("id")))
    best = F.slice(F.array_sort(F.array_distinct(order)), 1, size)
    back = F.transform(best, lambda x: F.struct((-x["s"]).alias("score"), x["id"].alias("id")))
    return found.groupBy("anchor_id", "place").agg(back.alias("found"))


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Find the hard negatives of every anchor and positive.

    Takes ``id``, ``label`` and ``vector``, an array of whole numbers; the
    score of two rows is their inner product.  Missing components of shorter
    vectors count as zero.  An anchor's positives are its best rows with the
    same label; a positive's negatives are the best rows of another label that
    score between the two percentages of it.  Equal scores go by smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null in any column, or a component beyond
    2^27, take no part.  Exact repeats of a row count once; of different rows
    that share an anchor's id, the one with the smallest label and vector is
    the anchor.  An empty table gives no rows.
    """
    spark, out = rows.sparkSession, fresh_dir(rows.sparkSession, "hard_negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST_COMPONENT))
    kept = rows.select(
        F.col("id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"),
        is_anchor.alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null").where(usable)
    kept = stored(kept.withColumn("vector", F.col("vector").cast("array<int>")), "vectors")
    anchors = kept.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
    slices = -(-anchors.count() // SLICE_ANCHORS)
    anchors = anchors.select("id", "a.*", F.pmod(F.xxhash64("id"), F.lit(max(1, slices))).alias("slice"))
    anchors = stored(anchors, "anchors")

    def visit(table: DataFrame, name: str, make_windows: Callable, same_label: bool, size: int) -> DataFrame | None:
        """Compare the anchors of ``table`` with all rows, some slices at a time."""
        done = []
        for first in range(0, slices, WAVE_SLICES):
            sent = []
            for number in range(first, min(first + WAVE_SLICES, slices)):
                own = [r.asDict() for r in table.where(F.col("slice") == number).collect()]
                sent.append(spark.sparkContext.broadcast(own))
            found = reduce(DataFrame.unionAll, [_best(kept, s, make_windows, same_label) for s in sent])
            done.append(stored(_merged(found, size), f"{name}/wave={first}"))
            for s in sent:
                s.destroy()
        return reduce(DataFrame.unionAll, done) if done else None

    everything = float("-inf"), float("inf")
    near = visit(anchors, "positives", lambda a: [Window(*everything, positives)], True, positives)
    if near is None:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    scored = anchors.join(near.select(F.col("anchor_id").alias("id"), F.col("found").alias("positives")), "id")

    def windows(a: dict) -> list[Window]:
        """From ceil(least % of the positive's score) to floor(most % of it)."""
        scores = [p["score"] for p in a["positives"]]
        return [Window(-(-least_percent * s // 100), most_percent * s // 100, negatives) for s in scores]

    far = visit(scored, "negatives", windows, False, negatives)
    positive = scored.select("id", F.posexplode("positives").alias("place", "positive"))
    negative = far.select(F.col("anchor_id").alias("id"), "place", F.posexplode("found").alias("rank", "negative"))
    return positive.join(negative, ["id", "place"]).select(
        F.col("id").alias("anchor_id"),
        F.col("positive.id").alias("positive_id"),
        (F.col("rank") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth ``vec_id`` of rows with an ``embedding`` and a ``label``.

    Components are scaled to whole numbers, so that scores are exact; rows with
    a component that is not finite take no part.
    """
    scaled = F.transform("embedding", lambda x: _scaled(x.cast("double")))
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", scaled.alias("vector"))
    return mine(rows, F.col("id") % 100 == 0)


def _scaled(x: Column) -> Column:
    """A component as a whole number; null if it is not finite."""
    return F.when(F.abs(x) < float("inf"), F.floor(x * SCALE))
