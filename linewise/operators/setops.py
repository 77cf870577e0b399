"""Branching one dataset into several and merging datasets back.

A union of two filtered aggregates over the same input costs two scans and
two shuffles in Spark, because Spark does not share a scan between branches.
:func:`branch_labels` does the fan-out in one pass instead: each row gets the
list of branch labels whose predicate it satisfies and is exploded once per
match.  Branches may overlap (a row can land in several) or leave rows out,
exactly as separate branches would, and one aggregate keyed by the label then
replaces the per-branch aggregates plus the union.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate same-schema frames by column name, keeping duplicates."""
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def branch_labels(df: DataFrame, branches: Mapping[str, Column], label: str = "label") -> DataFrame:
    """One row per (input row, branch it matches), with the branch name in ``label``.

    ``branches`` maps a label to a boolean predicate.  A row matching two
    predicates appears twice; a row matching none disappears.  One scan.
    """
    if len(branches) == 1:
        ((name, pred),) = branches.items()
        return df.where(pred).withColumn(label, F.lit(name))
    matches = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in branches.items()]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn(label, F.explode(matches))


def branch_frames(df: DataFrame, branches: Mapping[str, Column]) -> dict[str, DataFrame]:
    """Separate frames, one per branch, all derived from ``df``.

    Each branch re-reads ``df`` when run; persist ``df`` first if computing
    it is costly and the branches run as separate actions.
    """
    return {name: df.where(pred) for name, pred in branches.items()}
