"""Hard negatives against scores worked out one by one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.llm import hard_negatives

SCHEMA = "id long, label int, vector array<long>, anchor_id int"


def plain(rows, positives, negatives):
    """All hard negatives by sorting every row for every anchor."""
    usable = {(i, x, tuple(v)) for i, x, v, _ in rows if None not in (i, x, v) and None not in v}
    found = Counter()
    anchors = {}
    for i, label, v in sorted(usable):
        if i % 10 == 0:
            anchors.setdefault(i, (label, v))
    for i, (label, v) in anchors.items():
        scored = sorted({(-sum(a * b for a, b in zip(v, w)), j, x == label) for j, x, w in usable})
        for p, j in [(-s, j) for s, j, same in scored if same and j != i][:positives]:
            far = [(-s, k) for s, k, same in scored if not same and 30 * p <= -100 * s <= 90 * p][:negatives]
            found.update((i, j, rank + 1, k, p, s) for rank, (s, k) in enumerate(far))
    return found


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(hard_negatives, "SLICE_ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "WAVE_SLICES", 2)


def test_equals_sorting_all_rows(spark):
    pick = random.Random(5)
    rows = [(i, pick.randrange(4), [pick.randint(-9, 30) for _ in range(20)], 1) for i in range(240)]
    # Ties, repeats, short and empty vectors, and nulls everywhere.
    rows += [rows[0], rows[17], (500, 1, [], 1), (501, 1, [3], 1), (502, 2, rows[3][2], 1), (510, 2, rows[3][2], 1)]
    rows += [(None, 1, [1], 1), (520, None, [1], 1), (530, 1, None, 1), (540, 1, [1, None], 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 10 == 0, 3, 4)
    want = plain(rows, 3, 4)
    assert len(want) > 100
    assert Counter(tuple(r) for r in found.collect()) == want


def test_large_components_stay_exact(spark):
    big = 1 << 27
    rows = [(0, 1, [big] * 8 + [1], 1), (1, 1, [big] * 8 + [3], 1), (2, 2, [big // 2] * 8 + [1], 1), (3, 2, [4 * big], 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 8 * big**2 + 3, 4 * big**2 + 1)]


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0


def test_bounds_drop_most_rows_early():
    """On vectors with a few strong dimensions, most columns are read for few rows."""
    pick = np.random.default_rng(1)
    vectors = np.rint(pick.normal(size=(4000, 64)) * np.array([300.0] * 8 + [1] * 56)).astype(float)
    block = hard_negatives.Block.of(np.arange(4000), np.zeros(4000), vectors)
    read = []

    class Counting(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, tuple):
                read.append(len(key[1]))
            return np.asarray(super().__getitem__(key))

    counted = hard_negatives.Block(block.ids, block.labels, block.columns.view(Counting), block.least, block.most)
    window = hard_negatives.Window(float("-inf"), float("inf"), 5)
    hard_negatives.scan(block, vectors[0], np.arange(4000), [window])
    best = sorted(zip((-(vectors @ vectors[0])).tolist(), range(4000)))[:5]
    assert window.ids.tolist() == [i for _, i in best]
    hard_negatives.scan(counted, vectors[0], np.arange(4000), [window])
    assert sum(read) < 4000


def test_embeddings_are_scaled_and_odd_rows_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 0.5], 1), (1, [0.5, 0.25], 1), (2, [0.2, 0.3], 2), (3, [nan, 1.0], 2), (4, [inf, 0.0], 2)]
    rows += [(5, [0.2, None], 2), (6, None, 2), (7, [0.2, 0.2], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    # 0.2 and 0.3 become 51 and 76.
    assert [tuple(r) for r in hard_negatives.embedding_negatives(df).collect()] == [
        (0, 1, 1, 2, 128 * 128 + 128 * 64, 128 * 51 + 128 * 76)
    ]
