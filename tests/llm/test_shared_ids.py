"""Near copies among rows that share a doc_id."""

from __future__ import annotations

import random

from linewise.llm import near_duplicates


def test_rows_that_share_an_id_are_kept_by_their_text(spark):
    pick = random.Random(2)
    a, b, c, d = (" ".join(str(pick.randrange(10**6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (3, d), (None, a)], key=str)
