"""Aligned tokens against a walk over the bytes of each text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from linewise.llm import token_pairs
from linewise.llm.perfect_hash import PerfectHash
from linewise.llm.token_pairs import Vocabulary

TOKENS_A = [b" ", b"a", b"b", b"ab", b"ba", b"aab", b" a"]
TOKENS_B = [b" ", b"a", b"b", b"bb", b"ab", b"aa", b" b", b"?"]


def longest_first(tokens, space):
    """A vocabulary that takes the longest token at each place; unknown letters become the last token."""

    def encode(text):
        data, ids = (space + text).encode(), []
        while data:
            fits = [i for i, t in enumerate(tokens) if data.startswith(t)]
            ids.append(max(fits, key=lambda i: len(tokens[i])) if fits else len(tokens) - 1)
            data = data[len(tokens[ids[-1]]) if fits else 1 :]
        return ids

    return Vocabulary(lambda: encode, lambda: tokens)


FIRST, SECOND = longest_first(TOKENS_A, ""), longest_first(TOKENS_B, " ")
TEXTS = ["ab ba aab", "ba" * 30, "aabb", "aabb", "", None, "b ? a", "a", "abab" * 200 + " b", "ba " * 50]


def plain_groups(text):
    """Groups of ids between the places where tokens of both end."""
    if not text or "?" in text:
        return []
    a, b = FIRST.encode()(" " + text), SECOND.encode()(text)
    groups, end_a, end_b, x, y = [], 0, 0, [], []
    while a or b:
        if end_a <= end_b and a:
            x.append(a.pop(0))
            end_a += len(TOKENS_A[x[-1]])
        else:
            y.append(b.pop(0))
            end_b += len(TOKENS_B[y[-1]])
        if end_a == end_b:
            groups.append((x, y))
            x, y = [], []
    return groups


@pytest.mark.parametrize("wave_pairs, block", [(8_000_000, 1 << 19), (3, 50)])
def test_equals_a_walk_over_the_bytes(spark, monkeypatch, wave_pairs, block):
    monkeypatch.setattr(token_pairs, "BLOCK_TOKENS", block)
    monkeypatch.setattr(token_pairs, "FAN_IN", 2)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    found, pairs = token_pairs.align(docs.repartition(5), FIRST, SECOND, wave_pairs)
    groups = [plain_groups(t) for t in TEXTS]
    linked = [[(p, q) for x, y in g for p in x for q in y] for g in groups]
    count = Counter(pair for own in linked for pair in set(own))
    assert {(r.a, r.b): r.n for r in pairs.collect()} == count
    most = {p: max(n for (x, _), n in count.items() if x == p) for p, _ in count}
    want = {
        i: (
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own),
            sum(count[pair] == most[pair[0]] for pair in own), sum(count[pair] for pair in own),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g),
        )
        for i, (g, own) in enumerate(zip(groups, linked, strict=True))
    }
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()} == want


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    a, b = np.array([1, 2, 1, 3, 5]), np.array([7, 7, 8, 9])
    group_a, group_b = np.array([0, 0, 0, 0, 1]), np.array([0, 0, 0, 1])

    def total():
        found = Counter()
        for g, x, y, n in token_pairs.links(a, b, group_a, group_b):
            for key, times in zip(zip(g.tolist(), x.tolist(), y.tolist()), n.tolist(), strict=True):
                found[key] += times
        return found

    want = total()
    assert want[0, 1, 7] == 4 and sum(want.values()) == 13
    monkeypatch.setattr(token_pairs, "LARGE_GROUP", 5)
    monkeypatch.setattr(token_pairs, "BLOCK_LINKS", 3)
    assert total() == want


def test_empty_table(spark):
    found, pairs = token_pairs.align(spark.createDataFrame([], "doc_id long, text string"), FIRST, SECOND)
    assert found.count() == pairs.count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**60, n))
    found = PerfectHash.of(keys).numbers(keys)
    assert np.array_equal(np.sort(found), np.arange(len(keys)))
