"""Near-duplicate documents by SimHash fingerprints and anchor points.

Each text becomes a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in a few bits are linked, and linked documents form a
group.  To find the links without comparing all pairs, the first 46 bits are
read as two words of the perfect binary Golay code of length 23.  Its
codewords are the anchors: every 23-bit word lies within 3 bits of exactly one
of them.  A fingerprint stays at its own pair of anchors and also visits each
pair that a few flipped bits could lead to (covering radius plus threshold),
so two linked fingerprints always meet, and comparisons stay within an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.components import connected_components
from linewise.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingles hashed at a time, which bounds memory for very long texts.
HASH_BLOCK = 1 << 16

#: The Golay code: 23-bit words, 11 check bits, generator x^11+x^10+x^6+x^5+x^4+x^2+1.
CODE_BITS, CHECK_BITS, GENERATOR = 23, 11, 0b110001110101


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: bit i is set if over half the shingle hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        part = words[at : min(at + HASH_BLOCK, n) + shingle_words - 1]
        grams = zip(*(part[i:] for i in range(min(shingle_words, len(part)))), strict=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of the column ``text`` as a bigint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id and its fingerprint as a bigint."""
    return docs.select("doc_id", fingerprint_of("text", shingle_words).alias("fingerprint"))


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error pattern of each remainder."""
    upper = np.zeros(1 << (CODE_BITS - CHECK_BITS), np.int64)
    for i in range(CODE_BITS - CHECK_BITS):
        value = 1 << (CHECK_BITS + i)
        for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
            if value >> bit & 1:
                value ^= GENERATOR << (bit - CHECK_BITS)
        upper[1 << i : 2 << i] = upper[: 1 << i] ^ value
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for flips in range(1, 4):
        for at in combinations(range(CODE_BITS), flips):
            error = sum(1 << i for i in at)
            errors[error & 0x7FF ^ upper[error >> CHECK_BITS]] = error
    return upper, errors


def _remainder(words: np.ndarray) -> np.ndarray:
    return words & 0x7FF ^ _code()[0][words >> CHECK_BITS]


@cache
def _reach(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Per remainder, the ways from a word's own anchor to those within reach.

    The first array holds the difference between the anchors, the second the
    flipped bits that this takes; unused places take more than ``max_bits``.
    """
    errors = _code()[1]
    found: list[dict[int, int]] = [{0: 0} for _ in errors]
    every = np.arange(len(errors))
    for flips in range(1, max_bits + 1):
        for at in combinations(range(CODE_BITS), flips):
            flip = np.int64(sum(1 << i for i in at))
            moved = flip ^ errors ^ errors[every ^ _remainder(flip)]
            for ways, to in zip(found, moved.tolist(), strict=True):
                ways.setdefault(to, flips)
    width = max(map(len, found))
    moves = np.zeros((len(found), width), np.int64)
    costs = np.full((len(found), width), max_bits + 1, np.int8)
    for i, ways in enumerate(found):
        moves[i, : len(ways)], costs[i, : len(ways)] = list(ways), list(ways.values())
    return moves, costs


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of int64 fingerprints: (index of the fingerprint, anchor).

    Of two linked fingerprints with different own anchors, the one with the
    larger anchor visits the smaller, so larger anchors are left out.
    """
    moves, costs = _reach(max_bits)
    mask = (1 << CODE_BITS) - 1
    low, high = prints & mask, prints >> CODE_BITS & mask
    at_low, at_high = _remainder(low), _remainder(high)
    errors = _code()[1]
    near_low = (low ^ errors[at_low])[:, None] ^ moves[at_low]
    near_high = (high ^ errors[at_high])[:, None] ^ moves[at_high]
    met = near_high[:, :, None] << CODE_BITS | near_low[:, None, :]
    cost = costs[at_high][:, :, None] + costs[at_low][:, None, :]
    index, i, j = np.nonzero((cost <= max_bits) & (met <= met[:, :1, :1]))
    return index, met[index, i, j]


def close_pairs(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of fingerprints at the same anchor that differ in few bits.

    Rows are sorted by anchor.  Returns links (larger, smaller) that join the
    same fingerprints as all pairs do, at most one per fingerprint.
    """
    pairs, left = [], np.arange(len(anchor))
    for step in range(1, len(anchor)):
        left = left[left + step < len(anchor)]
        left = left[anchor[left] == anchor[left + step]]
        if not len(left):
            break
        a, b = prints[left], prints[left + step]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        if near.any():
            pairs.append(np.stack([a[near], b[near]]))
    if not pairs:
        return np.zeros((2, 0), np.int64)
    nodes, ends = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    own = label != np.arange(len(nodes))
    return np.stack([nodes[own], nodes[label[own]]])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct values of ``prints.fingerprint``."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for at in range(0, len(every), 2000):
                part = every[at : at + 2000]
                index, anchor = anchors(part, max_bits)
                yield pa.record_batch({"anchor": anchor, "fingerprint": part[index]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(anchor: np.ndarray, fingerprint: np.ndarray) -> pa.RecordBatch:
            a, b = close_pairs(anchor, fingerprint, max_bits)
            return pa.record_batch({"a": a, "b": b})

        anchor = fingerprint = np.zeros(0, np.int64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
            fingerprint = np.concatenate([fingerprint, batch.column("fingerprint").to_numpy()])
            whole = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0
            if whole:  # the last anchor may go on in the next batch
                yield linked(anchor[:whole], fingerprint[:whole])
                anchor, fingerprint = anchor[whole:], fingerprint[whole:]
        yield linked(anchor, fingerprint)

    return (
        prints.select("fingerprint")
        .mapInArrow(visit, "anchor long, fingerprint long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "a long, b long")
    )


def _members(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id and fingerprint of every row, with those of the first of its group.

    The first, component_id and first_print, has the smallest doc_id and then
    the smallest fingerprint.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    member = connected_components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    known = distinct.join(member, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = F.min(F.when(F.col("first_id").isNotNull(), F.struct("first_id", "fingerprint")))
    named = known.groupBy("component").agg(first.alias("first"))
    groups = known.join(named, "component").select(
        "fingerprint", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("first_print")
    )
    return prints.join(groups.checkpoint(), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by a chain.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of its group.  Null and empty texts have
    fingerprint zero and are linked like any other.  Rows without doc_id are
    grouped too, but never name a group unless no member has an id.
    """
    return _members(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents, with one left of each near-duplicate group.

    The one with the smallest doc_id stays.  All columns are kept; rows that
    share a doc_id but not a fingerprint are documents of their own, and rows
    without doc_id stay.
    """
    members = _members(docs)
    key = [F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print")]
    is_first = (F.col("doc_id") == F.col("component_id")) & (F.col("fingerprint") == F.col("first_print"))
    copies = members.where(~is_first).select(*key).distinct()
    repeated = members.where("doc_id is not null").groupBy(*key).count().where("count > 1").drop("count")
    repeated = repeated.join(copies, ["_id", "_print"], "left_anti").checkpoint()
    keyed = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), fingerprint_of("text").alias("_print"))
    left = keyed.join(copies, ["_id", "_print"], "left_anti")
    if not repeated.isEmpty():
        again = left.join(repeated, ["_id", "_print"], "left_semi").dropDuplicates(["_id", "_print"])
        left = left.join(repeated, ["_id", "_print"], "left_anti").unionByName(again)
    return left.select("_doc.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
