"""Benchmark passages inside documents, found by q-gram counts and banded alignment.

Texts are compared by their letters and digits alone, in lower case, so other
spacing, punctuation or markup hides nothing.  A benchmark item is cut into
overlapping segments.  Where a segment occurs with at most e edits, it shares
at least n + 1 - q(e + 1) of its q-grams with the document, on diagonals at
most e apart (the q-gram lemma).  Shared q-grams are counted in overlapping
bands of diagonals, and the bands that reach the bound are aligned to measure
the edits.  Items too short for edits are looked up as they are, on whole words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import read_table

GRAM = 8
#: Edits allowed per letter of a segment.
EDIT_SHARE = 0.1
#: Letters of a segment, and from one segment of a longer item to the next: a
#: quote of ``SEGMENT + STEP`` letters holds a whole segment.
SEGMENT, STEP = 60, 20
#: Items with fewer letters are too short for edits and searched for as they are.
MIN_LETTERS = 40
#: Letters a benchmark item needs so that a document is dropped for holding it: a
#: common word or number standing alone doesn't show that a text quotes the item.
EVIDENCE_LETTERS = 20
#: Segments aligned together, few enough for the processor's cache.
ALIGNED = 1024
#: Letters of benchmark items indexed, broadcast and searched for at a time.
BLOCK_LETTERS = 2_500_000
FILTER_BITS = 22
#: Characters of documents searched together, and marks between two of them,
#: so many that no alignment reaches from one into the next.
TOGETHER = 1 << 18
GAP = 3 * SEGMENT
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3


@cache
def _plain() -> np.ndarray:
    """Which code points are kept: letters, digits and the mark 0."""
    return np.array([chr(code).isalnum() or code == 0 for code in range(sys.maxunicode + 1)])


def letters_and_starts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the letters and digits of ``text`` in lower case, and which start a word.

    Marks count as starts, and
    so does the end of the text, one place after the last letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    kept = _plain()[codes]
    starts = np.ones(len(codes), bool)
    starts[1:] = ~kept[:-1] | (codes[:-1] == 0) | (codes[1:] == 0)
    return codes[kept], np.append(starts[kept], True)


def letters(text: str | None) -> np.ndarray:
    """Code points of the letters and digits of ``text`` in lower case."""
    return letters_and_starts(text)[0]


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` letters from each position on."""
    hashes, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM and len(hashes) > width:
        factor = np.uint64(pow(_BASE, width, 1 << 64))
        hashes = hashes[:-width] * factor + hashes[width:]
        width *= 2
    return hashes * _MIX if width == GRAM else hashes[:0]


def part_hashes(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` letters from each position of ``at`` on."""
    powers = np.full(len(codes), _BASE, np.uint64).cumprod()
    inverse = np.full(len(codes), pow(_BASE, -1, 1 << 64), np.uint64).cumprod()
    totals = np.append(np.uint64(0), ((codes.astype(np.uint64) + np.uint64(1)) * powers).cumsum())
    return (totals[at + size] - totals[at]) * inverse[at]


@dataclass
class Index:
    """Segments of benchmark items, and where each of their q-grams stands."""

    item: np.ndarray
    #: One segment a row, filled up with marks.
    segments: np.ndarray
    size: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    segment: np.ndarray
    position: np.ndarray
    seen: np.ndarray
    #: Short items by length: the hashes of their letters, and their ids by letters.
    short: dict[int, tuple[np.ndarray, dict[bytes, list[int]]]]

    @classmethod
    def of(cls, items: list[tuple[int | None, np.ndarray]]) -> Index:
        ids, segments = [], []
        by_size: dict[int, dict[bytes, list[int]]] = {}
        for item_id, codes in items:
            if len(codes) < MIN_LETTERS:
                by_size.setdefault(len(codes), {}).setdefault(codes.tobytes(), []).append(item_id)
                continue
            for at in range(0, max(1, len(codes) - SEGMENT + STEP), STEP):
                ids.append(item_id)
                # The last segment is a whole one too, so it overlaps more.
                at = max(0, min(at, len(codes) - SEGMENT))
                segments.append(codes[at : at + SEGMENT])
        short = {}
        for size, known in by_size.items():
            every = np.frombuffer(b"".join(known), np.uint32)
            short[size] = part_hashes(every, np.arange(0, len(every), size), size), known
        found = [grams(s) for s in segments]
        hashes = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
        size = np.array([len(s) for s in segments], int)
        table = np.zeros((len(segments), SEGMENT), np.uint32)
        for row, segment in zip(table, segments, strict=True):
            row[: len(segment)] = segment
        edits = (size * EDIT_SHARE).astype(int)
        return cls(
            np.array(ids),
            table,
            size,
            edits,
            np.maximum(size + 1 - GRAM * (edits + 1), 1),
            hashes[order],
            np.repeat(np.arange(len(found)), np.array([len(f) for f in found], int))[order],
            np.concatenate([np.zeros(0, int), *(np.arange(len(f)) for f in found)])[order],
            seen,
            short,
        )

    def matches(self, texts: list[str | None]) -> list[dict[int, int]]:
        """For each text, the items that have a segment in it, with the edits.

        Each segment counts where it needs the fewest edits; of an item's
        segments that are found, the one with the most edits counts.
        """
        codes, starts = letters_and_starts(("\0" * GAP).join((t or "").replace("\0", "") for t in texts))
        ends = np.append(np.flatnonzero(codes == 0)[::GAP], len(codes))
        costs: list[dict[int, int]] = [{} for _ in texts]
        segment, start = self._regions(codes)
        text = np.searchsorted(ends, start - self.edits[segment] - 1, "right")
        for size in np.unique(self.size[segment]):
            same = np.flatnonzero(self.size[segment] == size)
            edits = int(size * EDIT_SHARE)
            for at in range(0, len(same), ALIGNED):
                part = same[at : at + ALIGNED]
                rows = self.segments[segment[part], :size]
                cost = align(rows, codes, start[part], 2 * (edits + 1), edits)
                near = cost <= edits
                part = part[near]
                for t, s, c in zip(text[part].tolist(), segment[part].tolist(), cost[near].tolist(), strict=True):
                    costs[t][s] = min(c, costs[t].get(s, c))
        best: list[dict[int, int]] = [{} for _ in texts]
        for items, found in zip(best, costs, strict=True):
            for s, cost in found.items():
                item = int(self.item[s])
                items[item] = max(cost, items.get(item, 0))
        for item, at in self._whole_words(codes, starts):
            best[np.searchsorted(ends, at, "right")][int(item)] = 0
        return best

    def _whole_words(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, position) of the short items that stand there from a word's start to a word's end."""
        words = np.flatnonzero(starts[:-1] & (codes != 0))
        for size, (hashes, known) in self.short.items():
            at = words[words + size <= len(codes)]
            at = at[starts[at + size]]
            for i in at[np.isin(part_hashes(codes, at, size), hashes)].tolist():
                for item in known.get(codes[i : i + size].tobytes(), ()):
                    yield item, i

    def _regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment and first diagonal of the bands that share enough q-grams."""
        hashes = grams(codes)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        wanted = hashes[at]
        low = np.searchsorted(self.hashes, wanted, "left")
        times = np.searchsorted(self.hashes, wanted, "right") - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        segment = self.segment[entry]
        diagonal = np.repeat(at, times) - self.position[entry] + SEGMENT
        # Bands are 2(e + 1) diagonals wide and start every e + 1, so any e + 1 lie in one.
        band = diagonal // (self.edits[segment] + 1)
        width = len(codes) + SEGMENT + 2
        keys, shared = np.unique(
            np.concatenate([segment * width + band + 1, segment * width + band]), return_counts=True
        )
        keys = keys[shared >= self.needed[keys // width]]
        segment, band = keys // width, keys % width
        return segment, (band - 1) * (self.edits[segment] + 1) - SEGMENT


def align(
    segments: np.ndarray, codes: np.ndarray, starts: np.ndarray | int, width: int, most: int | None = None
) -> np.ndarray:
    """Fewest edits that turn each of ``segments`` into a part of ``codes``.

    The segments, one a row, have the same length.  Only the ``width`` diagonals
    from each one's start on, and as many on either side as edits could shift, are
    looked at; the part may begin and end anywhere there.  All segments advance
    together, one letter at a time.  Those sure to need more than ``most`` edits
    are given up, with a count above ``most``.
    """
    letters_of = np.atleast_2d(segments).T
    size, width = len(letters_of), 2 * width
    at = np.atleast_1d(starts) - width // 4 + np.arange(size + width)[:, None]
    near = np.where((at >= 0) & (at < len(codes)), np.take(codes, at, mode="clip"), 0xFFFFFFFF)
    found = np.full(at.shape[1], size + 1)
    live = np.arange(at.shape[1])
    slope = np.arange(width, dtype=np.int16)[:, None]
    cost = np.zeros((width, len(live)), np.int16)
    for i in range(size):
        step = cost + (near[i : i + width] != letters_of[i])
        np.minimum(step[:-1], cost[1:] + 1, out=step[:-1])
        cost = np.minimum.accumulate(step - slope, axis=0) + slope
        if most is not None and i % 8 == 7:
            hopeful = cost.min(axis=0) <= most
            if not hopeful.all():
                live, cost = live[hopeful], cost[:, hopeful]
                near, letters_of = near[:, hopeful], letters_of[:, hopeful]
    found[live] = cost.min(axis=0)
    return found


def _blocks(items: DataFrame, least: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items of ``least`` letters or more, in blocks of bounded size."""
    block, size = [], 0
    for row in items.where("item_id is not null and text is not null").toLocalIterator():
        codes = letters(row["text"])
        if len(codes) >= least:
            block.append((row["item_id"], codes))
            size += len(codes)
        if size >= BLOCK_LETTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searches(items: DataFrame, least: int = 1) -> list[Column]:
    """For each block of items, a column of its matches in the column ``text``.

    Items with fewer than ``least`` letters are left out.
    """
    context = items.sparkSession.sparkContext

    def search(index: Broadcast) -> Column:
        @F.pandas_udf("array<struct<item_id:bigint,edits:bigint>>")
        def found(texts: pd.Series) -> pd.Series:
            rows, block, size = [], [], 0
            for text in [*texts, None]:
                if size > TOGETHER:
                    rows += index.value.matches(block)
                    block, size = [], 0
                block.append(text)
                size += len(text or "") + GAP
            rows += index.value.matches(block)
            return pd.Series(
                [[{"item_id": i, "edits": e} for i, e in sorted(row.items())] for row in rows[:-1]],
                dtype=object,
            )

        return found("text")

    return [search(context.broadcast(Index.of(b))) for b in _blocks(items.select("item_id", "text"), least)]


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that documents contain.

    ``docs`` has doc_id and text, ``items`` item_id (a whole number) and text;
    other columns are ignored.  Returns doc_id, item_id and edits, the most
    that one of the item's segments found there needs (0 for an exact copy), one
    row per document and item.  Null and empty texts match nothing; items without an id or
    without letters are not searched for, those with fewer than ``MIN_LETTERS``
    only as they are.  The items are searched for in blocks, each over all documents.
    """
    found = docs.select("doc_id").limit(0).selectExpr("doc_id", "0L as item_id", "0L as edits")
    for matches in _searches(items):
        rows = docs.select("doc_id", matches.alias("found")).where(F.size("found") > 0)
        found = found.unionByName(rows.selectExpr("doc_id", "inline(found)"))
    return found


def drop_contaminated(
    docs: DataFrame, items: DataFrame, evidence_letters: int = EVIDENCE_LETTERS
) -> DataFrame:
    """The documents that contain no benchmark item; all columns stay.

    Items with fewer than ``evidence_letters`` letters don't count; with 1, every
    item does, even one that is a common word.  Null and empty texts stay.
    """
    for matches in _searches(items, max(1, evidence_letters)):
        marked = docs.select(F.struct("*").alias("doc"), "text").select("doc", matches.alias("found"))
        docs = marked.where(F.size("found") == 0).select("doc.*")
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the benchmark table inside the documents table."""
    return find_passages(
        read_table(spark, base_dir, "documents", ["doc_id", "text"]),
        read_table(spark, base_dir, "benchmark", ["item_id", "text"]),
    )
