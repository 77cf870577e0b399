"""Documents packed into sequences of a fixed number of tokens.

Every document is encoded once and followed by an end token.  Longer ones are
cut into whole sequences and one shorter first piece; only these short pieces
need packing.  They are dealt at random to cells of bounded size.  Inside a
cell each piece, longest first, goes where it leaves the least room; then a
local search exchanges pieces between sequences that still have room, always
so that the sum of squared fills rises, which fills some and empties others.
Sequences that are still not full meet those of other cells in further searches,
as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.vocabularies import byte_level_encoder, vocabulary_file
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces that one task packs together.
CELL_PIECES = 1 << 17
#: Bins are numbered within their cell and search.
BIN_BITS = 24
#: Searches at most, and the share of open sequences that one must save for another to follow.
SEARCHES = 8
LEAST_SAVED = 0.01
#: Of the emptiest bins, how many are searched for pairs of pieces at each step.
PAIR_BINS = 8
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_table(docs: DataFrame, encode: Callable[[], Callable[[str], list[int]]], size: int, end: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every text.

    ``encode`` gives the encoder inside a task.
    """

    def cut(batches):
        ids_of = encode()
        for batch in batches:
            rows = []
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, text in zip(doc_ids, batch.column("text"), strict=True):
                ids = np.array([*ids_of(text.as_py() or ""), end], "<u4")
                stops = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start = stop
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of indexes: each length, longest first, goes where the least room is left."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[b].append(i)
        else:
            room, b = size, len(bins)
            bins.append([i])
        left = room - lengths[i]
        with_room[left].append(b)
        if left:
            rooms |= 1 << left
    return bins


class _OpenBins:
    """Bins with room left, and an index of their pieces by length."""

    def __init__(self, lengths: list[int], bins: list[list[int]], size: int):
        self.lengths, self.size = lengths, size
        self.bins = dict(enumerate(bins))
        self.fill = {b: sum(lengths[i] for i in own) for b, own in self.bins.items()}
        self.holders: dict[int, set[int]] = {}
        self.present: list[int] = []
        self.emptiest: list[int] = []
        for b in self.bins:
            self.list(b)

    def list(self, b: int) -> None:
        for n in {self.lengths[i] for i in self.bins[b]}:
            if n not in self.holders:
                self.holders[n] = set()
                insort(self.present, n)
            self.holders[n].add(b)

    def unlist(self, b: int) -> None:
        for n in {self.lengths[i] for i in self.bins[b]}:
            self.holders[n].discard(b)
            if not self.holders[n]:
                del self.holders[n]
                self.present.pop(bisect_right(self.present, n) - 1)

    def exchange(self, b: int, given: list[int], other: int, taken: list[int]) -> None:
        """Move pieces ``given`` from ``b`` to ``other`` and ``taken`` back."""
        for x in (b, other):
            self.unlist(x)
        self.bins[b] = [i for i in self.bins[b] if i not in given] + taken
        self.bins[other] = [i for i in self.bins[other] if i not in taken] + given
        moved = sum(self.lengths[i] for i in given) - sum(self.lengths[i] for i in taken)
        self.fill[b] -= moved
        self.fill[other] += moved
        for x in (b, other):
            if self.bins[x] and self.fill[x] < self.size:
                self.list(x)

    def gain(self, b: int) -> tuple | None:
        """The exchange that fills bin ``b`` best from an emptier one, if there is any.

        Bin ``b`` gives nothing or one piece and takes one or two, or gives two
        and takes one.  The sum of squared fills rises whenever the fuller bin
        of the two gains.
        """
        lengths, room = self.lengths, self.size - self.fill[b]
        own = {lengths[i]: i for i in self.bins[b]}
        offers = [(0, [])] + [(n, [i]) for n, i in own.items()]
        many = sorted(self.bins[b], key=lengths.__getitem__)
        pairs = {lengths[i] + lengths[j]: [i, j] for i, j in zip(many, many[1:])}
        best = None
        for given, pieces in offers + list(pairs.items()):
            at = bisect_right(self.present, given + room)
            while at and (n := self.present[at - 1]) > given and (best is None or n - given > best[0]):
                other = self._emptier(b, n, n - given)
                if other is not None:
                    taken = next(i for i in self.bins[other] if lengths[i] == n)
                    best = (n - given, pieces, other, [taken])
                    break
                at -= 1
            if best and best[0] == room:
                return best
        return self._two_for_one(b, offers, room, best)

    def _emptier(self, b: int, length: int, moved: int) -> int | None:
        """A bin with a piece of ``length`` that is emptier than ``b`` will be after the exchange."""
        for other in self.holders[length]:
            if other != b and self.fill[other] < self.fill[b] + moved:
                return other
        return None

    def _two_for_one(self, b: int, offers: list, room: int, best: tuple | None) -> tuple | None:
        """Two pieces of the emptiest listed bins for one of ``b``, or for none."""
        for other in self.emptiest:
            if other == b or not self.bins[other] or self.fill[other] >= self.size:
                continue
            own = sorted(self.bins[other], key=self.lengths.__getitem__)
            for k, i in enumerate(own):
                for given, pieces in offers:
                    need = given + room - self.lengths[i]
                    j = bisect_right(own, need, key=self.lengths.__getitem__) - 1
                    if j <= k:
                        continue
                    moved = self.lengths[i] + self.lengths[own[j]] - given
                    if moved > (best[0] if best else 0) and self.fill[other] < self.fill[b] + moved:
                        best = (moved, pieces, other, [i, own[j]])
                        if moved == room:
                            return best
        return best


def improve(lengths: list[int], bins: list[list[int]], size: int) -> list[list[int]]:
    """Exchange pieces between bins with room until no exchange raises the squared fills.

    The fullest bin goes first and takes what fills it best from emptier ones,
    so that the emptiest bins dissolve.  It stops early once the bins are as
    few as the sum of the lengths allows.
    """
    full = [own for own in bins if sum(lengths[i] for i in own) == size]
    rest = [own for own in bins if sum(lengths[i] for i in own) < size]
    least = -(-sum(lengths[i] for own in rest for i in own) // size)
    if len(rest) <= least:
        return bins
    state = _OpenBins(lengths, rest, size)
    waiting = sorted(state.bins, key=state.fill.__getitem__)
    left = len(rest)
    while waiting and left > least:
        b = waiting.pop()
        state.emptiest = waiting[:PAIR_BINS]
        while state.bins[b] and state.fill[b] < size and (found := state.gain(b)):
            _, given, other, taken = found
            state.exchange(b, given, other, taken)
            left -= not state.bins[other]
    return full + [own for own in state.bins.values() if own]


def pack_cell(lengths: list[int], size: int, before: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of every length; never more bins than ``before`` has."""
    bins = improve(lengths, best_fit(lengths, size), size)
    if before is not None:
        known: dict[int, list[int]] = {}
        for i, b in enumerate(before):
            known.setdefault(b, []).append(i)
        if len(known) < len(bins):
            bins = improve(lengths, list(known.values()), size)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, own in enumerate(bins):
        at = 0
        for i in own:
            number[i], offset[i] = b, at
            at += lengths[i]
    return number, offset


def _search(pieces: DataFrame, cells: int, cell_key: str, size: int, turn: int) -> DataFrame:
    """Pack the pieces cell by cell; adds sequence_id, offset and fill."""

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        before = frame["sequence_id"].tolist() if turn else None
        number, offset = pack_cell(frame["length"].tolist(), size, before)
        fill = np.bincount(number, frame["length"]).astype(np.int64)
        sequence = ((key[0] * SEARCHES + turn << BIN_BITS) + number) * 2 + 1
        return frame.drop(columns="_cell").assign(sequence_id=sequence, offset=offset, fill=fill[number])

    keyed = pieces.withColumn("_cell", F.pmod(F.xxhash64(cell_key, F.lit(turn)), F.lit(cells)))
    return keyed.groupBy("_cell").applyInPandas(
        pack, f"{PIECE_SCHEMA}, row long, sequence_id long, offset long, fill long"
    )


def pack(
    docs: DataFrame,
    encode: Callable[[], Callable[[str], list[int]]],
    size: int = SEQUENCE_TOKENS,
    end: int = END_TOKEN,
    cell_pieces: int = CELL_PIECES,
) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``encode`` is
    called in each task and gives the function from a text to its ids.  Null and
    empty texts are documents of just the end token.  Repeated rows are packed
    as often as they occur.  An empty table gives no rows.

    Returns one row per piece: doc_id, piece (from 0), start (the ids of the
    document before it), length, ids_crc32, sequence_id and offset.  A document
    of more than ``size`` tokens is cut into pieces of ``size``, after a first
    one of what is left over.
    """
    spark, out = docs.sparkSession, fresh_dir(docs.sparkSession, "packing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    pieces = stored(
        piece_table(docs, encode, size, end).withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    whole = pieces.where(F.col("length") == size).withColumns(
        {"sequence_id": F.col("row") * 2, "offset": F.lit(0).cast("long")}
    )
    short = pieces.where(F.col("length") < size).withColumn("sequence_id", F.lit(0).cast("long"))
    done, turn, n, before = [whole], 0, short.count(), None
    while True:
        cells = -(-n // cell_pieces) or 1
        # A sequence stays whole after the first search, so that the next one can start from it.
        found = stored(_search(short, cells, "sequence_id" if turn else "row", size, turn), f"search={turn}")
        still_open = found.where(F.col("fill") < size)
        n, sequences = still_open.agg(F.count("fill"), F.count_distinct("sequence_id")).first()
        saves = before is None or sequences < (1 - LEAST_SAVED) * before
        turn, before = turn + 1, sequences
        if cells == 1 or not saves or turn == SEARCHES:
            return reduce(DataFrame.unionAll, [df.select(columns) for df in [*done, found]])
        done.append(found.where(F.col("fill") == size))
        short = still_open.drop("offset", "fill")


def document_sequences(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens of a byte-level vocabulary."""
    path = vocabulary or vocabulary_file("byte_bpe_50k.json")
    return pack(read_table(spark, base_dir, "documents", ["doc_id", "text"]), lambda: byte_level_encoder(path))
