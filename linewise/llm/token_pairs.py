"""Which tokens of two tokenizers stand for the same text, and how often.

Both tokenizers cut every document.  Where tokens of both end at the same byte,
the text falls into groups; every token of one tokenizer in a group is linked
with every token of the other.  A pair of ids counts the documents that hold it
linked.

The first pass over the texts stores the tokens and the distinct pairs that each
task has met.  The distinct pairs of the corpus get numbers from minimal perfect
hashes, and their counts are summed, level by level, in dense vectors indexed by
those numbers.  The second pass aligns the stored tokens again and looks up
their pairs.  Pairs are dealt to shards by hash.  Only as many shards as fit are
sent to the tasks at once; further ones take further passes.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.perfect_hash import PerfectHash, mixed
from linewise.llm.vocabularies import (
    byte_level_encoder,
    byte_level_tokens,
    piece_encoder,
    piece_tokens,
    token_lengths,
    vocabulary_file,
)
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table

SHARDS = 64
#: Partial vectors added up by one task.
FAN_IN = 16
#: Distinct pairs whose hashes and counts the tasks hold at once, about 17 bytes each.
WAVE_PAIRS = 8_000_000
#: Tokens aligned together, and links written out together.
BLOCK_TOKENS = 1 << 19
BLOCK_LINKS = 1 << 21
#: A group of more links than this is worked out from its distinct ids.
LARGE_GROUP = 4096
#: Distinct pairs that a task gathers before it stores them.
GATHERED_PAIRS = 4_000_000

TOKEN_SCHEMA = "row long, doc_id long, a binary, b binary, part int, shard int, pairs binary, counts binary"
DOCUMENT_SCHEMA = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


@dataclass(frozen=True)
class Vocabulary:
    """How to encode a text, and the bytes of every id; both are called inside tasks."""

    encode: Callable[[], Callable[[str], list[int]]]
    tokens: Callable[[], list[bytes]]


def links(
    a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every linked pair as group, id of A, id of B and how often, in blocks.

    ``group_a`` and ``group_b`` give the group of each token, in order.
    """
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    large = n_a * n_b > LARGE_GROUP
    for g in np.flatnonzero(large):
        x, times_x = np.unique(a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        y, times_y = np.unique(b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        step = max(1, BLOCK_LINKS // len(y))
        for i in range(0, len(x), step):
            part, times = x[i : i + step], times_x[i : i + step]
            size = len(part) * len(y)
            yield np.full(size, g), np.repeat(part, len(y)), np.tile(y, len(part)), np.outer(times, times_y).ravel()
    partners = np.where(large, 0, n_b)[group_a]
    before = np.cumsum(partners)
    start = 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(before, before[start] + BLOCK_LINKS)))
        often = partners[start:stop]
        i = np.repeat(np.arange(start, stop), often)
        within = np.arange(len(i)) - np.repeat(np.cumsum(often) - often, often)
        yield group_a[i], a[i], b[first_b[group_a[i]] + within], np.ones(len(i), np.int64)
        start = stop


@dataclass(frozen=True)
class Aligned:
    """The tokens of some documents, one after another, in their groups."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    #: The document of every group.
    document: np.ndarray

    @classmethod
    def of(cls, a: list[np.ndarray], b: list[np.ndarray], bytes_a: np.ndarray, bytes_b: np.ndarray) -> Aligned:
        all_a, all_b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        end_a, end_b = np.cumsum(bytes_a[all_a]), np.cumsum(bytes_b[all_b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        last = np.cumsum([len(x) for x in a])
        document = np.searchsorted(np.concatenate([[0], end_a])[last], cuts)
        return cls(all_a, all_b, np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b), document)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        return links(self.a, self.b, self.group_a, self.group_b)

    def distinct_pairs(self, size_b: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs and how many of the documents hold each."""
        held = [np.unique(self.document[g] * size + a * size_b + b) for g, a, b, _ in self.links()]
        held = held[0] if len(held) == 1 else np.unique(np.concatenate(held))
        return np.unique(held % size, return_counts=True)


def _added(known: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of counts by pair."""
    pairs, where = np.unique(np.concatenate([p for p, _ in known]), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate([n for _, n in known]), len(pairs)).astype(np.int64)


def _blocks(rows: Iterator[tuple], tokens: int = BLOCK_TOKENS) -> Iterator[list[tuple]]:
    """Rows that end in the arrays a and b, gathered to about ``tokens`` ids."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[-1]) + len(row[-2])
        if size >= tokens:
            yield block
            block, size = [], 0
    if block:
        yield block


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)


def _id_type(tokens: list[bytes]) -> str:
    return "<u2" if len(tokens) <= 1 << 16 else "<u4"


def token_table(docs: DataFrame, first: Vocabulary, second: Vocabulary) -> DataFrame:
    """The tokens of every document, and the pairs that each task has met.

    Rows with a ``row`` number hold a document, the others a shard of a task's
    distinct pairs with the number of its documents that hold each.
    """
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("a", pa.binary()), ("b", pa.binary())]
        + [("part", pa.int32()), ("shard", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())]
    )

    def encode(batches):
        encode_a, encode_b = first.encode(), second.encode()
        tokens_a, tokens_b = first.tokens(), second.tokens()
        type_a, type_b = _id_type(tokens_a), _id_type(tokens_b)
        bytes_a, bytes_b = token_lengths(tokens_a), token_lengths(tokens_b)
        size = len(tokens_a) * len(tokens_b)
        part = TaskContext.get().partitionId()

        def rows():
            number = part << 36
            for batch in batches:
                doc_ids = batch.column("doc_id").to_pylist()
                for doc_id, value in zip(doc_ids, batch.column("text"), strict=True):
                    text, a, b = value.as_py(), [], []
                    if text:
                        a, b, whole = encode_a(" " + text), encode_b(text), (" " + text).encode()
                        same = all(
                            b"".join(map(tokens.__getitem__, ids)) == whole
                            for tokens, ids in ((tokens_a, a), (tokens_b, b))
                        )
                        a, b = (a, b) if same else ([], [])
                    number += 1
                    yield number, doc_id, np.array(a, type_a), np.array(b, type_b)

        def gathered(known):
            pairs, counts = _added(known)
            shard = mixed(pairs, SHARDS) % np.uint64(SHARDS)
            own = [(int(s), shard == s) for s in np.unique(shard)]
            stored = [(None,) * 4 + (part, s, pairs[at].tobytes(), counts[at].tobytes()) for s, at in own]
            return _batch(stored, schema)

        known: list[tuple[np.ndarray, np.ndarray]] = []
        for block in _blocks(rows()):
            yield _batch([(n, d, a.tobytes(), b.tobytes(), part, None, None, None) for n, d, a, b in block], schema)
            held = [(a, b) for _, _, a, b in block if len(a)]
            if held:
                aligned = Aligned.of(*zip(*held, strict=True), bytes_a, bytes_b)
                known.append(aligned.distinct_pairs(len(tokens_b), size))
            if sum(len(p) for p, _ in known) > GATHERED_PAIRS:
                known = [_added(known)]
                if len(known[0][0]) > GATHERED_PAIRS // 2:
                    yield gathered(known)
                    known = []
        if known:
            yield gathered(known)

    return docs.select("doc_id", "text").mapInArrow(encode, TOKEN_SCHEMA)


def _tree(parts: DataFrame, n_parts: int, merge: Callable, schema: str) -> DataFrame:
    """Merge the rows of each shard, at most ``FAN_IN`` parts in one task, until one is left."""
    while n_parts > 1:
        n_parts = -(-n_parts // FAN_IN)
        parts = parts.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        parts = parts.groupBy("shard", "part").applyInPandas(merge, schema)
    return parts


def _ints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def _shard_hashes(met: DataFrame, n_parts: int) -> DataFrame:
    """shard, n, hash and keys: a perfect hash of each shard's pairs, and the pairs by number."""

    def union(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        pairs = np.unique(np.concatenate([_ints(x) for x in frame["pairs"]]))
        return pd.DataFrame({"shard": [key[0]], "part": [key[1]], "pairs": [pairs.tobytes()]})

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for shard, data in zip(frame["shard"], frame["pairs"], strict=True):
                pairs = _ints(data)
                found = PerfectHash.of(pairs)
                keys = np.empty_like(pairs)
                keys[found.numbers(pairs)] = pairs
                rows.append((shard, len(pairs), pickle.dumps(found), keys.tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "n", "hash", "keys"])

    # One part more than there are makes sure that every shard is merged once.
    merged = _tree(met.select("shard", "part", "pairs"), max(2, n_parts), union, "shard int, part int, pairs binary")
    return merged.mapInPandas(build, "shard int, n long, hash binary, keys binary")


def _waves(hashes: DataFrame, pairs: int) -> list[list[int]]:
    """The shards, in groups that hold about ``pairs`` distinct pairs at most."""
    waves, held = [[]], 0
    for shard, n in sorted(map(tuple, hashes.select("shard", "n").collect())):
        if waves[-1] and held + n > pairs:
            waves.append([])
            held = 0
        waves[-1].append(shard)
        held += n
    return waves


@dataclass(frozen=True)
class Numbered:
    """The pairs of one shard: their hash, the pairs by number, and their counts if known."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray | None = None

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """The numbers of pairs, which must all be of this shard."""
        found = self.hash.numbers(pairs)
        if not np.array_equal(self.keys[found], pairs):
            raise ValueError("a token pair that the first pass has not met")
        return found


def _sent(table: DataFrame, shards: list[int]):
    """Broadcast the given shards of a table of hashes; their size is bounded by the wave."""
    rows = table.where(F.col("shard").isin(shards)).collect()
    return table.sparkSession.sparkContext.broadcast(
        {
            r["shard"]: Numbered(pickle.loads(r["hash"]), _ints(r["keys"]), _ints(r["counts"]) if "counts" in r else None)
            for r in rows
        }
    )


def _shard_counts(met: DataFrame, hashes: DataFrame, shards: list[int], n_parts: int) -> DataFrame:
    """shard and counts: how many documents hold each pair, by the pair's number."""
    sent = _sent(hashes, shards)

    def dense(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        numbered = sent.value[key[0]]
        vector = np.zeros(len(numbered.keys), np.int64)
        for pairs, counts in zip(frame["pairs"], frame["counts"], strict=True):
            vector[numbered.numbers(_ints(pairs))] += _ints(counts)
        return pd.DataFrame({"shard": [key[0]], "part": [key[1]], "counts": [vector.tobytes()]})

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, map(_ints, frame["counts"]))
        return pd.DataFrame({"shard": [key[0]], "part": [key[1]], "counts": [total.tobytes()]})

    schema = "shard int, part int, counts binary"
    own = met.where(F.col("shard").isin(shards)).withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
    vectors = own.groupBy("shard", "part").applyInPandas(dense, schema)
    return _tree(vectors, -(-n_parts // FAN_IN), add, schema).select("shard", "counts")


def _document_rows(tokens: DataFrame, first: Vocabulary, second: Vocabulary, sent, best, with_groups: bool) -> DataFrame:
    """The figures of every document from the shards that ``sent`` holds."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
        + [("groups", pa.string())]
    )

    def look_up(batches):
        tokens_a, tokens_b = first.tokens(), second.tokens()
        type_a, type_b = _id_type(tokens_a), _id_type(tokens_b)
        bytes_a, bytes_b = token_lengths(tokens_a), token_lengths(tokens_b)
        shards, most = sent.value, best.value
        text_a = [f"{i}{end}" for end in ",|" for i in range(len(tokens_a))]
        text_b = [f"{i}{end}" for end in ",;" for i in range(len(tokens_b))]
        texts = text_a + text_b

        def rows():
            for batch in batches:
                for row, doc_id, a, b in zip(*(batch.column(c) for c in ("row", "doc_id", "a", "b")), strict=True):
                    ids = np.frombuffer(a.as_py(), type_a), np.frombuffer(b.as_py(), type_b)
                    yield row.as_py(), doc_id.as_py(), *ids

        def counts_of(a, b):
            pairs, where = np.unique(a * len(tokens_b) + b, return_inverse=True)
            shard = mixed(pairs, SHARDS) % np.uint64(SHARDS)
            counts = np.zeros(len(pairs), np.int64)
            for s, numbered in shards.items():
                at = shard == s
                counts[at] = numbered.counts[numbered.numbers(pairs[at])]
            return counts[where]

        for block in _blocks(rows()):
            held = [i for i, (*_, a, _) in enumerate(block) if len(a)]
            figures = np.zeros((4, len(block)), np.int64)
            groups = [""] * len(block)
            if held:
                al = Aligned.of([block[i][2] for i in held], [block[i][3] for i in held], bytes_a, bytes_b)
                column = np.array(held)
                figures[0][held] = np.bincount(al.document, minlength=len(held))
                for g, a, b, times in al.links():
                    counts, doc = counts_of(a, b), column[al.document[g]]
                    for k, value in enumerate((times, times * ((counts == most[a]) & (counts > 0)), times * counts)):
                        np.add.at(figures[k + 1], doc, value)
                if with_groups:
                    for i, text in zip(held, _group_texts(al, texts, len(tokens_a), len(tokens_b)), strict=True):
                        groups[i] = text
            lengths = [(len(a), len(b)) if with_groups else (0, 0) for *_, a, b in block]
            yield _batch(
                [
                    (row, doc_id, *lengths[i], *(figures[:2, i] if with_groups else (0, 0)), *figures[2:4, i], groups[i])
                    for i, (row, doc_id, _, _) in enumerate(block)
                ],
                schema,
            )

    return tokens.select("row", "doc_id", "a", "b").mapInArrow(look_up, DOCUMENT_SCHEMA)


def _group_texts(al: Aligned, texts: list[str], size_a: int, size_b: int) -> Iterator[str]:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
    n_a, n_b = np.bincount(al.group_a), np.bincount(al.group_b)
    order = np.empty(len(al.a) + len(al.b), np.int64)
    last_a = np.append(al.group_a[1:] != al.group_a[:-1], True)
    last_b = np.append(al.group_b[1:] != al.group_b[:-1], True)
    order[np.arange(len(al.a)) + (np.cumsum(n_b) - n_b)[al.group_a]] = al.a + size_a * last_a
    order[np.arange(len(al.b)) + np.cumsum(n_a)[al.group_b]] = al.b + size_b * last_b + 2 * size_a
    ends = np.cumsum(np.bincount(al.document, n_a + n_b).astype(np.int64))
    start = 0
    for end in ends:
        yield "".join(map(texts.__getitem__, order[start:end].tolist()))[:-1]
        start = end


def align(
    docs: DataFrame, first: Vocabulary, second: Vocabulary, wave_pairs: int = WAVE_PAIRS
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two vocabularies in every document, and count the linked pairs.

    Takes ``doc_id`` and ``text``; other columns are ignored.  The first
    vocabulary encodes a space and the text, the second the text, to which it
    adds the space itself.  Returns two tables:

    * one row per input row with the number of tokens (n_a, n_b), groups and
      links; n_best, the links whose count is the highest of their first id in
      the corpus; count_sum over all links; and the groups as
      ``a1,a2|b1;a3|b2,b3``;
    * a, b and n: how many documents hold the pair linked.

    Null and empty texts, and texts that one vocabulary can't give back byte by
    byte, have no tokens: zeros and an empty string.  Repeated rows count each
    time.  An empty table gives two empty ones.
    """
    spark, out = docs.sparkSession, fresh_dir(docs.sparkSession, "token_pairs")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    table = stored(token_table(docs, first, second), "tokens")
    tokens, met = table.where("row is not null"), table.where("shard is not null").select("part", "shard", "pairs", "counts")
    n_parts = (met.agg(F.max("part")).first()[0] or 0) + 1
    hashes = stored(_shard_hashes(met, n_parts), "hashes")
    waves = _waves(hashes, wave_pairs)
    counted = [stored(_shard_counts(met, hashes, w, n_parts), f"counts/wave={i}") for i, w in enumerate(waves)]
    numbered = stored(hashes.join(reduce(DataFrame.unionAll, counted), "shard"), "numbered")
    pairs = stored(_pair_rows(numbered, second), "pairs")
    most = pairs.groupBy("a").agg(F.max("n").alias("n")).toPandas()  # at most one row per id
    best = np.zeros(int(most["a"].max()) + 1 if len(most) else 1, np.int64)
    best[most["a"].to_numpy(np.int64)] = most["n"]
    best = spark.sparkContext.broadcast(best)
    found = [_document_rows(tokens, first, second, _sent(numbered, w), best, not i) for i, w in enumerate(waves)]
    if len(found) == 1:
        return found[0].drop("row"), pairs
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    summed = [F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in figures], F.max("groups").alias("groups")]
    return reduce(DataFrame.unionAll, found).groupBy("row").agg(*summed).drop("row"), pairs


def _pair_rows(numbered: DataFrame, second: Vocabulary) -> DataFrame:
    """a, b and n of every pair."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size_b = len(second.tokens())
        for frame in frames:
            for keys, counts in zip(frame["keys"], frame["counts"], strict=True):
                yield pd.DataFrame({"a": _ints(keys) // size_b, "b": _ints(keys) % size_b, "n": _ints(counts)})

    return numbered.select("keys", "counts").mapInPandas(rows, "a long, b long, n long")


def document_token_pairs(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary over the documents table.

    ``folder`` holds the tokenizer files.  The groups are given as their SHA-256.
    """
    path_a, path_b = vocabulary_file("byte_bpe_50k.json", folder), vocabulary_file("piece_bpe_32k.model", folder)
    first = Vocabulary(lambda: byte_level_encoder(path_a, plain_specials=True), lambda: byte_level_tokens(path_a))
    second = Vocabulary(lambda: piece_encoder(path_b), lambda: piece_tokens(path_b))
    found, _ = align(read_table(spark, base_dir, "documents", ["doc_id", "text"]), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
