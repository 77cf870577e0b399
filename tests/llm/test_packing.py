"""Packing: every token kept once, gapless sequences, and few of them."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from linewise.llm import packing
from linewise.llm.vocabularies import byte_level_encoder, vocabulary_file


def letters():
    """What gives tasks an encoder with one id per character."""
    return lambda: lambda text: [ord(c) for c in text]


def packed(spark, texts, **options):
    """The pieces, after checking that they make up the texts and whole sequences."""
    rows = [(None if i == 3 else i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int")
    found = packing.pack(docs, letters(), 16, 2, **options).collect()
    ids = {i: [*map(ord, t or ""), 2] for i, t, _ in rows}
    for r in found:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
    for i, own in ids.items():
        mine = sorted((r.piece, r.start, r.length) for r in found if r.doc_id == i)
        assert [p for p, *_ in mine] == list(range(-(-len(own) // 16)))
        assert sum(n for *_, n in mine) == len(own) and all(n == 16 for *_, n in mine[1:])
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 16
    return sequences, sum(map(len, ids.values()))


def test_every_token_is_packed_once(spark):
    texts = ["a" * 15, "b" * 16, "c" * 100, "", None, "short", "short", "ä" * 7, "x" * 5000]
    sequences, tokens = packed(spark, texts)
    assert len(sequences) <= -(-tokens // 16) + 1


def test_cells_share_their_leftovers(spark):
    pick = random.Random(3)
    texts = ["x" * pick.randrange(15) for _ in range(600)]
    sequences, tokens = packed(spark, texts, cell_pieces=40)
    # Cells of 40 pieces alone need 325 sequences, and 302 would hold all tokens.
    assert len(sequences) < 320 and tokens == 4822


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, letters()).count() == 0


def test_exchanges_save_sequences():
    # Longest first leaves 5, 4 | 4, 3 | 3, 2 and 1 token too many for three sequences of 7.
    lengths = [4, 4, 3, 3, 3, 2, 2]
    start = [[0, 5], [1, 6], [2, 3], [4]]
    bins = packing.improve(lengths, start, 7)
    assert sorted(i for own in bins for i in own) == list(range(7))
    assert sorted(sum(lengths[i] for i in own) for own in bins) == [7, 7, 7]


def test_search_never_adds_sequences():
    pick = random.Random(9)
    for low, high in ((1, 100), (30, 60), (20, 40)):
        lengths = [pick.randint(low, high) for _ in range(500)]
        first = packing.best_fit(lengths, 100)
        bins = packing.improve(lengths, first, 100)
        assert sorted(i for own in bins for i in own) == list(range(500))
        assert len(bins) <= len(first) and max(sum(lengths[i] for i in own) for own in bins) <= 100


def test_fast_encoder_gives_the_ids_of_the_file():
    path = vocabulary_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["", " ", "a  b\t\n\n c", "It's 12,345 o'clock!", "naïve Ærøskøbing 漢字かな 🙂🙃", "x<|endoftext|>y", "a" * 5000]
    texts += ["  x", "\x00\x01", "  " * 3000 + "z", "don't 'S we'll"]
    for plain in (False, True):
        tokenizer.encode_special_tokens = plain
        encode = byte_level_encoder(path, plain)
        assert [encode(t) for t in texts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
