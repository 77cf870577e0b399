"""Public tokenizer files as encoders: texts to ids, and ids to their bytes."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: The pieces that a plain byte-level vocabulary cuts texts into before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary; added tokens give their own text."""
    letters = _byte_letters()
    tokenizer = Tokenizer.from_file(path)
    added = tokenizer.get_added_tokens_decoder()
    names = sorted((i, name) for name, i in tokenizer.get_vocab(with_added_tokens=True).items())
    tokens = [b""] * (names[-1][0] + 1)
    for i, name in names:
        tokens[i] = name.encode() if i in added else bytes(letters[c] for c in name)
    return tokens


def _ranks_are_ids(spec: dict, tokens: list[bytes]) -> bool:
    """Whether merging by smallest id does what the file's own list of merges does."""
    cut = spec["pre_tokenizer"] or {}
    added = {t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    merged = [bytes(letters[c] for pair in merge for c in pair) for merge in spec["model"]["merges"] if len(merge) == 2]
    plain = [t for i, t in enumerate(tokens) if i not in added]
    return (
        spec["normalizer"] is None
        and cut.get("type") == "ByteLevel"
        and cut.get("use_regex", True)
        and not cut.get("add_prefix_space")
        and not any(spec["model"].get(k) for k in ("dropout", "ignore_merges", "unk_token"))
        and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
        and plain == tokens[: len(plain)]
        and plain[256:] == merged
    )


@lru_cache(maxsize=4)
def byte_level_encoder(path: str, plain_specials: bool = False) -> Callable[[str], list[int]]:
    """Encode texts by a byte-level vocabulary file, without adding special tokens.

    Special tokens inside a text keep their ids, or are ordinary text with
    ``plain_specials``.  Files whose ids follow their merges go through
    tiktoken, which gives the same ids about three times as fast.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    tokens = byte_level_tokens(path)
    if _ranks_are_ids(spec, tokens):
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {t: i for i, t in enumerate(tokens) if i not in added.values()}
        merger = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
        if plain_specials or not added:
            return merger.encode_ordinary
        return lambda text: merger.encode(text, allowed_special="all")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> Callable[[str], list[int]]:
    """Encode texts by a sentencepiece model."""
    return sentencepiece.SentencePieceProcessor(model_file=path).encode


@lru_cache(maxsize=4)
def piece_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a sentencepiece model, with its mark for a space as one."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


def token_lengths(tokens: list[bytes]) -> np.ndarray:
    """Bytes of every token."""
    return np.array([len(t) for t in tokens], np.int64)
