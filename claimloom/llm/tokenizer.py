"""Tokenize text on the executors using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
import struct
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimloom.llm.documents import iter_word_chunks
from claimloom.llm.tasks import ship_library

ID_BYTES = 4
CACHED_WORDS = 1_000_000
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_LONGEST_CACHED_WORD = 64
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_MARKS = ".,;:!?"
_SPACING_PROBE = " It's  1\t2,\r\n\nÉté\v(x)\f. y "


class Encoder:
    """Encodes UTF-8 text as token ids, packed as little-endian unsigned 32-bit integers. Adds no special tokens.

    A tokenizer that discards whitespace encodes each word independently, so token ids are cached per word,
    which is many times faster. Other tokenizers encode the full text in one call.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known = _WordCache(Tokenizer.from_str(tokenizer_json))
        probe = _SPACING_PROBE.encode()
        self._by_word = self._known.encode(probe) == b"".join(
            map(self._known.encode, probe.split())
        )

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition,)

    def __call__(self, data: bytes) -> bytes:
        if not self._by_word:
            return self._known.encode(data)
        return b"".join(
            b"".join(map(self._known.__getitem__, chunk))
            for chunk in iter_word_chunks(data)
        )


class _WordCache(dict):
    """Cache of token ids by word. It is cleared when full, since frequent words quickly repopulate it.

    Most cache misses are Latin letters with optional trailing punctuation. Each letter's normalized form and the
    punctuation the tokenizer splits off are precomputed, so these words can go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        letters = (
            ""
            if any(set(token) <= set(_LETTERS + _MARKS) for token in added_tokens)
            else _LETTERS
        )
        normalized = {letter: "".join(self._pieces(letter)) for letter in letters}
        self._letters = {
            letter
            for letter, form in normalized.items()
            if self._pieces(f"a{letter}a") == [f"a{form}a"]
        }
        self._spelling = str.maketrans(normalized)
        self._marks = "".join(
            mark
            for mark in _MARKS
            if self._pieces(f"a{mark}") == ["a", *self._pieces(mark)]
        )

    def encode(self, data: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                data.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        stem = text.rstrip(self._marks)
        if not stem or not self._letters.issuperset(stem):
            ids = self.encode(word)
        elif suffix_len := len(text) - len(stem):
            ids = self[word[:-suffix_len]] + self[word[-suffix_len:]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(stem.translate(self._spelling))
                ]
            )
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_CACHED_WORD:
            self[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an `Encoder` loaded from `path`, which defaults to `DEFAULT_VOCABULARY` under `$TOKENIZER_DIR`.

    Executors do not need a copy of the file, and each Python worker reuses its encoder across tasks.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Pass the path of a vocabulary file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ship_library(spark)
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))
