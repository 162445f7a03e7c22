"""Token ids of whole texts, with each distinct word encoded once per Python worker.

A tokenizer that never joins two words across white space gives a text the ids of its
words, one after the other. So a worker keeps the ids of the words it has met, packed as
little-endian 32-bit integers, and only new words reach the tokenizer. Texts whose white
space is more than single spaces and line ends, where a white-space token could span a
cut, are encoded whole. The result is always what the tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np

# Words kept per worker, about 250 bytes each; the cache starts anew when it is full.
MAX_CACHED_WORDS = 1_000_000
_START = "\n\n"  # marks the first word of a text in the cache; no other key begins so

_encoders: dict[str, "WordEncoder"] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job is planned and sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(name: str, tokenizer_json: str) -> "WordEncoder":
    """This worker's encoder of that name, kept for the next tasks."""
    if name not in _encoders:
        _encoders[name] = WordEncoder(tokenizer_json)
    return _encoders[name]


class WordEncoder(dict):
    """Maps a word, as cut from a text, to its packed ids; None if it can't stand alone."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.pre_tokenizer = self.tokenizer.pre_tokenizer
        self.drops_space = self.tokenizer.encode(" \n ", add_special_tokens=False).ids == []
        self.letters: dict[str, str | None] = {}
        self.space = "" if self.drops_space else self._parts(" a")[0][:-1]

    def _pieces(self, text: str) -> list[str]:
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        pieces = text.replace("\n", " \n").split(" ")
        pieces[0] = _START + pieces[0]
        return pieces

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _as_written(self, piece: str) -> str | None:
        """The piece as it stands in the text, or None if a white-space token could reach
        beyond it."""
        if self.drops_space:
            return piece
        if piece.startswith(_START):
            written = body = piece[len(_START):]
        elif piece.startswith("\n"):
            written, body = piece, piece[1:]
        else:
            written, body = " " + piece, piece
        return written if body and not (body[0].isspace() or body[-1].isspace()) else None

    def _parts(self, written: str) -> list[str]:
        if self.normalizer is not None:
            written = self.normalizer.normalize_str(written)
        return [part for part, _ in self.pre_tokenizer.pre_tokenize_str(written)]

    def _letter(self, c: str) -> str | None:
        """How the tokenizer's model sees this letter."""
        if c not in self.letters:
            parts = self._parts(c)
            self.letters[c] = parts[0] if len(parts) == 1 else None
        return self.letters[c]

    def _latin(self, word: str) -> list[str] | None:
        """A word of Latin letters is one part, made letter by letter."""
        shown = [self._letter(c) for c in word] if max(word) < "\u0250" else [None]
        return None if None in shown else [self.space + "".join(shown)]

    def __missing__(self, piece: str) -> bytes | None:
        if piece[-1:] in (".", ",") and piece[:-1].isalpha():
            packed = self[piece[:-1]] + self._whole(piece[-1])
        elif (written := self._as_written(piece)) is None:
            packed = None
        elif any(s in written for s in self.special):
            packed = self._whole(written)
        else:
            parts = (self._latin(piece) if piece.isalpha() else None) or self._parts(written)
            packed = array("I", [t.id for part in parts for t in self.model.tokenize(part)]).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        try:
            return b"".join(map(self.__getitem__, self._pieces(text)))
        except TypeError:  # a piece that can't be encoded by itself
            return self._whole(text)


def in_chunks(texts: list[str | None], most_chars: int = 4_000_000):
    """Consecutive (start, stop) ranges of about that many characters, so that a batch of
    long texts is worked on piece by piece."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most_chars:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)
