"""Byte-pair encoding of whole texts, cut where no token can reach across.

Byte-pair encoding only ever joins neighbours into tokens of its vocabulary. Two neighbouring
bytes that stand side by side in no token are therefore never joined: between them lies a
certain cut. Texts are cut at all such places, each fragment is encoded by itself, and the ids
are put in a row again, which gives exactly the ids of the whole text. Fragments are short and
come back often, so a worker keeps the ids of those it has met, and a string of any length is
encoded in time proportional to it.

White space is the commonest certain cut where a tokenizer drops it; words are looked up as they
stand in the text. Within words, the tokenizer's own rules for splitting apply first.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import read_tokenizer
from starloom.session import ship_package

# Words kept per worker in each of two caches, about 200 bytes each; a full cache starts anew.
MAX_CACHED = 350_000
CHUNK = 1_500_000  # bytes of text or ids worked on at a time
LETTERS = 512  # byte-level vocabularies write the 256 bytes as characters below this

_encoders: dict[str, "FragmentEncoder"] = {}


def byte_letters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies: visible ones of Latin-1 for
    themselves, the others numbered from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = np.arange(256)
    letters[np.setdiff1d(letters, visible)] = 256 + np.arange(256 - len(visible))
    return letters


class FragmentEncoder:
    """Encodes texts fragment by fragment with the rules of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        rules = json.loads(tokenizer_json)
        model, special = rules["model"], rules["added_tokens"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("needs a byte-pair encoding whose tokens all come from merges")
        if any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("special tokens must be matched as they are written")

        def encoder_of(pre_tokenizer, suffix: str | None) -> Tokenizer:
            bare = Tokenizer.from_str(json.dumps(
                {"version": "1.0", "added_tokens": [], "model": model | {"end_of_word_suffix": suffix}}))
            bare.pre_tokenizer = pre_tokenizer
            return bare

        whole, suffix = Tokenizer.from_str(tokenizer_json), model.get("end_of_word_suffix")
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        self.drops_space = whole.encode(" \n ", add_special_tokens=False).ids == []
        self.uncut = encoder_of(self.pre_tokenizer, suffix)
        # Only a word's last fragment carries the mark that ends words.
        self.last = encoder_of(Split(" ", "removed"), suffix)
        self.inner = encoder_of(Split(" ", "removed"), None) if suffix else self.last
        self.joined = np.zeros((LETTERS, LETTERS), bool)
        for token in model["vocab"]:
            letters = [ord(c) for c in token.removesuffix(suffix or "")]
            self.joined[letters[:-1], letters[1:]] = True
        self.joined[ord(" ")] = self.joined[:, ord(" ")] = True  # already apart
        self.certain = ~self.joined[np.ix_(byte_letters(), byte_letters())]
        self.certain[ord(" ")] = self.certain[:, ord(" ")] = False
        for a, b in np.argwhere(self.certain[:128, :128]).tolist():  # where the tokenizer's own rules split anyway
            self.certain[a, b] = len(self.pre_tokenizer.pre_tokenize_str(chr(a) + chr(b))) == 1
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in special}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.splits_stops = all(len(self.pre_tokenizer.pre_tokenize_str(t)) == 2 for t in ("a.", "a,", "a.,"))
        self.words: dict[str, bytes] = {"": b""}  # as they stand in texts
        self.spelled: dict[str, bytes] = {"": b""}  # normalised, without the stops behind them

    def _cut(self, words: list[str]) -> list[bytes]:
        """Ids of normalised words, each fragment between two certain cuts encoded by itself. Several
        words at once must be free of white space."""
        text = " ".join(words)
        parts = self.pre_tokenizer.pre_tokenize_str(text)
        if not parts:
            return [b""] * len(words)
        spelled = " ".join([part for part, _ in parts])
        letters = np.frombuffer(spelled.encode("utf-32-le"), "<u4")
        cuts = np.flatnonzero(~self.joined[letters[:-1], letters[1:]]) + 1
        marked = "\0".join([spelled[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(spelled)], strict=True)])
        fragments = marked.replace("\0", "\0 ").split(" ")  # only those inside a word keep the mark
        is_last = np.array([not f.endswith("\0") for f in fragments])
        ids, places = [], []
        for model, here in ((self.last, is_last), (self.inner, ~is_last)):
            at = np.flatnonzero(here)
            found = model.encode(" ".join([fragments[i].rstrip("\0") for i in at]), add_special_tokens=False)
            ids.append(np.array(found.ids, "<u4"))
            places.append(at[np.array(found.word_ids, np.int64)])
        place = np.concatenate(places)
        packed = np.concatenate(ids)[np.argsort(place, kind="stable")].tobytes()
        starts = np.cumsum([0] + [len(w) + 1 for w in words])[1:-1]
        part_word = np.searchsorted(starts, [at for _, (at, _) in parts], side="right")
        fragment_part = np.cumsum(np.concatenate([[0], is_last[:-1]])).astype(np.int64)
        ends = 4 * np.cumsum(np.bincount(part_word[fragment_part[place]], minlength=len(words)))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _span(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        return self._cut([text if self.normalizer is None else self.normalizer.normalize_str(text)])[0]

    def _encode_spelled(self, words: list[str]) -> list[bytes]:
        """Ids of normalised words without white space."""
        text = " ".join(words)
        data = np.frombuffer(text.encode(), np.uint8)
        owner = np.cumsum(data == ord(" "))
        cut = set(owner[np.flatnonzero(self.certain[data[:-1], data[1:]])].tolist())
        whole = [w for i, w in enumerate(words) if i not in cut]
        found = self.uncut.encode(" ".join(whole), add_special_tokens=False)
        packed = np.array(found.ids, "<u4").tobytes()
        ends = np.cumsum([len(w) + 1 for w in whole])
        at = [0, *(4 * np.searchsorted([a for a, _ in found.offsets], ends)).tolist()]
        plain = (packed[a:b] for a, b in zip(at[:-1], at[1:], strict=True))
        fragmented = iter(self._cut([words[i] for i in sorted(cut)]) if cut else [])
        return [next(fragmented if i in cut else plain) for i in range(len(words))]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words without white space or special tokens, for a tokenizer that drops white space."""
        text = " ".join(words)
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        spelled = text.split(" ")
        if len(spelled) != len(words):  # normalising has made white space
            return [self._span(w) for w in words]
        # A full stop or comma after a letter is a fragment of its own, and so is the word before it.
        bare = [w.rstrip(".,") if self.splits_stops else w for w in spelled]
        bare = [b if b[-1:].isalpha() else w for b, w in zip(bare, spelled, strict=True)]
        stops = [w[len(b):] for b, w in zip(bare, spelled, strict=True)]
        if len(self.spelled) > MAX_CACHED:
            self.spelled = {"": b""}
        new = list({*bare, *stops}.difference(self.spelled))
        if new:
            self.spelled.update(zip(new, self._encode_spelled(new), strict=True))
        return [self.spelled[b] + self.spelled[s] for b, s in zip(bare, stops, strict=True)]

    def _learn(self, pieces: list[str]) -> None:
        text, odd = " ".join(pieces), []
        if text.split() != pieces or any(s in text for s in self.special):
            odd = [p for p in pieces if p.split() != [p] or any(s in p for s in self.special)]
            pieces = list(set(pieces).difference(odd))
        if pieces:
            self.words.update(zip(pieces, self._words(pieces), strict=True))
        self.words.update((p, self._with_special(p)) for p in odd)

    def _with_special(self, text: str) -> bytes:
        return b"".join([self.special.get(s) or self._span(s) for s in self.special_split.split(text) if s])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not self.drops_space:
            return [self._with_special(t) if t else b"" for t in texts]
        pieces = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > MAX_CACHED:
            self.words = {"": b""}
        new = set().union(*pieces).difference(self.words)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, some)) for some in pieces]


def _slices(batch: pa.RecordBatch, column: str):
    """Parts of a batch with about ``CHUNK`` bytes of that column each, so that long rows don't add up."""
    values = batch[column]
    sizes = pc.binary_length(values) if pa.types.is_string(values.type) else pc.multiply(pc.list_value_length(values), 4)
    part = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // CHUNK
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(values)]
    return (batch.slice(a, b - a) for a, b in zip(starts[:-1], starts[1:], strict=True))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every whole text.

    The ids are those the tokenizer gives without adding special tokens; special tokens written
    out in a text keep their ids. A null or empty text has none. Rows are neither merged nor
    dropped, so repeated rows and null ids stay as they are. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches):
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = FragmentEncoder(tokenizer.value)
        for part in (part for batch in batches for part in _slices(batch, "text")):
            packed = _encoders[tokenizer_path].encode(part["text"].to_pylist())
            ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), "<i4"))
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``encoded`` with a column ``decoded``: the text that the tokenizer makes of
    ``token_ids``, special tokens included. Null ids give an empty text."""
    ship_package(encoded.sparkSession)
    tokenizer = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def decode(batches):
        from tokenizers import Tokenizer

        back = Tokenizer.from_str(tokenizer.value)
        for part in (part for batch in batches for part in _slices(batch, "token_ids")):
            texts = [back.decode(ids.as_py() or [], skip_special_tokens=False) for ids in part["token_ids"]]
            yield part.append_column("decoded", pa.array(texts, pa.string()))

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(decode, f"{fields}, decoded string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``docs``: its number of tokens and SHA-256 digests of its ids, written as decimal
    numbers with spaces between, and of the text decoded from them."""
    found = decode_ids(encode_texts(docs, tokenizer_path), tokenizer_path)
    written = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
