"""Language identification that also labels the spans of mixed-language text.

Learning: labelled texts are counted into letter n-grams per language (hashed to a fixed
number of slots) and letters per script. Labelling: a word's script narrows its candidate
languages, its n-grams give each candidate a score, and Viterbi finds the labelling of all
words with the best sum of scores less a penalty for every switch of language. All texts of a
batch take each Viterbi step together, as rows of one array.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import in_chunks
from starloom.session import ship_package

SLOTS = 1 << 17
UNKNOWN = "und"
MAX_CACHED_WORDS = 500_000
# First code point of each script range; a range ends where the next begins.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
           (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"))
_STARTS = np.array([s for s, _ in SCRIPTS])
_SCRIPT = np.array([[name for _, name in SCRIPTS].index(name) for _, name in SCRIPTS])
_FACTOR, _SPREAD, _TOP = np.uint64(1_000_003), np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - 17)  # of the n-gram hash


def letters_of(token: str) -> str:
    """The token's letters in lower case, without digits, marks and punctuation."""
    return (token if token.isalpha() else "".join(c for c in token if c.isalpha())).lower()


def _points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")


def scripts_of(words: list[str]) -> np.ndarray:
    """Each word's script by its first letter: the first place in ``SCRIPTS`` that names it."""
    return _SCRIPT[np.searchsorted(_STARTS, _points([w[0] for w in words]), side="right") - 1]


def word_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed slots of words, with their ends marked, and of their n-grams of one to four letters.

    Returns the slots that start at each letter of all words in a row (one line per kind; ``SLOTS``
    where none does), where each word begins, and how many slots it has."""
    letters = _points([f"<{w}>" for w in words]).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    begins = np.cumsum(sizes) - sizes
    left = np.repeat(begins + sizes, sizes) - np.arange(len(letters))  # letters up to the word's end
    slots = np.full((5, len(letters)), SLOTS, np.int64)
    gram = np.zeros(len(letters), np.uint64)
    for n in range(4):
        gram[:len(letters) - n] = gram[:len(letters) - n] * _FACTOR + letters[n:]
        slots[n] = np.where(left > n, (gram * _SPREAD) >> _TOP, SLOTS)
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), _FACTOR, np.uint64))
    whole = np.add.reduceat(letters * powers[left - 1], begins) if len(words) else gram
    slots[4, begins] = (whole * _SPREAD) >> _TOP
    return slots, begins, sum(np.maximum(sizes - n, 0) for n in range(4)) + 1


@dataclass
class LanguageModel:
    languages: list[str]
    log_share: np.ndarray  # slot x language
    scripts: dict[int, np.ndarray]  # which languages use the script
    switch: float = 6.0
    ids: dict[str, int] = field(default_factory=dict)  # token -> row of ``scores``
    scores: np.ndarray | None = None
    used: int = 0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A score per word and language: mean log share of the word's n-grams, times its length up to six."""
        slots, begins, n = word_slots(words)
        share = np.vstack((self.log_share, np.zeros((1, len(self.languages)), np.float32)))
        score = np.add.reduceat(sum(share[s] for s in slots), begins).astype(np.float64)
        score *= (np.minimum([len(w) for w in words], 6) / n)[:, None]
        written = scripts_of(words)
        for script, uses in self.scripts.items():
            score -= ((written == script)[:, None] & ~uses) * 1000.0
        return score - score.max(axis=1, keepdims=True)

    def _meet(self, tokens: set[str]) -> None:
        """Give new tokens their rows in ``scores``; row 0, all zero, is for tokens without letters."""
        if self.scores is None or self.used > MAX_CACHED_WORDS:
            self.ids, self.scores, self.used = {}, np.zeros((1 << 14, len(self.languages))), 0
        new = [t for t in tokens if t not in self.ids]
        words = [letters_of(t) for t in new]
        self.ids.update((t, 0) for t, w in zip(new, words, strict=True) if not w)
        new, words = [t for t, w in zip(new, words, strict=True) if w], [w for w in words if w]
        rows = self.used + 1 + len(words)
        if rows > len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros((rows, len(self.languages)))))
        for start, stop in in_chunks(words, 100_000):
            self.ids.update(zip(new[start:stop], range(self.used + 1, self.used + 1 + stop - start), strict=True))
            self.scores[self.used + 1:self.used + 1 + stop - start] = self.word_scores(words[start:stop])
            self.used += stop - start

    def label(self, texts: list[str | None]) -> list[tuple[list[str], np.ndarray, np.ndarray]]:
        """Per text: its tokens, each token's language number, and whether it has letters."""
        tokens = [(t or "").split() for t in texts]
        order = sorted(range(len(texts)), key=lambda i: -len(tokens[i]))
        self._meet(set().union(*tokens))
        row = self.ids.__getitem__
        rows = [np.fromiter(map(row, tokens[i]), np.int32, len(tokens[i])) for i in order]
        labels = self._viterbi(rows) if self.languages else [np.zeros(len(r), np.int16) for r in rows]
        out: list = [None] * len(texts)
        for i, r, found in zip(order, rows, labels, strict=True):
            out[i] = (tokens[i], found, r > 0)
        return out

    def _viterbi(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """``rows`` is sorted by falling length, so the texts still going are always the first."""
        lengths = np.array([len(r) for r in rows])
        flat = np.concatenate(rows) if len(rows) else np.zeros(0, np.int32)
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
        stays = np.ones((len(flat), len(self.languages)), bool)
        came_from = np.zeros(len(flat), np.int16)
        going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        total = np.zeros((len(rows), len(self.languages)))
        for t, n in enumerate(going):  # n texts have more than t words
            at = begins[:n] + t
            now = total[:n]
            if t:
                best = now.argmax(axis=1)
                switched = now[np.arange(n), best][:, None] - self.switch
                stays[at] = now >= switched
                came_from[at] = best
                np.maximum(now, switched, out=now)
            now += self.scores[flat[at]]
        labels = np.zeros(len(flat), np.int16)
        last = total.argmax(axis=1)
        for t in range(len(going) - 1, -1, -1):
            n = going[t]
            at = begins[:n] + t
            labels[at] = last[:n]
            if t:
                last[:n] = np.where(stays[at, last[:n]], last[:n], came_from[at])
        return [labels[b:b + n] for b, n in zip(begins, lengths, strict=True)]


def learn_languages(labelled: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; null texts and languages are ignored.

    At most about ``per_language`` texts of each language are read, chosen by a hash of
    ``doc_id``; the counts that reach the driver are bounded by the slots per language.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0)), {})
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches):
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(text.split())
        for lang, seen in words.items():
            slot_counts, script_counts = np.zeros(SLOTS + 1, np.int64), np.zeros(len(SCRIPTS), np.int64)
            lettered = [(w, n) for t, n in seen.items() if (w := letters_of(t))]
            for start, stop in in_chunks([w for w, _ in lettered], 100_000):
                some, times = zip(*lettered[start:stop], strict=True)
                slots, begins, _ = word_slots(list(some))
                times = np.array(times, np.int64)
                each = np.repeat(times, np.diff(begins, append=slots.shape[1]))
                for kind in slots:
                    np.add.at(slot_counts, kind, each)
                np.add.at(script_counts, scripts_of(list(some)), times)
            used, written = np.flatnonzero(slot_counts[:SLOTS]), np.flatnonzero(script_counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + len(written))), pa.array(np.concatenate((np.full(len(used), -1), written))),
                 pa.array(np.concatenate((used, np.zeros(len(written), np.int64)))),
                 pa.array(np.concatenate((slot_counts[used], script_counts[written])))],
                ["lang", "script", "slot", "n"])

    counts = (chosen.select("text", "lang").mapInArrow(count, "lang string, script long, slot long, n long")
              .groupBy("lang", "script", "slot").agg(F.sum("n").alias("n")).toArrow())
    lang = np.array([languages.index(x) for x in counts["lang"].to_pylist()], np.int64)
    written = counts["script"].to_numpy()  # -1: a count of a slot
    slot, n = counts["slot"].to_numpy(), counts["n"].to_numpy()
    table = np.zeros((SLOTS, len(languages)))
    is_slot = written < 0
    table[slot[is_slot], lang[is_slot]] = n[is_slot]
    by_script = {s: np.zeros(len(languages)) for s in set(written[~is_slot].tolist())}
    for s, k, c in zip(written[~is_slot].tolist(), lang[~is_slot], n[~is_slot], strict=True):
        by_script[s][k] = c
    all_letters = sum(by_script.values()) if by_script else np.ones(len(languages))
    # A language uses a script if at least one word in a hundred is written in it.
    uses = {s: c >= 0.01 * np.maximum(all_letters, 1) for s, c in by_script.items()}
    smooth = 0.5
    log_share = np.log((table + smooth) / (table.sum(axis=0) + smooth * SLOTS))
    return LanguageModel(languages, log_share.astype(np.float32), {s: u for s, u in uses.items() if u.any()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_pred`` is the language of most words with letters, ``score`` their share.
    ``lang_spans`` lists runs of words in one language: ``first_word`` and ``end_word`` (from 0,
    exclusive) and ``lang``. A text that is null or has no letters is ``und`` with score 0 and
    no spans. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("lang", pa.string())])

    def label(batches):
        model = shared.value
        names = model.languages
        for batch in batches:
            texts, rows = batch["text"].to_pylist(), []
            for start, stop in in_chunks(texts):
                for _, found, lettered in model.label(texts[start:stop]):
                    counts = np.bincount(found[lettered], minlength=max(len(names), 1))
                    if not names or not lettered.any():
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    cuts = [0, *(np.flatnonzero(np.diff(found)) + 1).tolist(), len(found)]
                    rows.append((names[counts.argmax()], float(counts.max() / counts.sum()), [
                        {"first_word": a, "end_word": b, "lang": names[found[a]]}
                        for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
            lang, score, spans = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(spans, pa.list_(span))], ["doc_id", "lang_pred", "score", "lang_spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, "
               "lang_spans array<struct<first_word:int,end_word:int,lang:string>>")
