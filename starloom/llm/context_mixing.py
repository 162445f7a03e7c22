"""Scoring texts with an online logistic context-mixing language model.

A text (A-Z lower-cased) is a sequence of words and one end mark. Every word is a path of
binary decisions in a Huffman tree of frequent words; other words take the path of an escape
and are then spelled, letter by letter, in a second tree. Three predictors see each decision in
a shorter or longer context (the words or letters before it), by counts from all training texts.
The counts are kept by 64-bit hashes of the contexts in a table that grows with the corpus; every block
of texts is joined with the counts it needs. The predictions are mixed in the logistic domain by
weights that are gated by the kind of decision, words or letters, and refined online, every few
decisions, while a text is read. The sum of the decisions' logarithms is the text's log probability.

Beside it stands a plain unigram score from exact counts of all words of all training texts. A block
asks for its words' counts in the same exchange, once for each word however many of its texts hold it, so
that neither a vocabulary nor a frequent word's texts have to fit into one place.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import in_chunks
from starloom.session import ship_package
from starloom.sinks.staging import stage

RUN = re.compile(r"(.)\1\1+")
END = "\n"  # can't be part of a word
ESCAPE = "\n\n"
BLOCK_CHARS = 8_000_000  # texts whose words are counted together
MODEL_CHARS = 4_000_000  # texts scored together by the model
SLICE_CHARS = 4_000_000  # share of the corpus whose context counts are added up together
ORDERS = 3
PIECE = 12  # decisions of a path that are looked up together
LETTERS_BEFORE = (2, 3, 5)  # letters that each order sees when a word is spelled
CODEBOOK_WORDS = 150_000
ALPHA = 0.1  # added to every count of the unigram score
# For decisions on words and on letters: the orders' weights at the start, and how fast they change.
START = ((0.4, 0.4, 0.4), (0.2, 0.4, 0.4))
RATES = (0.01, 0.005)
STEP = 16  # decisions between two refinements of the weights
LOGIT_UNIT = 0.125  # logits travel in one byte
SPELLED, RUNS = -1, -2  # beside code points in counts of letters


def text_words(text: str | None) -> list[str]:
    """The words of a text, A-Z lower-cased. Bytes know only A-Z as capitals and only ASCII white space."""
    words = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()).decode("utf-8", "surrogatepass")
    return words.split(" ") if words else []


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _scatter(keys: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


@dataclass
class Tree:
    """A Huffman tree. Paths from the root are cut into pieces of up to ``PIECE`` decisions: for symbol
    ``s``, ``start[s]`` and ``size[s]`` cut its pieces out of ``node`` (where a piece begins), ``bits``
    (its decisions, the first one highest) and ``length``."""

    start: np.ndarray
    size: np.ndarray
    node: np.ndarray
    bits: np.ndarray
    length: np.ndarray

    @staticmethod
    def of(counts: list[int]) -> "Tree":
        heap = [(n, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        parent = [(0, 0)] * (2 * len(counts))
        made = len(counts)
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left], parent[right] = (made, 0), (made, 1)
            heapq.heappush(heap, (a + b, made))
            made += 1
        pieces, size = [], []
        for symbol in range(len(counts)):
            at, path = symbol, []
            while at != made - 1:
                path.append(parent[at])
                at = parent[at][0]
            path.reverse()
            for i in range(0, len(path), PIECE):
                part = path[i:i + PIECE]
                pieces.append((part[0][0], sum(bit << (PIECE - 1 - k) for k, (_, bit) in enumerate(part)), len(part)))
            size.append(-(-len(path) // PIECE))
        size = np.array(size, np.int64)
        node, bits, length = np.array(pieces, np.int64).T
        return Tree(np.cumsum(size) - size, size, node.astype(np.uint64), bits.astype(np.uint64), length)


@dataclass
class Pieces:
    """Path pieces of some texts' words or letters, in reading order."""

    codes: np.ndarray  # order x piece: a hash of context and node, and in the low bits the decisions
    length: np.ndarray  # decisions of each piece
    text: np.ndarray  # the text it belongs to


@dataclass
class Codebook:
    words: dict[str, int]  # 0 is the escape, 1 the end mark
    letters: dict[int, int]  # code point -> symbol; 0 ends a word, 1 is any other letter, 2 goes on with a run
    word_tree: Tree
    letter_tree: Tree
    tokens: int = 0  # of all training texts, end marks included
    vocabulary: int = 0  # distinct ones

    @staticmethod
    def of(common: dict[str, int], ends: int, letters: dict[int, int], spelled: int, runs: int) -> "Codebook":
        """From the counts of common words and end marks, and, of all other words, the counts of their
        letters, of the words themselves and of letters that go on with a run."""
        known = {c: i + 3 for i, c in enumerate(sorted(letters))}
        return Codebook({ESCAPE: 0, END: 1} | {w: i + 2 for i, w in enumerate(common)}, known,
                        Tree.of([spelled + 1, ends + 1, *common.values()]),
                        Tree.of([spelled + 1, 1, runs + 1, *[letters[c] + 1 for c in known]]))

    def pieces(self, texts: list[list[str]]) -> tuple[list[Pieces], np.ndarray]:
        """For words and for letters, and the natural log cost per text of letters that the codebook lacks."""
        get = self.words.get
        flat = [w for text in texts for w in (*text, END)]
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        ids = np.array([get(w, 0) for w in flat], np.int64)
        text_of = np.repeat(np.arange(len(texts)), sizes)
        new = np.flatnonzero(ids == 0)
        spelled = [flat[i] for i in new.tolist()]
        seen = ids.astype(np.uint64)  # as a context, a word outside the tree is its own hash
        seen[new] = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in spelled], np.uint64)
        first = np.cumsum(sizes) - sizes
        before = np.concatenate((seen[:1], seen[:-1]))
        before[first] = 1
        second = np.concatenate((before[:1], before[:-1]))
        second[first] = 1
        out = [self._pieces(self.word_tree, ids, (np.zeros_like(seen), before, _scatter(before) + second), text_of, 0)]

        points = np.frombuffer("\n".join([*spelled, ""]).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        table = np.ones(max(int(points.max(initial=0)) + 1, 11), np.int64)
        for point, symbol in self.letters.items():
            if point < len(table):
                table[point] = symbol
        table[10] = 0  # the line end after each word ends it
        symbols = table[points]
        symbols[2:][(points[2:] == points[1:-1]) & (points[2:] == points[:-2])] = 2
        ends = np.flatnonzero(points == 10)
        begins = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        owner = np.repeat(text_of[new], ends - begins + 1)
        contexts = self._letters_before(symbols, begins)
        out.append(self._pieces(self.letter_tree, symbols, [contexts[n].astype(np.uint64) for n in LETTERS_BEFORE], owner, 1))
        unknown = np.bincount(owner[symbols == 1], minlength=len(texts)) * -21 * np.log(2)  # any code point
        return out, unknown

    @staticmethod
    def _letters_before(symbols: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
        """Contexts of none, one, two ... letters of the same word."""
        out, last = [np.zeros_like(symbols)], symbols
        for _ in range(max(LETTERS_BEFORE)):
            last = np.concatenate(([0], last[:-1])) if len(last) else last
            last[begins] = 0
            out.append(out[-1] * 4099 + last)
        return out

    @staticmethod
    def _pieces(tree: Tree, symbols, contexts, text_of, kind: int) -> Pieces:
        size = tree.size[symbols]
        at = _ranges(tree.start[symbols], size)
        node, bits = _scatter(tree.node[at] * np.uint64(2) + np.uint64(kind)), tree.bits[at]
        codes = np.empty((ORDERS, len(at)), np.uint64)
        for k, context in enumerate(contexts):
            place = _scatter(np.repeat(_scatter(context + np.uint64(k << 60)), size) + node)
            codes[k] = place >> np.uint64(PIECE) << np.uint64(PIECE) | bits
        return Pieces(codes, tree.length[at], np.repeat(text_of, size))


def distinct(codes: np.ndarray, kind: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in rising order, and each code's place among them. ``kind`` "stable" is faster
    for codes that are made of sorted parts."""
    order = np.argsort(codes, kind=kind)
    ordered = codes[order]
    new = _firsts(ordered)
    place = np.empty(len(codes), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], place


def _firsts(ordered: np.ndarray) -> np.ndarray:
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return new


def code_counts(codes: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in rising order, and how many of each are ``training`` ones."""
    learned, codes = np.sort(codes[training]), np.sort(codes)
    codes = codes[_firsts(codes)]
    first = np.flatnonzero(_firsts(learned))
    counts = np.zeros(len(codes), "<u4")
    counts[np.searchsorted(codes, learned[first])] = np.diff(first, append=len(learned))
    return codes, counts


def word_numbers(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words and end marks of some texts: hashes of the distinct ones in rising order, each token's
    place among them and its text, and the number of tokens of each text."""
    numbers: dict[str, int] = {}
    number = numbers.setdefault
    flat = np.array([number(w, len(numbers)) for text in texts for w in (*text, END)], np.int64)
    keys, place = distinct(np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in numbers], np.uint64))
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    return keys, place[flat], np.repeat(np.arange(len(texts)), sizes), sizes


def path_logits(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For distinct codes in rising order and how often each occurs in training texts: the logits of
    each code's decisions, one column per decision. Codes that share a context and their first
    decisions lie side by side, so a decision's counts are sums of neighbours."""
    out = np.empty((len(codes), PIECE), np.float32)
    taken = counts.astype(np.float32)
    for depth in range(PIECE - 1, -1, -1):
        shared = codes >> np.uint64(PIECE - depth)
        first = np.flatnonzero(np.concatenate(([True], shared[1:] != shared[:-1])))
        here = np.repeat(np.add.reduceat(counts, first), np.diff(first, append=len(codes))).astype(np.float32)
        out[:, depth] = np.log((taken + 0.3) / (here - taken + 0.3))
        taken = here
    return out


def mixed_log_probability(logits: np.ndarray, places: np.ndarray, pieces: Pieces, texts: int, kind: int) -> np.ndarray:
    """The natural log probability of each text's decisions of one kind (0 words, 1 letters).
    ``places`` (order x piece) are rows of ``logits``, which count in ``LOGIT_UNIT``. Every text starts with the kind's weights, which
    are refined after every ``STEP`` decisions; all texts take each step together."""
    sizes = np.bincount(pieces.text, pieces.length, texts).astype(np.int64)
    steps = -(-sizes // STEP)
    longest = np.argsort(-steps, kind="stable")
    rank = np.empty(texts, np.int64)
    rank[longest] = np.arange(texts)
    going = np.cumsum(np.bincount(steps, minlength=1)[::-1])[::-1][1:]  # texts that take step 0, 1, ...
    begin = np.concatenate(([0], np.cumsum(going)))
    # Decisions lie in rows of STEP, by step and then by rank; what is left of a last row stays 0.
    inside = _ranges(np.zeros(texts, np.int64), sizes)
    row = begin[inside // STEP] + np.repeat(rank, sizes)
    target = row * STEP + inside % STEP
    column = _ranges(np.zeros(len(pieces.length), np.int64), pieces.length)
    seen = np.zeros((ORDERS, int(begin[-1]) * STEP), np.int8)
    for k in range(ORDERS):
        seen[k, target] = logits.reshape(-1)[np.repeat(places[k].astype(np.int64) * PIECE, pieces.length) + column]
    seen = seen.reshape(ORDERS, -1, STEP)
    weights = np.repeat(np.array(START[kind], np.float32)[:, None], texts, axis=1)
    total = np.zeros(texts)
    for a, n in zip(begin.tolist(), going.tolist(), strict=False):
        x = seen[:, a:a + n] * np.float32(LOGIT_UNIT)
        mixed = np.einsum("kn,kns->ns", weights[:, :n], x)
        chance = 1 / (1 + np.exp(-np.minimum(np.maximum(mixed, -12), 12)))
        four = chance[:, :STEP // 2] * chance[:, STEP // 2:]
        four = four[:, :STEP // 4] * four[:, STEP // 4:]  # products of four: still far from the smallest number
        total[:n] += np.log(four).sum(axis=1)
        weights[:, :n] += RATES[kind] * np.einsum("ns,kns->kn", 1 - chance, x)
    return total[rank] + (steps * STEP - sizes) * np.log(2)


def learn_codebook(train: DataFrame) -> Codebook:
    """The two trees, from the words of all training texts: the ``CODEBOOK_WORDS`` most frequent ones
    that occur twice have paths of their own. The trees only fix how words are written as decisions."""
    def count(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in in_chunks(texts, BLOCK_CHARS):
                seen: Counter = Counter()
                for text in texts[a:b]:
                    seen.update((*text_words(text), END))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    words = stage(train.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                  "training_words")
    top = words.where((F.col("n") > 1) & (F.col("word") != END)).orderBy(F.desc("n"), "word").limit(CODEBOOK_WORDS).toArrow()
    common = dict(zip(top["word"].to_pylist(), top["n"].to_pylist(), strict=True))
    ends, tokens, vocabulary = words.agg(F.sum(F.when(F.col("word") == END, F.col("n"))), F.sum("n"), F.count("*")).first()
    known = train.sparkSession.sparkContext.broadcast(frozenset(common))

    def spell(batches):
        for batch in batches:
            sums = spelling_counts(zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True), known.value)
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.int64())],
                                             ["letter", "n"])

    sums = words.where(F.col("word") != END).mapInArrow(spell, "letter long, n long").groupBy("letter").agg(F.sum("n")).collect()
    letters = dict(map(tuple, sums))
    spelled, runs = letters.pop(SPELLED, 0), letters.pop(RUNS, 0)
    book = Codebook.of(common, ends or 0, letters, spelled, runs)
    book.tokens, book.vocabulary = tokens or 0, vocabulary
    return book


def spelling_counts(words, common) -> Counter:
    """Letters (code points) in words with their counts; only words that aren't common add to them.
    ``SPELLED`` counts these words and ``RUNS`` their letters that go on with a run."""
    sums: Counter = Counter()
    for w, n in words:
        n = 0 if w in common else n
        for c in w:
            sums[ord(c)] += n
        if n:
            sums[SPELLED] += n
            sums[RUNS] += n * sum(len(m[0]) - 2 for m in RUN.finditer(w))
    return sums


def _groups(batches, key: str):
    """The rows of each key as one table; rows come sorted by key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _pack(values: np.ndarray) -> bytes:
    """Compressed byte by byte: all first bytes, all second bytes ..."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, width: int, kind: str) -> np.ndarray:
    """``size`` rows of ``width`` bytes."""
    planes = np.frombuffer(pa.decompress(packed, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind)


def block_scores(docs: DataFrame, codebook: Codebook) -> DataFrame:
    """For every text: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens found in training texts),
    ``log_counts`` (sum of log10 of a token's count + ``ALPHA``), ``score`` (log10 probability by the mixing
    model) and ``bytes``.

    Texts are dealt into blocks. A block asks once for each of its codes and words and says how often its
    training texts hold it; the codes and words of all blocks meet by slices of the hash range, where they are
    added up, and logits and counts go back to the blocks. Blocks and slices both become more as the corpus
    grows; what is exchanged is at most an entry for each distinct code of a block."""
    book = docs.sparkSession.sparkContext.broadcast(codebook)
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    slice_bits = max(8, (chars // SLICE_CHARS).bit_length())
    shift, word_slices = np.uint64(64 - slice_bits), 1 << slice_bits  # slices of words lie behind those of codes
    texts = docs.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chars // MODEL_CHARS + 1)).alias("block"),
                        "doc_id", "held_out", "text")

    def asked(block: int, first: int, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        slices = (codes >> shift).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(codes)]
        rows = [(first + int(slices[a]), block, b - a, _pack(np.diff(codes[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["slice", "block", "size", "codes", "counts"])

    def ask(batches):
        for table in _groups(batches, "block"):
            block, learns = table["block"][0].as_py(), ~np.array(table["held_out"].to_pylist(), bool)
            words = [text_words(t) for t in table["text"].to_pylist()]
            keys, place, owner, _ = word_numbers(words)
            yield asked(block, word_slices, keys, np.bincount(place, learns[owner], len(keys)).astype("<u4"))
            streams, _ = book.value.pieces(words)
            yield asked(block, 0, *code_counts(np.concatenate([s.codes.reshape(-1) for s in streams]),
                                               np.concatenate([np.tile(learns[s.text], ORDERS) for s in streams])))

    def answer(batches):
        for table in _groups(batches, "slice"):
            sizes = table["size"].to_pylist()
            codes, places = distinct(np.concatenate(
                [np.cumsum(_unpack(c.as_py(), n, 8, "<u8"), dtype=np.uint64) for c, n in zip(table["codes"], sizes, strict=True)]), "stable")
            counts = np.concatenate([_unpack(c.as_py(), n, 4, "<u4")[:, 0] for c, n in zip(table["counts"], sizes, strict=True)])
            counts = np.bincount(places, counts, len(codes)).astype("<i8")
            if table["slice"][0].as_py() < word_slices:
                counts = np.clip(np.rint(path_logits(codes, counts) / LOGIT_UNIT), -127, 127).astype(np.int8)
            ends = np.cumsum(sizes).tolist()
            for block, a, b in zip(table["block"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), table["slice"][:1].combine_chunks(), pa.array([b - a], pa.int64()),
                     pa.array([pa.compress(counts[places[a:b]].tobytes(), "zstd", asbytes=True)], pa.binary())], ["block", "slice", "size", "found"])

    def score(batches):
        for table in _groups(batches, "block"):
            slices = table["slice"].to_numpy()
            own = table.filter(pa.array(slices < 0))

            def found(chosen: np.ndarray, width: int, kind: str) -> np.ndarray:
                some = table.filter(pa.array(chosen))
                return np.frombuffer(b"".join([pa.decompress(p.as_py(), width * n, "zstd", asbytes=True)
                                               for p, n in zip(some["found"], some["size"].to_pylist(), strict=True)]), kind)

            texts = own["text"].to_pylist()
            words = [text_words(t) for t in texts]
            _, place, owner, sizes = word_numbers(words)
            counts = found(slices >= word_slices, 8, "<i8")[place]
            known, log_counts = (np.bincount(owner, x, len(texts)) for x in (counts > 0, np.log10(counts + ALPHA)))
            logits = found((slices >= 0) & (slices < word_slices), PIECE, np.int8).reshape(-1, PIECE)
            streams, total = book.value.pieces(words)
            _, places = distinct(np.concatenate([s.codes.reshape(-1) for s in streams]))
            at = 0
            for kind, pieces in enumerate(streams):
                size = pieces.codes.size
                total = total + mixed_log_probability(logits, places[at:at + size].reshape(ORDERS, -1), pieces, len(texts), kind)
                at += size
            size = [len((t or "").encode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [own["doc_id"].combine_chunks(), own["held_out"].combine_chunks(), pa.array(sizes), pa.array(known.astype(np.int64)),
                 pa.array(log_counts), pa.array(total / np.log(10)), pa.array(size, pa.int64())],
                ["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "score", "bytes"])

    answers = (texts.repartition("block").sortWithinPartitions("block")
               .mapInArrow(ask, "slice long, block long, size long, codes binary, counts binary")
               .repartition("slice").sortWithinPartitions("slice")
               .mapInArrow(answer, "block long, slice long, size long, found binary"))
    both = texts.withColumn("slice", F.lit(-1).cast("long")).unionByName(answers, allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "slice").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, bytes long")


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs``, learning from the rows where ``held_out`` is false.

    ``docs`` needs ``doc_id``, ``held_out`` and ``text``; other columns are ignored, a null text is empty.
    Repeated rows are scored and learned from as often as they occur, also without a ``doc_id``. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end mark), ``n_known``
    (those found in training texts), ``train_tokens``, ``base_score`` (log10 probability by word
    counts), ``score`` (log10 probability by the mixing model), ``total_bits`` and ``bits_per_byte``
    (null for an empty text).
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    book = learn_codebook(docs.where(~F.col("held_out")))
    bits = F.col("score") * F.lit(-float(np.log2(10)))
    return block_scores(docs, book).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(book.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(book.tokens + ALPHA * (book.vocabulary + 1)))).alias("base_score"),
        "score", bits.alias("total_bits"), F.when(F.col("bytes") > 0, bits / F.col("bytes")).alias("bits_per_byte"))
