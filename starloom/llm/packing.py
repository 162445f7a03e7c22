"""Packing documents into training sequences of a fixed length with little padding.

Documents are tokenized into pieces of at most ``capacity`` tokens. Only the histogram of
piece lengths, at most ``capacity`` numbers whatever the corpus holds, is planned on the
driver:

1. patterns of one to four lengths that fill a sequence exactly are enumerated, for every
   way to split a sequence in two;
2. non-negative least squares finds a few thousand of them and how often to repeat each, so
   that together they come closest to the histogram; the repeats are rounded and never use
   more pieces of a length than there are;
3. what is left over is packed by best fit, longest first, counting equal sequences once.

The plan is a table of runs: the pieces of one length with these ranks go to consecutive
sequences at this offset. Its size depends on ``capacity`` alone, so it can be broadcast;
pieces are ranked within their length by buckets, so that a length which a third of all
pieces share is never sorted in one task.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import encoder, read_tokenizer
from starloom.session import ship_package
from starloom.sinks.staging import stage_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = 4  # pieces in a pattern at most
RUNS = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    A null text is an empty one: a single piece holding the end id.
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches):
        encode = encoder(tokenizer_path, tokenizer.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end
                rows += [(doc_id, at // width, at // 4, len(ids[at:at + width]) // 4,
                          zlib.crc32(ids[at:at + width])) for at in range(0, len(ids), width)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_patterns(gain: np.ndarray) -> np.ndarray:
    """Of all patterns of one to four lengths that fill a sequence exactly, the one with the highest sum of
    ``gain`` for every way to split it into two parts; only sums above zero. ``gain[length]`` is ``-inf``
    for lengths that no piece has. One row per pattern, descending, 0 where it has fewer lengths."""
    capacity = len(gain) - 1
    gain = gain.copy()
    gain[0] = 0  # an empty place
    # Row s of the windows holds gain[s], gain[s - 1] ... gain[0], and -inf behind it.
    reversed_gain = np.concatenate((gain[::-1], np.full(capacity, -np.inf)))
    sums = np.lib.stride_tricks.sliding_window_view(reversed_gain, capacity + 1)[::-1] + gain
    first = sums.argmax(axis=1)
    part = sums[np.arange(capacity + 1), first]
    split = np.flatnonzero(part + part[::-1] > 1e-6)
    split = split[split <= capacity // 2]
    rest = capacity - split
    found = np.stack((first[split], split - first[split], first[rest], rest - first[rest]), axis=1)
    return np.unique(-np.sort(-found, axis=1), axis=0)


def fit_patterns(histogram: np.ndarray, rounds: int = 20, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative least squares by an active set: few patterns, and how often to repeat each so that
    together they come closest to ``histogram``.

    Every round adds the patterns that would lessen the error fastest, moves all repeats down the error's
    gradient without letting them fall below zero, and drops the patterns that end at zero."""
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0
    scale = max(target.max(), 1.0)
    there = target > 0
    patterns, x = np.zeros((0, PLACES), np.int64), np.zeros(0)

    def missing(patterns: np.ndarray, x: np.ndarray) -> np.ndarray:
        used = np.bincount(patterns.ravel(), np.repeat(x, PLACES), size)
        used[0] = 0
        return target - used

    for _ in range(rounds):
        new = best_patterns(np.where(there, missing(patterns, x) / scale, -np.inf))
        if not len(new):
            break
        patterns, at = np.unique(np.concatenate((patterns, new)), axis=0, return_inverse=True)
        x = np.bincount(at.ravel(), np.concatenate((x, np.zeros(len(new)))), len(patterns))
        # A pattern's step is bounded by how many patterns compete for its lengths.
        rivals = np.bincount(patterns.ravel(), minlength=size).astype(float)
        rivals[0] = 0
        pace = 1 / np.maximum(rivals[patterns].sum(axis=1), 1)
        for _ in range(steps):
            x = np.maximum(x + pace * missing(patterns, x)[patterns].sum(axis=1), 0)
        patterns, x = patterns[x > 1e-3], x[x > 1e-3]
    return patterns, x


def plan_runs(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length in sequences of
    ``len(histogram) - 1`` tokens, as (length, first rank, last rank, first sequence, offset)."""
    capacity = len(histogram) - 1
    left, placed = histogram.astype(np.int64), np.zeros(capacity + 1, np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, n: int, first_sequence: int, offset: int) -> None:
        runs.append((length, int(placed[length]), int(placed[length]) + n - 1, first_sequence, offset))
        placed[length] += n
        left[length] -= n

    patterns, repeats = fit_patterns(left)
    repeats = np.floor(repeats + 0.5).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        pattern = [int(v) for v in patterns[k] if v]
        n = int(min(repeats[k], *(left[v] // pattern.count(v) for v in pattern)))
        if n > 0:
            offset = 0
            for v in pattern:
                place(v, n, sequences, offset)
                offset += v
            sequences += n

    # Best fit, longest first. room[r]: (first sequence, how many) with r tokens free.
    room: dict[int, list[tuple[int, int]]] = {}
    free: list[int] = []

    def leave(r: int, first: int, n: int) -> None:
        if r and n:
            if not room.setdefault(r, []):
                bisect.insort(free, r)
            room[r].append((first, n))

    for length in range(capacity, 0, -1):
        while left[length]:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                each = capacity // length
                n = max(1, int(left[length]) // each)
                leave(capacity, sequences, n)
                sequences += n
                continue
            r = free[at]
            first, n = room[r].pop()
            if not room[r]:
                free.pop(at)
            taken = min(n, int(left[length]))
            place(length, taken, first, capacity - r)
            leave(r, first + taken, n - taken)
            leave(r - length, first, taken)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    staged = stage_table(pieces, "packing_pieces")
    buckets = 64 + staged.rows // 200_000
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    rows = staged.frame.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = stage_table(rows.groupBy("length", "_bucket").agg(F.count("*").alias("_n")), "packing_sizes").frame
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():  # at most ``capacity`` rows
        histogram[length] = n
    runs = spark.createDataFrame(plan_runs(histogram), RUNS)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_bucket = Window.partitionBy("length", "_bucket").orderBy(*order)
    ranked = (rows.withColumn("_rank", F.row_number().over(in_bucket) - 1).join(starts, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    run = F.broadcast(runs.withColumnRenamed("length", "_length"))
    return ranked.join(run, (F.col("length") == F.col("_length"))
                       & F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        *pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Only documents longer
    than a sequence are cut. Returns one row per piece: the columns of :func:`token_pieces`,
    ``sequence_id`` and ``offset``, the piece's place there; places have no gaps. Repeated
    documents are packed as often as they occur. An empty table gives an empty one.
    """
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
