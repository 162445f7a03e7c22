"""Token ids on disk, compressed by an adaptive context-mixing range coder.

File format: a Parquet table with one row per segment of whole documents, in ascending
``doc_id`` order (null first). ``segment`` numbers are unique and rise in that order. A segment's ids are cut into blocks of ``BLOCK`` ids. Every block is coded by
itself, with fresh statistics and a checksum of its ids, so any segment can be read alone.
Spark writes the table, so a lost or repeated task leaves no broken files.

Within a block an id is known by the place where it first stood. Each id is coded as one of:

1. the id that last followed the same two ids (order 2). The chance comes from mixing how often
   the order-2 and order-1 predictions have been right, with weights learned on the way;
2. the id that last followed the same single id (order 1);
3. its rank among the block's ids by how often they were coded this way (order 0);
4. for an id that is new in the block, the id itself.

Ranks and new ids are sent as a kind, the number's size, whose chances adapt too, and the
place within that size. All blocks of a segment take each step together, as rows of arrays.
Encoding and decoding run the same model; it uses integers only, so that every machine
computes the same chances.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import encoder, read_tokenizer
from starloom.session import ship_package

BLOCK = 2048
SEGMENT_IDS = 4_000_000  # a segment ends with the document that reaches it
PAIRS = 2048  # contexts of two ids remembered per block
SEGMENT = "segment long, docs array<long>, lengths array<long>, checksums array<long>, blocks array<binary>"

RANK_KINDS, ID_KINDS = 12, 32  # sizes in bits of a rank and of an id, each plus one
KINDS = RANK_KINDS + ID_KINDS
LENGTH = np.array([*range(RANK_KINDS), *range(ID_KINDS)])  # bits that tell numbers of a kind apart
BITS = np.minimum(LENGTH, 16)  # those sent with the kind; the rest of a long id follows
REFRESH = 16  # the chances of kinds are brought up to date after so many ids
FULL, TOP = 1 << 48, 32  # a range shorter than 2**TOP is widened by 16 bits

_LOGIT = np.round(256 * np.log((np.arange(4096) + 0.5) / (4095.5 - np.arange(4096)))).astype(np.int64)
_CHANCE = np.clip(np.round(65536 / (1 + np.exp(-np.arange(-2048, 2048) / 256))), 32, 65504).astype(np.int64)


class RangeWriter:
    """Codes a symbol for some or all blocks at a time; ``streams`` ends and returns their bytes."""

    def __init__(self, blocks: int, steps: int) -> None:
        self.low, self.span = np.zeros(blocks, np.int64), np.full(blocks, FULL - 1)
        room = 4 * steps + 4  # an id takes at most four 16-bit words
        self.words = np.zeros(blocks * room, np.int32)
        self.first = np.arange(blocks) * room
        self.place = self.first.copy()

    def _shift(self, at: np.ndarray) -> None:
        """Write these blocks' upper words; one may hold a carry into the word before."""
        low, place = self.low[at], self.place[at]
        self.words[place] = low >> TOP
        self.low[at], self.place[at] = (low & ((1 << TOP) - 1)) << 16, place + 1

    def _move(self, at: np.ndarray | slice, start: np.ndarray) -> None:
        self.low[at] += start

    def _choice(self, one: np.ndarray, both: np.ndarray, choice: np.ndarray) -> np.ndarray:
        return choice

    def _kind(self, at: np.ndarray, unit: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> np.ndarray:
        return kind

    def _number(self, at: np.ndarray, start: np.ndarray | int, size: np.ndarray, most: np.ndarray, number: np.ndarray) -> np.ndarray:
        return number

    def _widen(self) -> None:
        short = np.flatnonzero(self.span < 1 << TOP)
        while len(short):
            self._shift(short)
            self.span[short] <<= 16
            short = short[self.span[short] < 1 << TOP]

    def pick(self, one: np.ndarray, two: np.ndarray, choice: np.ndarray) -> np.ndarray:
        """Choice 0, 1 or 2 for every block; ``one`` and ``two``: chances of 0 and 1, in 65536ths."""
        unit = self.span >> 16
        one, both = unit * one, unit * (one + two)
        choice = self._choice(one, both, choice)
        start = np.where(choice == 0, 0, np.where(choice == 1, one, both))
        self.span = np.where(choice == 0, one, np.where(choice == 1, both, self.span)) - start
        self._move(slice(None), start)
        self._widen()
        return choice

    def spell(self, at: np.ndarray, ends: np.ndarray, kind: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A kind and a number of that kind for the blocks ``at``; ``ends``: running sums of the
        kinds' chances by block, in 4096ths."""
        unit = self.span[at] >> 12
        kind = self._kind(at, unit, ends, kind)
        below = ends[at, kind]
        size = (unit * (ends[at, kind + 1] - below)) >> BITS[kind]
        number = self._number(at, unit * below, size, (1 << BITS[kind]) - 1, number)
        self._move(at, unit * below + number * size)
        self.span[at] = size
        self._widen()
        return kind, number

    def rest(self, at: np.ndarray, bits: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Numbers of that many bits for the blocks ``at``, all equally likely."""
        size = self.span[at] >> bits
        number = self._number(at, 0, size, (1 << bits) - 1, number)
        self._move(at, number * size)
        self.span[at] = size
        self._widen()
        return number

    def streams(self) -> list[bytes]:
        for _ in range(3):
            self._shift(np.arange(len(self.span)))
        while (carry := self.words >> 16).any():
            self.words &= 65535
            self.words[:-1] += carry[1:]
        words = self.words.astype("<u2")
        return [words[a:b].tobytes() for a, b in zip(self.first.tolist(), self.place.tolist(), strict=True)]


class RangeReader(RangeWriter):
    """Reads back what ``RangeWriter`` wrote; the symbols passed in are ignored. ``low`` is how far
    the code lies above the low end of its range."""

    def __init__(self, streams: list[bytes]) -> None:
        self.low, self.span = np.zeros(len(streams), np.int64), np.full(len(streams), FULL - 1)
        self.words = np.frombuffer(b"".join(streams) + b"\0\0", "<u2")
        sizes = np.array([len(s) // 2 for s in streams])
        self.place = np.cumsum(sizes) - sizes
        for _ in range(3):
            self._shift(np.arange(len(streams)))

    def _shift(self, at: np.ndarray) -> None:
        place = self.place[at]
        self.low[at] = (self.low[at] << 16) | self.words[np.minimum(place, len(self.words) - 1)]
        self.place[at] = place + 1

    def _move(self, at: np.ndarray | slice, start: np.ndarray) -> None:
        self.low[at] -= start

    def _choice(self, one: np.ndarray, both: np.ndarray, choice: np.ndarray) -> np.ndarray:
        return (self.low >= one).astype(np.int64) + (self.low >= both)

    def _kind(self, at: np.ndarray, unit: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> np.ndarray:
        share = np.minimum(self.low[at] // unit, 4095)
        kind = np.zeros(len(at), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            kind += step * (ends[at, kind + step] <= share)
        return kind

    def _number(self, at: np.ndarray, start: np.ndarray | int, size: np.ndarray, most: np.ndarray, number: np.ndarray) -> np.ndarray:
        return np.minimum((self.low[at] - start) // size, most)


class Follower:
    """For each block, the id that last followed a context and how often it was right in a row."""

    def __init__(self, blocks: int, contexts: int) -> None:
        self.first = np.arange(blocks) * contexts
        self.found = np.zeros(blocks * contexts, np.int16)  # the id's place and, in three bits, its run
        self.right = np.full(blocks * 8, 8192, np.int64)  # chance by run length, in 65536ths
        self.rows = np.arange(blocks) * 8

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.at = self.first + context
        found = self.found[self.at].astype(np.int64)
        self.run, self.guess = found & 7, found >> 3
        self.state = self.rows + self.run
        self.chance = self.right[self.state]
        return self.guess, self.chance

    def learn(self, now: np.ndarray) -> None:
        hit = self.guess == now
        self.right[self.state] = self.chance + ((hit * 65535 - self.chance) >> 4)
        self.found[self.at] = (now << 3) + np.minimum(self.run + 1, 7) * hit


class Ranking:
    """Each block's places, ranked by how often their ids were counted; unused places come last."""

    def __init__(self, blocks: int, steps: int) -> None:
        self.first = np.arange(blocks) * steps
        self.ranked = np.tile(np.arange(steps, dtype=np.int16), blocks)
        self.rank = self.ranked.copy()
        self.count = np.zeros(blocks * steps, np.int16)
        self.above = np.zeros(blocks * steps, np.int16)  # by count: how many places have more

    def add(self, blocks: np.ndarray, places: np.ndarray) -> None:
        """Count these places once more: each changes ranks with the first of its old count."""
        first = self.first[blocks]
        own = first + places
        count, rank = self.count[own], self.rank[own]
        top = self.above[first + count]
        other = self.ranked[first + top]
        self.ranked[first + top], self.ranked[first + rank] = places, other
        self.rank[first + other] = rank
        self.rank[own] = top
        self.count[own], self.above[first + count] = count + 1, top + 1


def _run_blocks(coder: RangeWriter, places: np.ndarray, ids: np.ndarray) -> None:
    """Code or decode blocks, one per column. ``places``: where each id first stood in its block;
    ``ids`` counts only there. A reader fills both in."""
    steps, blocks = places.shape
    every = missed = np.arange(blocks)
    order2, order1, order0 = Follower(blocks, PAIRS), Follower(blocks, steps), Ranking(blocks, steps)
    counts = np.ones((blocks, KINDS), np.int64)
    ends = np.full((blocks, 64), 4096)
    ends[:, 0] = 0
    weights = np.full((2, 2 * blocks), 1 << 15, np.int64)  # by whether the predictions agree
    before = last = np.zeros(blocks, np.int64)
    for t in range(steps):
        now = places[t].astype(np.int64)
        if t:
            guess2, chance2 = order2.look((before * 1237 + last * 5) % PAIRS)
            guess1, chance1 = order1.look(last)
            agree = guess1 == guess2
            gate = every + agree * blocks
            x2, x1 = _LOGIT[chance2 >> 4], _LOGIT[chance1 >> 4] * (2 * agree - 1)
            weight2, weight1 = weights[0, gate], weights[1, gate]
            one = _CHANCE[np.clip(((weight2 * x2 + weight1 * x1) >> 16) + 2048, 0, 4095)]
            two = np.where(agree, 0, np.maximum(((65536 - one) * chance1) >> 16, 1))
            choice = coder.pick(one, two, np.where(now == guess2, 0, np.where(now == guess1, 1, 2)))
            error = (choice == 0) * 65536 - one
            weights[0, gate] = np.clip(weight2 + ((error * x2) >> 14), -(1 << 18), 1 << 18)
            weights[1, gate] = np.clip(weight1 + ((error * x1) >> 14), -(1 << 18), 1 << 18)
            now = np.where(choice == 0, guess2, guess1)
            missed = np.flatnonzero(choice == 2)
        if t % REFRESH == 0 or t & (t - 1) == 0:
            sums = np.cumsum(counts, axis=1)
            ends[:, 1:KINDS + 1] = sums * (4096 - KINDS) // sums[:, -1:] + np.arange(1, KINDS + 1)
        if len(missed):
            place, first = places[t, missed], order0.first[missed]
            new = place == t
            number = np.where(new, ids[t, missed], order0.rank[first + place]).astype(np.int64) + 1
            size = np.frexp(number.astype(np.float64))[1].astype(np.int64) - 1
            own = number - (1 << size)
            kind, number = coder.spell(missed, ends, size + RANK_KINDS * new, own >> np.maximum(size - 16, 0))
            counts[missed, kind] += 1
            more = LENGTH[kind] - BITS[kind]
            if len(long := np.flatnonzero(more)):
                bits = more[long]
                number[long] = (number[long] << bits) + coder.rest(missed[long], bits, own[long] & ((1 << bits) - 1))
            number += (1 << LENGTH[kind]) - 1
            new = kind >= RANK_KINDS
            ids[t, missed[new]] = number[new]
            now[missed] = place = np.where(new, t, order0.ranked[first + np.where(new, 0, np.minimum(number, steps - 1))])
            order0.add(missed, place)
        places[t] = now
        if t:
            order2.learn(now)
            order1.learn(now)
        before, last = last, now


def _first_places(blocks: np.ndarray) -> np.ndarray:
    """For every id of every row, the column where the id first stands in that row."""
    width = blocks.shape[1]
    columns = np.arange(width)
    ids, at = np.divmod(np.sort(blocks.astype(np.int64) * width + columns, axis=1), width)
    starts = np.ones(ids.shape, bool)
    starts[:, 1:] = ids[:, 1:] != ids[:, :-1]
    found = np.empty(ids.shape, np.int16)
    heads = np.maximum.accumulate(np.where(starts, columns, 0), axis=1)
    np.put_along_axis(found, at, np.take_along_axis(at, heads, 1).astype(np.int16), 1)
    return found


def encode_ids(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The coded blocks of a sequence of ids, and the CRC-32 of each block's ids."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return [], []
    steps = min(BLOCK, len(ids))
    padded = np.zeros(blocks * steps, np.uint32)
    padded[:len(ids)] = ids
    rows = padded.reshape(blocks, steps)
    places = np.concatenate([_first_places(rows[i:i + 256]) for i in range(0, blocks, 256)])  # a part at a time, for memory
    writer = RangeWriter(blocks, steps)
    _run_blocks(writer, places.T.copy(), rows.T.copy())
    packed = np.asarray(ids, "<u4")
    return writer.streams(), [zlib.crc32(packed[i:i + BLOCK].tobytes()) for i in range(0, len(ids), BLOCK)]


def decode_ids(blocks: list[bytes], checksums: list[int], length: int) -> np.ndarray:
    """The ids of coded blocks; raises ``ValueError`` if a block's checksum doesn't fit."""
    if not blocks:
        return np.zeros(0, "<u4")
    shape = min(BLOCK, length), len(blocks)
    places, ids = np.zeros(shape, np.int16), np.zeros(shape, np.uint32)
    _run_blocks(RangeReader(blocks), places, ids)
    ids = np.take_along_axis(ids, places.astype(np.int64), 0).T.reshape(-1)[:length].astype("<u4")
    for k, checksum in enumerate(checksums):
        if zlib.crc32(ids[k * BLOCK:(k + 1) * BLOCK].tobytes()) != checksum:
            raise ValueError(f"block {k} is damaged: its checksum doesn't fit")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to a new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null text is empty, and
    rows that repeat a ``doc_id`` are written one after the other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encode = encoder(tokenizer_path, tokenizer.value).encode
        held: list[tuple[int | None, bytes]] = []
        size = 0
        number = TaskContext.get().partitionId() << 32  # partitions follow the order of doc_id

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(p for _, p in held), "<u4")
            blocks, checksums = encode_ids(ids)
            row = {"segment": number, "docs": [d for d, _ in held], "lengths": [len(p) // 4 for _, p in held],
                   "checksums": checksums, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("segment", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("checksums", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))]))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                held.append((doc_id, encode(text.as_py()) + end))
                size += len(held[-1][1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    held, size, number = [], 0, number + 1
        if held:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, SEGMENT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``segment``, ``place``, ``doc_id`` and ``ids`` (packed as little-endian unsigned 32-bit
    integers) of every document in the folder; ``place`` counts a segment's documents."""
    ship_package(spark)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                packed = decode_ids(row["blocks"], row["checksums"], sum(row["lengths"])).tobytes()
                ends = (4 * np.cumsum(row["lengths"])).tolist()
                ids = [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                for at in range(0, len(ids), 1000):
                    some = ids[at:at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"]] * len(some)), pa.array(range(at, at + len(some)), pa.int64()),
                         pa.array(row["docs"][at:at + 1000], pa.int64()), pa.array(some, pa.binary())],
                        ["segment", "place", "doc_id", "ids"])

    return spark.read.schema(SEGMENT).parquet(path).mapInArrow(
        read, "segment long, place long, doc_id long, ids binary")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from
    the files: every block is decoded and checked.

    Only segments, a few million ids each, are put in one order to number the ids."""
    segments = spark.read.schema(SEGMENT).parquet(path).select(
        "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    order = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("segment", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("_before"))
    in_segment = Window.partitionBy("segment").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    docs = read_token_files(spark, path).select(
        "segment", "place", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return docs.withColumn("_in", F.coalesce(F.sum("n_tokens").over(in_segment), F.lit(0))).join(
        starts, "segment").select(
        "doc_id", (F.col("_before") + F.col("_in")).alias("start"), "n_tokens", "ids_crc32")
