"""Near-duplicate documents by SimHash: fingerprints at most two bits apart are linked.

A fingerprint bit is set when more than half of the document's word shingles have it set
in their 64-bit hash. Equal fingerprints are one node. To find the links among the others:

1. fingerprints are split into five blocks; two that differ in at most two bits agree in at
   least three of them, so each fingerprint is entered under its ten triples of blocks and
   only those that share a triple with another go on;
2. Hamming distance is then checked exactly without listing pairs: two fingerprints are
   within two bits if and only if flipping at most one bit in each can make them equal.
   Each candidate is entered under itself and its 64 one-bit neighbours. At most 65
   fingerprints can meet under one of these values, and they are all within two bits of
   each other, so linking each to the smallest loses no connection.

Both steps are linear in the number of distinct fingerprints, also inside a large group of
near copies.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.session import ship_package
from starloom.sinks.staging import stage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
SEED = 42
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and width
MAX_BITS = 2


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit fingerprint of a text (A-Z lower-cased), 0 if it has no words."""
    words = [w.encode("utf-8", "replace") for w in WORDS.findall((text or "").translate(UPPER_TO_LOWER))]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words_per_shingle, len(words)) - 1
    ends, starts = ends[span:], starts[:len(starts) - span]
    hash64, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 50_000):  # bounded memory for very long texts
        hashes = np.array([hash64(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + 50_000].tolist(), ends[at:at + 50_000].tolist(), strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""
    ship_package(docs.sparkSession)

    def hashed(batches):
        for batch in batches:
            found = [text_fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within two bits of each other.

    ``prints`` holds distinct fingerprints ``bits`` with a ``node`` id each."""
    masks = [sum(((1 << width) - 1) << first for first, width in kept)
             for kept in combinations(BLOCKS, len(BLOCKS) - MAX_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("bits", "node", F.posexplode(
        F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "block"))
    shared = stage(keyed.groupBy("mask", "block").agg(F.count("*").alias("n")).where("n > 1")
                   .select("mask", "block"), "simhash_blocks")
    close = keyed.join(shared, ["mask", "block"], "left_semi").select("bits", "node").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)])
    met = (close.select("node", F.explode(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f))).alias("value"))
           .groupBy("value").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1))
    return met.select(F.array_min("nodes").alias("b"), F.explode("nodes").alias("a")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits`` differing
    bits (0 or 2) reach. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Texts that are null or have no words get fingerprint 0 and are linked like any other;
    shorter texts than a shingle count as one. Rows that repeat a ``doc_id`` stay separate rows
    of the same document. An empty table gives an empty one.
    """
    if max_bits not in (0, MAX_BITS):
        raise ValueError(f"max_bits must be 0 or {MAX_BITS}")
    found = stage(fingerprints(docs, words_per_shingle), "simhash_fingerprints")
    prints = stage(found.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash_distinct")
    if max_bits == 0:
        return found.join(prints.withColumnRenamed("node", "component_id"), "bits").select(
            "doc_id", "bits", "component_id")
    reached = connected_components(near_links(prints))
    components = stage(prints.join(reached, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), "simhash_components")
    return found.join(components, "bits").select("doc_id", "bits", "component_id")


def hex_fingerprint(bits: str) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def keep_first_of_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group of near duplicates.

    All columns are kept as they are. A null ``doc_id`` can't be told from another, so such
    rows are kept."""
    groups = near_duplicates(docs, words_per_shingle, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped_id"), "left_anti")
