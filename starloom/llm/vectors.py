"""Near-duplicate embeddings: vectors with the same label and a high cosine are linked.

Equal vectors are one class. The sides of random hyperplanes on which a class lies give it a
key in each of several tables, and classes that share a key in some table are compared by
exact cosine in double precision. They are first compared by the sides alone, a few bytes each, so that
only classes that have a likely partner in a bucket are fetched with their embeddings. The number of tables follows from the recall asked for at the
threshold. Pairs are never listed: buckets are cut into tiles of bounded size, and a task
returns each class's number of links and just enough links to keep the tile connected. A pair
counts only in the first table where its classes meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.session import ship_package
from starloom.sinks.staging import stage, stage_table

TILE = 1024  # classes of a bucket in one block; a tile compares two blocks
FOUND = "class_id long, linked long, n long"


def table_plan(classes: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table, so that an average bucket is small, and the number of tables that
    finds a pair at the threshold with probability ``recall``."""
    planes = max(8, math.ceil(math.log2(max(classes, 1) / 4 + 1)))
    same_key = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - same_key))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def tile_links(ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, units: np.ndarray, second: np.ndarray,
               across: bool, table: int, threshold: float) -> tuple[list, list, list]:
    """Compare the classes of one tile: all pairs, or only pairs of two blocks (``across``)."""
    left = np.flatnonzero(~second) if across else np.arange(len(ids))
    right = np.flatnonzero(second) if across else left
    linked = units[left] @ units[right].T >= threshold
    if not across:
        np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    if not len(a):
        return [], [], []
    a, b = left[a], right[b]
    for earlier in range(table):  # pairs that met before are counted there
        new = keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
    count = np.bincount(a, sizes[b], len(ids))
    if across:
        count += np.bincount(b, sizes[a], len(ids))
    root = np.arange(len(ids))  # smallest class reached inside the tile, by repeated minimum
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            break
    has = np.flatnonzero(count)
    return ids[has].tolist(), ids[root[has]].tolist(), count[has].astype(np.int64).tolist()


def most_differences(bits: int, threshold: float) -> float:
    """Hyperplanes that may part two vectors at the threshold: seven standard deviations above the mean, so
    that far less than one such pair in a million differs more."""
    apart = math.acos(threshold) / math.pi
    return bits * apart + 7 * math.sqrt(bits * apart * (1 - apart)) + 1


def whole_tiles(batches):
    """Rows come sorted by tile. Yields tables of whole tiles, each with the tiles' first rows and its end."""
    def cut(table: pa.Table):
        tiles = table["tile"].to_numpy()
        return table, [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if not len(tiles):
            continue
        last = int(np.searchsorted(tiles, tiles[-1]))  # the batch's last tile may go on
        if last or (held and held[0]["tile"][0].as_py() != tiles[0]):
            yield cut(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield cut(pa.Table.from_batches(held))


def near_vectors(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.999, seed: int = 0) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` and ``label``; other columns are
    ignored. ``n_links`` counts the other vectors of the label with a cosine of at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks
    one vector of each component. A vector without label, or that is null, empty, zero or holds
    null or non-finite components, has no links; neither have vectors of different length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    e = F.col("embedding")
    sound = F.col("label").isNotNull() & e.isNotNull() & F.exists(e, lambda x: x != 0) & F.forall(
        e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select("vec_id", "label", "embedding")
    comparable = rows.where(F.coalesce(sound, F.lit(False)))
    classes = stage_table(comparable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("size")), "vector_classes")
    planes, tables = table_plan(classes.rows, threshold, recall)

    def sign(batches):
        normals: dict[int, np.ndarray] = {}
        places = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            keys: list = [None] * len(batch)
            lengths = np.array([len(v) for v in batch["embedding"]])
            for width in set(lengths.tolist()):
                if width not in normals:
                    normals[width] = np.random.default_rng(seed).standard_normal((width, tables * planes))
                at = np.flatnonzero(lengths == width)
                sides = _matrix(batch["embedding"].take(pa.array(at))).astype(np.float64) @ normals[width] > 0
                for i, row in zip(at, sides.reshape(len(at), tables, planes) @ places, strict=True):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch["class_id"], batch["size"], batch["label"], batch["embedding"], pa.array(keys, pa.list_(pa.int64())),
                 pa.array([np.packbits(k[:, None] & places > 0).tobytes() for k in keys], pa.binary())],
                ["class_id", "size", "label", "embedding", "keys", "sides"])

    kind, label = classes.frame.schema["embedding"].dataType, classes.frame.schema["label"].dataType
    signed = stage(classes.frame.select("class_id", "size", "label", "embedding").mapInArrow(
        sign, f"class_id long, size long, label {label.simpleString()}, embedding {kind.simpleString()}, "
              "keys array<long>, sides binary"), "vector_keys")
    entries = signed.select("class_id", "label", F.size("embedding").alias("width"), F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "width", "table", "key"]
    shared = stage(entries.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1"), "vector_buckets")
    member = signed.select("class_id", "label", "sides", F.size("embedding").alias("width"), F.posexplode("keys").alias("table", "key"))
    blocks = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    tiled = (member.join(shared, bucket).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select(F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "table",
                     (F.col("own") > F.col("other")).alias("second"), (F.col("own") != F.col("other")).alias("across"),
                     "class_id", "sides"))
    allowed = most_differences(planes * tables, threshold)

    def screen(batches):
        """Members of a tile that differ little enough from another one they are compared with."""
        for table, cuts in whole_tiles(batches):
            sides = np.frombuffer(b"".join(table["sides"].to_pylist()), np.uint8).reshape(len(table), -1)
            second, across = (np.array(table[c].to_pylist(), bool) for c in ("second", "across"))
            likely = np.zeros(len(table), bool)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b - a > 1:
                    signs = 1 - 2 * np.unpackbits(sides[a:b], axis=1, count=planes * tables).astype(np.float32)
                    near = signs @ signs.T >= planes * tables - 2 * allowed
                    if across[a]:
                        near &= second[a:b, None] != second[a:b]
                    else:
                        np.fill_diagonal(near, False)
                    likely[a:b] = near.any(axis=1)
            yield from table.select(["tile", "table", "second", "across", "class_id"]).filter(pa.array(likely)).to_batches()

    likely = stage(tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        screen, "tile long, table int, second boolean, across boolean, class_id long"), "vector_candidates")
    fetched = likely.join(signed.select("class_id", "size", "keys", "embedding"), "class_id")

    def compare(batches):
        for table, cuts in whole_tiles(batches):
            out: tuple[list, list, list] = ([], [], [])
            ids, sizes, in_table = (table[c].to_numpy() for c in ("class_id", "size", "table"))
            second, across = (np.array(table[c].to_pylist(), bool) for c in ("second", "across"))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b - a > 1:
                    part = table.slice(a, b - a).combine_chunks()
                    some = tile_links(ids[a:b], sizes[a:b], _matrix(part["keys"].combine_chunks()),
                                      _unit(_matrix(part["embedding"].combine_chunks())), second[a:b],
                                      bool(across[a]), int(in_table[a]), threshold)
                    for column, values in zip(out, some, strict=True):
                        column += values
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["class_id", "linked", "n"])

    found = stage(fetched.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, FOUND), "vector_links")
    reached = connected_components(found, "class_id", "linked")
    counts = found.groupBy("class_id").agg(F.sum("n").alias("n"))
    result = stage(classes.frame.join(counts, "class_id", "left").join(
        reached.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("_links"),
        F.coalesce("component", "class_id").alias("_component")), "vector_components")
    in_class = comparable.join(result, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")))
    alone = rows.where(~F.coalesce(sound, F.lit(False)))
    out = in_class.select("vec_id", F.col("_links").alias("n_links"), F.col("_component").alias("component_id")).unionByName(
        alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
