"""The prefix trie of a table of conversations: which openings they share, and what sharing saves.

A node stands for each distinct sequence of first turns. No node needs its texts: a turn is digested to
128 bits that depend on its place, and the turns of a prefix are combined by exclusive or.

1. Identical conversations collapse into one weighted sequence with the list of those that end in it.
   From here on, work depends on the number of different conversations.
2. Sequences that are a proper prefix of another one are dropped by an anti-join; the rest are the leaves.
3. The prefixes of all sequences are aggregated with their weights into nodes.

Sums over a node's subtree follow from sums over the sequences that run through it, so a conversation
of any length costs as many rows as it has turns. Turns are numbered and summed up in ranges, so that
a conversation holding a large share of all turns is spread over many tasks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks.staging import stage

RANGE_BITS = 12  # turns 0 to 4,095 of a conversation form its first range, and so on
LIST_BITS = 10  # ids of an end list are joined in ranges of 1,024 before they meet
SEQUENCE = ["depth", "a", "b"]


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``place``: 1 for a conversation's first turn, in order of ``turn``, null first, then of ``ties``."""
    ranged = turns.withColumn("_range", F.coalesce(F.shiftright("turn", RANGE_BITS), F.lit(-1 << 62)))
    here = Window.partitionBy("conv_id", "_range").orderBy(F.asc_nulls_first("turn"), *ties)
    before = Window.partitionBy("_conv").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranged.groupBy(F.col("conv_id").alias("_conv"), F.col("_range").alias("_in")).agg(F.count("*").alias("_n")).select(
        "_conv", "_in", F.sum("_n").over(before).alias("_before")).where("_before > 0")
    return (ranged.withColumn("_place", F.row_number().over(here))
            .join(earlier, (F.col("conv_id") == F.col("_conv")) & (F.col("_range") == F.col("_in")), "left")
            .withColumn("place", F.col("_place") + F.coalesce("_before", F.lit(0)))
            .drop("_place", "_before", "_conv", "_in", "_range"))


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, two 64-bit digests of role and text, and the text's length in code points."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("_digest"),
        F.length(text).cast("long").alias("chars")).select(
        "conv_id", "turn", F.xxhash64(F.substring("_digest", 1, 32)).alias("a"),
        F.xxhash64(F.substring("_digest", 33, 32)).alias("b"), "chars")


def end_lists(whole: DataFrame) -> DataFrame:
    """One row per distinct sequence: ``conv_id`` (the smallest of its conversations), ``weight`` (their
    number), ``ends_sha256`` of their ids in ascending order, and ``total``, its characters.

    Ids are joined in ranges first; a list of any length then streams through its digest."""
    lists = whole.groupBy(*SEQUENCE, "total", F.shiftright("conv_id", LIST_BITS).alias("range")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("ids")).select(
        *SEQUENCE, "total", "range", F.col("ids")[0].alias("conv_id"), F.size("ids").cast("long").alias("weight"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        key = first = weight = total = running = None
        for batch in batches:
            done = []
            for *here, chars, _, conv_id, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if here == key:
                    running.update(b",")
                    weight += n
                else:
                    if key is not None:
                        done.append((*key, total, first, weight, running.hexdigest()))
                    key, total, first, weight, running = here, chars, conv_id, n, hashlib.sha256()
                running.update(ids.encode())
            yield rows(done)
        if key is not None:
            yield rows([(*key, total, first, weight, running.hexdigest())])

    names = [*SEQUENCE, "total", "conv_id", "weight", "ends_sha256"]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "ends_sha256" else pa.int64())
                                           for n, c in zip(names, columns, strict=True)], names)

    return lists.repartition(*SEQUENCE).sortWithinPartitions(*SEQUENCE, "range").mapInArrow(
        digest, ", ".join(f"{n} {'string' if n == 'ends_sha256' else 'long'}" for n in names))


def running_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the state of the prefix it ends: digests ``a`` and ``b`` combined, ``chars`` summed up
    in ``upto``; ``own_a``, ``own_b`` and ``chars`` are the turn's own."""
    ranged = stage(turns.withColumn("_range", F.shiftright("place", RANGE_BITS)), "trie_turns")
    folds = {"a": F.bit_xor, "b": F.bit_xor, "chars": F.sum}
    here = Window.partitionBy("conv_id", "_range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_conv").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranged.groupBy(F.col("conv_id").alias("_conv"), F.col("_range").alias("_in")).agg(
        *[fold(c).alias(c) for c, fold in folds.items()]).select(
        "_conv", "_in", *[fold(c).over(before).alias(f"_{c}") for c, fold in folds.items()]).where("_a is not null")
    local = ranged.select("conv_id", "_range", F.col("place").alias("depth"), F.col("a").alias("own_a"), F.col("b").alias("own_b"),
                          "chars", *[fold(c).over(here).alias(f"upto_{c}") for c, fold in folds.items()])
    joined = local.join(earlier, (F.col("conv_id") == F.col("_conv")) & (F.col("_range") == F.col("_in")), "left")
    start = {c: F.coalesce(f"_{c}", F.lit(0)) for c in folds}
    return joined.select("conv_id", "depth", F.col("upto_a").bitwiseXOR(start["a"]).alias("a"),
                         F.col("upto_b").bitwiseXOR(start["b"]).alias("b"), "own_a", "own_b", "chars",
                         (F.col("upto_chars") + start["chars"]).alias("upto"))


def _same(left: str, right: str, columns: list[str]) -> Column:
    return F.expr(" and ".join(f"{left}.{c} = {right}.{c}" for c in columns))


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations, the root without turns included.

    ``conversations`` has a row per turn: ``conv_id``, ``turn`` (their order, null first), ``role`` and
    ``text``, null counting as empty. ``conv_ids`` may name further conversations that have no turns; they
    end at the root. A node's members are the conversations that begin with its turns:

    - ``conv_id``, its smallest member, and ``depth`` identify it; ``parent_conv_id`` is null for the root;
    - ``n_convs`` members, ``n_children`` nodes right below, ``n_leaves`` nodes without children at or below it;
    - ``saved_tokens``: characters that needn't be stored or read again at or below it, because all members
      of a node share its last text;
    - ``ends_sha256``: SHA-256 of the ids of members that end here, ascending and joined by commas.

    Rows without ``conv_id`` are left out, other columns ignored. Repeated rows are turns of their own;
    turns of equal number are put in an order that depends on their role and text alone. Without any
    conversation there are no nodes.
    """
    placed = number_turns(turn_digests(conversations), "a", "b")
    turns = stage(placed.select("conv_id", "place", F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"),
                                "chars"), "trie_turns")
    whole = turns.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                                         F.sum("chars").alias("total"))
    if conv_ids is not None:
        no_turns = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(
            whole, "conv_id", "left_anti")
        whole = whole.unionByName(no_turns.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*SEQUENCE, "total")]))
    sequences = stage(end_lists(whole), "trie_sequences")

    first = turns.join(sequences.select("conv_id"), "conv_id", "left_semi")
    nothing = [F.lit(0).cast("long").alias(c) for c in (*SEQUENCE, "own_a", "own_b", "chars", "upto")]
    prefixes = stage(running_prefixes(first).unionByName(sequences.select("conv_id", *nothing)).join(
        sequences.select("conv_id", "weight", "total", F.col("depth").alias("length")), "conv_id"), "trie_prefixes")
    leaves = sequences.join(prefixes.where("depth < length").select(*SEQUENCE).distinct(), SEQUENCE, "left_anti").select(
        "conv_id", F.lit(1).cast("long").alias("leaf"))

    rest = F.col("total") - F.col("upto") + F.col("chars")  # characters from this turn to the sequence's end
    nodes = stage(prefixes.join(leaves, "conv_id", "left").groupBy(*SEQUENCE).agg(
        F.min(F.struct("conv_id", "own_a", "own_b", "chars", rest.alias("rest"))).alias("top"), F.sum("weight").alias("n_convs"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(F.col("weight") * rest).alias("all_chars")).select(
        *SEQUENCE, "top.*", "n_convs", "n_leaves", "all_chars"), "trie_nodes")

    # Characters of the different nodes below: each node belongs to its smallest sequence, whose
    # nodes form the end of it. So all nodes of the other sequences through a node lie below it.
    owned = stage(nodes.groupBy("conv_id").agg(F.sum("chars").alias("owned")), "trie_owned")
    below = prefixes.join(owned, "conv_id").groupBy(*SEQUENCE).agg(F.sum("owned").alias("owned_below"))
    up = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("a").bitwiseXOR(F.col("own_a")).alias("a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("b"), F.col("conv_id").alias("child"), F.col("depth").alias("child_depth"))
    children = up.groupBy(*SEQUENCE).agg(F.count("*").alias("n_children"))
    parents = up.join(nodes.select(*SEQUENCE, F.col("conv_id").alias("parent_conv_id")), SEQUENCE).select(
        F.col("child").alias("conv_id"), F.col("child_depth").alias("depth"), "parent_conv_id")
    full = (nodes.join(below, SEQUENCE).join(children, SEQUENCE, "left")
            .join(sequences.select(*SEQUENCE, "ends_sha256"), SEQUENCE, "left")
            .join(owned, "conv_id").join(parents, ["conv_id", "depth"], "left"))
    different = F.col("owned_below") - F.col("owned") + F.col("rest")
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                       "n_leaves", (F.col("all_chars") - different).alias("saved_tokens"),
                       F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
