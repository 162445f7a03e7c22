"""Connected components of a graph held as a table of links.

``connected_components`` turns a table of links into a forest of stars, each node
pointing at the smallest node it can reach. Every round rewires all links twice:

* around each node, its larger neighbours are linked to its smallest one;
* then each node's smaller neighbours, and the node itself, are linked to the
  smallest of them.

Both steps keep the graph's components and shorten its paths, so a chain of n links
settles in about log(n) rounds, whatever its length; the loop has no cap. The
links are written to the shared checkpoint folder after each step, which cuts the
lineage: a lost executor never replays earlier rounds. A node's smallest neighbour
is a grouped ``min`` (combined before the shuffle) that is written as a table of its
own, so the join that uses it reads two plain tables and Spark can split the rows
of a node with very many neighbours over several tasks.

``attribute_components`` links entities that share an attribute value (a normalised
tax id, a chassis number...). Entities are not paired: each is linked to the
smallest entity with the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sinks.staging import StagedTable, stage, stage_table


def _staged_links(links: DataFrame) -> StagedTable:
    return stage_table(links.distinct(), "component_links",
                       metrics={"digest": F.bit_xor(F.xxhash64("a", "b"))})


def _rewire(links: DataFrame, around: DataFrame) -> DataFrame:
    """``around`` holds (node, other); every ``other`` is linked to the node's smallest
    neighbour or the node itself, whichever is smaller."""
    smallest = stage(around.groupBy("node").agg(F.min(F.least("node", "other")).alias("root")),
                     "component_roots")
    return links.join(smallest, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link: the smallest node it can reach.

    ``links`` holds pairs of long ids in columns ``a`` and ``b``, in any direction and
    possibly repeated. Links with a null end are ignored; a link of a node to itself
    makes the node its own component unless others reach it.
    """
    pairs = links.select(F.col(a).cast("long").alias("x"), F.col(b).cast("long").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    table = _staged_links(pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")))
    loops = table.frame.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    before = None
    while before != (table.rows, table.metrics["digest"]):
        before = (table.rows, table.metrics["digest"])
        tree = table.frame.where(F.col("a") != F.col("b"))
        both = tree.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            tree.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = _staged_links(_rewire(both, both).where(F.col("other") > F.col("node")).select(
            F.col("other").alias("a"), F.col("root").alias("b")))
        down = large.frame.select(F.col("a").alias("node"), F.col("b").alias("other"))
        small = _rewire(down, down)
        table = _staged_links(
            small.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
                small.where(F.col("other") != F.col("root")).select(
                    F.col("other").alias("a"), F.col("root").alias("b"))))
    settled = table.frame.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = settled.select(F.col("component").alias("node")).unionByName(loops).distinct()
    alone = roots.join(settled, "node", "left_anti").select("node", F.col("node").alias("component"))
    return settled.unionByName(alone)


def attribute_components(nodes: DataFrame, memberships: DataFrame, node_col: str = "node",
                         value_col: str = "value") -> DataFrame:
    """``(node, component)``: the smallest node id of each node's connected component.

    ``nodes`` holds every node (a long id), ``memberships`` the ``(node, value)`` pairs
    linking them; nodes without memberships are components of their own.
    """
    members = stage(memberships.select(F.col(node_col).alias("node"), F.col(value_col).alias("value"))
                    .where(F.col("value").isNotNull()).distinct(), "component_members")
    first = stage(members.groupBy("value").agg(F.min("node").alias("first")), "component_firsts")
    links = members.join(first, "value").where(F.col("node") != F.col("first"))
    found = connected_components(links, "node", "first")
    return (nodes.select(F.col(node_col).alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(node_col), F.coalesce("component", "node").alias("component")))
