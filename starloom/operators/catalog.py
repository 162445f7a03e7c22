"""Operators over information-schema snapshots (a table list and a column list).

The inputs are catalog rows from one or many databases (``table_catalog``); every
ranking is partitioned by database, so no step grows beyond one database's tables
or one table's columns. Names are compared exactly: case and spaces matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]


def base_tables(tables: DataFrame, schema: str = "public", table_type: str = "BASE TABLE") -> DataFrame:
    """Rows of the table list for base tables of one schema."""
    return tables.where((F.col("table_type") == table_type) & (F.col("table_schema") == schema))


def list_tables(tables: DataFrame, schema: str = "public") -> DataFrame:
    """Base tables of ``schema`` per database, ``position`` ranking them by name (code points)."""
    w = Window.partitionBy("table_catalog").orderBy("table_name")
    return base_tables(tables, schema).select(
        "table_catalog", "table_schema", "table_name",
        F.row_number().over(w).cast("long").alias("position"))


def table_columns(columns: DataFrame, schema: str, table: str) -> DataFrame:
    """One table's columns per database in ordinal order; ``position`` closes gaps."""
    w = Window.partitionBy("table_catalog").orderBy("ordinal_position")
    picked = columns.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
    return picked.select(
        "table_catalog", "column_name", "data_type", "is_nullable",
        F.row_number().over(w).cast("long").alias("position"))


def schema_inventory(tables: DataFrame, columns: DataFrame, schema: str = "public") -> DataFrame:
    """``schema.table`` of each base table mapped to its ordered ``(name, type, nullable)`` list.

    Columns are grouped per table first (a table's width is bounded), then attached
    to the table list; a table without column rows gets an empty list.
    """
    col_struct = F.struct(
        F.col("ordinal_position").alias("p"),
        F.struct("column_name", "data_type", "is_nullable").alias("c"))
    per_table = (
        columns.where(F.col("table_schema") == schema)
        .groupBy(*TABLE_KEY)
        .agg(F.sort_array(F.collect_list(col_struct)).alias("_cols"))
    )
    listed = base_tables(tables, schema).select(*TABLE_KEY)
    return listed.join(per_table, TABLE_KEY, "left").select(
        "table_catalog",
        F.concat_ws(".", "table_schema", "table_name").alias("table_key"),
        F.coalesce(F.transform("_cols", lambda s: s["c"]),
                   F.array().cast("array<struct<column_name:string,data_type:string,is_nullable:string>>"))
        .alias("columns"))


def orphan_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Tables that have column rows but no table-list row: the snapshots disagree."""
    return (
        columns.join(tables.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_anti")
        .groupBy(*TABLE_KEY)
        .agg(F.count(F.lit(1)).cast("long").alias("n_columns"))
    )


def check_target_tables(tables: DataFrame, columns: DataFrame,
                        expected: Mapping[str, Sequence[str]], schema: str = "public") -> DataFrame:
    """For every database and every expected table: is it a base table, which columns lack.

    ``expected`` maps table name to its columns in report order. The expected set is
    generated per database with ``explode`` (a handful of rows each), never by
    pairing databases with tables in a cross join.
    """
    spec = F.array(*[
        F.struct(F.lit(name).alias("table_name"),
                 F.array(*[F.lit(c) for c in cols]).alias("expected"))
        for name, cols in expected.items()
    ])
    wanted = (
        tables.select("table_catalog").distinct()
        .select("table_catalog", F.explode(spec).alias("t"))
        .select("table_catalog", "t.table_name", "t.expected")
    )
    names = list(expected)
    present = (
        base_tables(tables, schema).where(F.col("table_name").isin(names))
        .select("table_catalog", "table_name").distinct()
        .withColumn("present", F.lit(True))
    )
    have = (
        columns.where((F.col("table_schema") == schema) & F.col("table_name").isin(names))
        .groupBy("table_catalog", "table_name")
        .agg(F.collect_set("column_name").alias("_have"))
    )
    joined = (
        wanted.join(present, ["table_catalog", "table_name"], "left")
        .join(have, ["table_catalog", "table_name"], "left")
        .withColumn("present", F.coalesce("present", F.lit(False)))
    )
    missing = F.when(
        F.col("present"),
        F.filter("expected", lambda c: ~F.coalesce(F.array_contains(F.col("_have"), c), F.lit(False))),
    ).otherwise(F.col("expected"))
    return joined.select("table_catalog", "table_name", "present", missing.alias("missing_columns"))


def value_extents(table: DataFrame) -> DataFrame:
    """How much room the values of each column need, added up over all rows.

    One row per ``column_name``, ``kind`` (``null``, ``text``, ``whole`` or ``other``) and ``extent``: a text's
    characters without trailing spaces, or the bits of the smallest integer type that holds a whole number.
    ``n`` counts the values, ``longest`` is the longest text's length with all of its spaces."""
    none = F.lit(None).cast("int")

    def measured(field: T.StructField) -> Column:
        col = F.col(f"`{field.name}`")
        kind, extent, length = "other", none, none
        if isinstance(field.dataType, T.StringType):
            kind, extent, length = "text", F.length(F.rtrim(col)), F.length(col)
        elif isinstance(field.dataType, T.IntegralType):
            kind = "whole"
            extent = F.when(col.between(-2**15, 2**15 - 1), 16).when(col.between(-2**31, 2**31 - 1), 32).otherwise(64)
        return F.struct(F.lit(field.name).alias("column_name"), F.when(col.isNull(), "null").otherwise(kind).alias("kind"),
                        F.when(col.isNotNull(), extent).alias("extent"), length.alias("length"))

    cells = table.select(F.explode(F.array(*[measured(f) for f in table.schema.fields])).alias("v")).select("v.*")
    return cells.groupBy("column_name", "kind", "extent").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest"))


def rejected_values(tables: DataFrame, columns: DataFrame, loads: Mapping[str, DataFrame], schema: str = "public") -> DataFrame:
    """Values of ``loads`` (table name -> rows to append) that each database's columns would refuse.

    One row per database, table that it has and column that it lists for it, in the given case: ``rejected``
    counts nulls where none are allowed, texts with more characters than the column takes (spaces at the end
    don't count) and whole numbers beyond a smallint or integer; ``longest`` is the longest text's length.
    Every table is read once, however many databases there are."""
    extents = reduce(DataFrame.unionByName, [value_extents(t).withColumn("table_name", F.lit(n)) for n, t in loads.items()])
    loaded = reduce(Column.__or__, [(F.col("table_name") == n) & F.col("column_name").isin(t.columns) for n, t in loads.items()])
    present = base_tables(tables, schema).select("table_catalog", "table_name").distinct()
    key = ["table_catalog", "table_name", "column_name"]
    targets = (columns.where((F.col("table_schema") == schema) & loaded).dropDuplicates(key)
               .select(*key, "data_type", "is_nullable", "character_maximum_length").join(present, ["table_catalog", "table_name"]))
    refused = (((F.col("kind") == "null") & (F.col("is_nullable") == "NO"))
               | ((F.col("kind") == "text") & (F.col("extent") > F.col("character_maximum_length")))
               | ((F.col("kind") == "whole") & (F.col("extent") > F.when(F.col("data_type") == "smallint", 16)
                                                .when(F.col("data_type") == "integer", 32))))
    return targets.join(extents, ["table_name", "column_name"], "left").groupBy(*key).agg(
        F.coalesce(F.sum(F.when(refused, F.col("n"))), F.lit(0)).alias("rejected"), F.max("longest").cast("long").alias("longest"))
