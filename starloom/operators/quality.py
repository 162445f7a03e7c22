"""Audits and profiles: null counts, row counts, star integrity, and data-quality findings.

Each audit is one aggregation pass (partial aggregation on the map side, a tiny
final merge) followed by a local unpivot, so its cost is one scan of the columns
involved whatever the data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import may_broadcast
from starloom.plans.model import DimensionSpec
from starloom.sinks.staging import stage_table


def null_audit(df: DataFrame, columns: Sequence[str] | None = None,
               only_positive: bool = True) -> DataFrame:
    """``(column_name, null_count)`` for each column; with ``only_positive`` only counts > 0."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    out = counts.unpivot([], columns, "column_name", "null_count")
    return out.where(F.col("null_count") > 0) if only_positive else out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for each named table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dimension_integrity(dim: DataFrame, spec: DimensionSpec, fact: DataFrame) -> DataFrame:
    """One row: members, min/max key, members sharing a natural key, fact rows not resolving."""
    key = [k for k in spec.natural_key if k in dim.columns]
    name = F.lit(spec.name).alias("table_name")
    stats = dim.agg(
        F.count(F.lit(1)).cast("long").alias("members"),
        F.min(spec.id_col).cast("long").alias("min_id"),
        F.max(spec.id_col).cast("long").alias("max_id"),
    ).select(name, "*")
    dups = (
        dim.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long")
             .alias("duplicate_keys"))
        .select(name, "*")
    )
    ids = dim.select(F.col(spec.id_col).alias("_id"))
    # Fact rows are counted per key first: the join sees keys, never raw fact rows.
    per_key = fact.groupBy(F.col(spec.id_col).alias("_fk")).agg(F.count(F.lit(1)).alias("_rows"))
    unmatched = (
        per_key.join(ids, F.col("_fk") == F.col("_id"), "left_anti")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("unmatched_fact_rows"))
        .select(name, "*")
    )
    # Three single-row aggregates, joined on the table name.
    return stats.join(dups, "table_name").join(unmatched, "table_name").select(
        "table_name", "members", "min_id", "max_id", "duplicate_keys", "unmatched_fact_rows")


def star_integrity(dims: Mapping[str, DataFrame], specs: Sequence[DimensionSpec],
                   fact: DataFrame) -> DataFrame:
    """:func:`dimension_integrity` for every dimension of a star."""
    parts = [dimension_integrity(dims[s.name], s, fact) for s in specs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exact_repeats(df: DataFrame, columns: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Groups of rows equal in every one of ``columns`` (null = null, NaN = NaN).

    ``(first_row, copies)`` per group with two or more rows. Hashes are counted first, so that
    only rows whose hash occurs again are grouped by all their columns. Grouping combines on the
    map side, so a heavily repeated row never reaches one task as raw rows.
    """
    hashed = df.select(order_col, *columns, F.xxhash64(*columns).alias("_hash"))
    again = stage_table(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash"), "repeated_hashes")
    few = again.frame.hint("broadcast") if may_broadcast(again.rows, again.frame.schema) else again.frame
    return (
        hashed.join(few, "_hash", "left_semi").groupBy(*columns)
        .agg(F.min(order_col).alias("first_row"), F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_row", "copies")
    )


def approx_distinct_counts(df: DataFrame, keys: Mapping[str, tuple[Sequence[str], bool]],
                           lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct natural keys, all in one scan.

    ``keys`` maps a name to ``(columns, count_null)``. Each key is hashed to 64 bits
    (a null key hashes to a value of its own) and fed to a DataSketches HLL sketch,
    whose state is one small binary buffer per group (2**``lg_config_k`` registers,
    about 0.8% standard error at 14). With ``count_null`` false, rows whose key has
    a null are ignored.
    """
    aggs = []
    for name, (cols, count_null) in keys.items():
        # The hash skips nulls, so where they stand is hashed as well.
        hashed = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
        if not count_null:
            nulls = [F.col(c).isNull() for c in cols]
            any_null = nulls[0] if len(nulls) == 1 else F.greatest(*nulls)
            hashed = F.when(~any_null, hashed)
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k)).cast("double").alias(name))
    return df.agg(*aggs).unpivot([], list(keys), "table_name", "approx_members")
