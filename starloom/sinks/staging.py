"""Staged tables: an intermediate result written once to the shared checkpoint folder.

A DataFrame plan is a tree, so a result used by several branches (members feeding
both their numbering and the offsets of that numbering, a dimension feeding its
table and the fact lookups) would otherwise be recomputed per branch. Staging
writes it once as Parquet, counts its rows (and optional null counts) during that
same write, and reads it back: lineage is cut, so a lost executor never triggers a
rebuild from the source, and the planner sees the real size of what it reads.

The counts are observed by the write's own result stage (``DataFrame.observe``):
Spark applies each result task's metrics once, so a retried task after a lost
executor does not count its rows twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.session import scratch_path


@dataclass
class StagedTable:
    name: str
    frame: DataFrame
    rows: int
    null_counts: dict[str, int]
    path: str
    metrics: dict[str, int] = field(default_factory=dict)


def stage_table(df: DataFrame, name: str, audit_columns: tuple[str, ...] = (),
                path: str | None = None, metrics: dict[str, Column] | None = None) -> StagedTable:
    """Write ``df`` once; count its rows, the nulls of ``audit_columns`` and any extra
    ``metrics`` (aggregate columns) on the way. The copy is read back with the known
    schema, so no footer-reading job is needed."""
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    seen = Observation(f"stage_{name}_{abs(hash(path))}")
    observed = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in audit_columns]
    observed += [m.alias(f"_m_{k}") for k, m in (metrics or {}).items()]
    df.observe(seen, *observed).write.mode("errorifexists").parquet(path)
    got = seen.get
    table = StagedTable(name, spark.read.schema(df.schema).parquet(path), int(got["_rows"]),
                        {c: int(got[c]) for c in audit_columns}, path)
    table.metrics = {k: int(got[f"_m_{k}"] or 0) for k in (metrics or {})}
    return table


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return it read back."""
    return stage_table(df, name).frame
