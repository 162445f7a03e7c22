"""The whole extract-to-warehouse job: clean, build the star, audit, load.

Every star table is computed exactly once, into a staged Parquet table in the
shared checkpoint folder. Staging cuts the lineage (a lost executor never forces the
star to be rebuilt), gives each dimension a measured size before the fact decides
whether to broadcast it, and lets the fact's null audit be observed during the
same write instead of a second pass. Loads then copy the staged tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, may_broadcast
from starloom.plans.freight import FREIGHT_MODEL
from starloom.plans.model import StarModel
from starloom.plans.star import (
    build_dimension,
    build_fact,
    clean_extract,
    key_members,
    members_in_one_pass,
    shares_one_pass,
)
from starloom.session import scratch_path
from starloom.sinks.staging import StagedTable, stage_table
from starloom.sinks.loader import LoadFailedError, LoadLedger, LoadOutcome, load_report, load_star

AUDIT_SCHEMA = "column_name string, null_count bigint"


@dataclass
class StarRun:
    staged: dict[str, StagedTable]
    outcomes: list[LoadOutcome]
    audit: DataFrame

    def report(self, spark: SparkSession) -> DataFrame:
        return load_report(spark, self.outcomes)


def staged_null_audit(spark: SparkSession, table: StagedTable) -> DataFrame:
    """Columns of a staged table with nulls, from the counts observed while staging it."""
    return spark.createDataFrame(
        [(c, n) for c, n in table.null_counts.items() if n > 0], AUDIT_SCHEMA)


def stage_dimensions(spark: SparkSession, clean: DataFrame, model: StarModel = FREIGHT_MODEL,
                     root: str | None = None) -> dict[str, StagedTable]:
    """Stage the dimensions of cleaned rows, in load order, each under ``root``."""
    root = root or scratch_path(spark, "star")
    shared = [s for s in model.dimensions if shares_one_pass(s, clean.columns)]
    own = [s for s in model.dimensions if not shares_one_pass(s, clean.columns)]

    def stage_dimension(spec, df: DataFrame) -> StagedTable:
        return stage_table(df, spec.name, path=f"{root}/{spec.name}")

    # Distinct-tuple dimensions share one grouping-sets pass over the extract; the
    # others (first row per key) run their own pass at the same time. Independent
    # jobs submitted together share the cores.
    with ThreadPoolExecutor(max_workers=len(model.dimensions) + 1) as pool:
        together = pool.submit(members_in_one_pass, clean, shared, model.order_col) if shared else None
        futures = {spec.name: pool.submit(
            lambda s=spec: stage_dimension(s, build_dimension(clean, s, model.order_col))) for spec in own}
        for spec in shared:
            members, rows = together.result()[spec.name]
            futures[spec.name] = pool.submit(
                lambda s=spec, m=members, n=rows: stage_dimension(s, key_members(m, s, clean.columns, n)))
        return {s.name: futures[s.name].result() for s in model.dimensions}


def small_tables(staged: dict[str, StagedTable], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> dict[str, bool]:
    """Which of the staged tables may be broadcast, by their measured rows."""
    return {name: may_broadcast(s.rows, s.frame.schema, max_rows) for name, s in staged.items()}


def stage_star(spark: SparkSession, raw: DataFrame, model: StarModel = FREIGHT_MODEL,
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, salt: int = 1) -> dict[str, StagedTable]:
    """Clean ``raw`` (failing first if required columns are missing) and stage all six tables.

    ``salt`` > 1 splits each key of a dimension too large to broadcast over that many
    tasks in the fact lookups (for extracts where one key holds a large share of rows).
    """
    clean = clean_extract(raw, model)
    root = scratch_path(spark, "star")
    staged = stage_dimensions(spark, clean, model, root)
    dims = {name: s.frame for name, s in staged.items()}
    fact = build_fact(clean, dims, model, small_tables(staged, max_broadcast_rows), salt)
    staged[model.fact_name] = stage_table(fact, model.fact_name, model.fact_columns,
                                          path=f"{root}/{model.fact_name}")
    return staged


def run_star_etl(spark: SparkSession, raw: DataFrame, warehouse, audit_path: str | None = None,
                 model: StarModel = FREIGHT_MODEL, run_id: str | None = None,
                 ledger: LoadLedger | None = None, strict: bool = False,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, salt: int = 1) -> StarRun:
    """Build the star from ``raw`` and append its six tables to ``warehouse`` in load order.

    The fact's null audit (columns with at least one null) is written to
    ``audit_path`` when given; it never blocks the load. With ``strict`` a failed
    table raises :class:`LoadFailedError` once every table has been attempted; an empty
    one is only reported.
    """
    staged = stage_star(spark, raw, model, max_broadcast_rows, salt)
    audit = staged_null_audit(spark, staged[model.fact_name])
    if audit_path:
        audit.write.mode("errorifexists").parquet(audit_path)
    outcomes = load_star({n: s.frame for n, s in staged.items()}, warehouse, run_id, ledger,
                         row_counts={n: s.rows for n, s in staged.items()})
    if strict and any(o.failed for o in outcomes):
        raise LoadFailedError(outcomes)
    return StarRun(staged, outcomes, audit)
