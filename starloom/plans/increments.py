"""Adding rows to a star that is already loaded, one whole load at a time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import surrogate_keys
from starloom.operators.lookup import may_broadcast
from starloom.plans.freight import FREIGHT_MODEL
from starloom.plans.model import DimensionSpec, StarModel
from starloom.plans.star import build_fact, dimension_members
from starloom.sinks.snapshots import ConflictError, SnapshotWarehouse
from starloom.sinks.staging import stage_table


def new_members(batch_clean: DataFrame, spec: DimensionSpec, existing: DataFrame | None,
                order_col: str) -> DataFrame:
    """Members of this batch that the dimension table does not hold yet.

    The batch's members are staged and measured first. When they may be broadcast,
    the table is only scanned (a semi-join against the broadcast batch keys picks the
    few members it already has), so the whole dimension is never shuffled per batch.
    """
    staged = stage_table(dimension_members(batch_clean, spec, order_col), f"batch_{spec.name}")
    members = staged.frame
    if existing is None:
        return members
    key = list(spec.present_key(batch_clean.columns))
    known = existing.select(*[F.col(k).alias(f"_e{i}") for i, k in enumerate(key)])
    if may_broadcast(staged.rows, members.schema):
        batch_keys = F.broadcast(members.select(*[F.col(k).alias(f"_b{i}") for i, k in enumerate(key)]))
        hit = [F.col(f"_e{i}").eqNullSafe(F.col(f"_b{i}")) for i in range(len(key))]
        known = known.join(batch_keys, hit, "left_semi")
    cond = [F.col(k).eqNullSafe(F.col(f"_e{i}")) for i, k in enumerate(key)]
    return members.join(known, cond, "left_anti")


def write_members(clean: DataFrame, warehouse: SnapshotWarehouse, model: StarModel = FREIGHT_MODEL,
                  as_of: int | None = None) -> tuple[dict[str, str], dict[str, DataFrame], dict[str, bool]]:
    """Write the members that ``clean`` adds to the dimensions as of a version, unseen by readers.

    Members keep their keys and attributes; new ones continue their table's numbering in order of
    first appearance. Returns the written folders by table, every dimension with its new members, and
    whether it may be broadcast: the fact then looks it up first and shuffles fewer columns for the others."""
    def add_members(spec: DimensionSpec) -> tuple[str | None, DataFrame, bool]:
        existing = warehouse.read(spec.name, as_of)
        # Staged, as they feed both their ranks and the offsets of these: the table is searched for them once.
        new = stage_table(new_members(clean, spec, existing, model.order_col), f"new_{spec.name}")
        highest = existing.agg(F.max(spec.id_col)).first()[0] or 0
        small = may_broadcast(highest + new.rows, existing.schema)
        if not new.rows:
            return None, existing, small
        keyed = surrogate_keys(new.frame, "_local", "first_row", staged=False).withColumn(spec.id_col, F.col("_local") + F.lit(highest))
        folder, _ = warehouse.write(spec.name, keyed.select(*spec.output_columns(clean.columns)))
        return folder, existing.unionByName(existing.sparkSession.read.schema(existing.schema).parquet(
            f"{warehouse.root}/_data/{folder}")), small

    with ThreadPoolExecutor(max_workers=len(model.dimensions)) as pool:
        done = dict(zip([s.name for s in model.dimensions], pool.map(add_members, model.dimensions), strict=True))
    return ({name: folder for name, (folder, _, _) in done.items() if folder},
            {name: dim for name, (_, dim, _) in done.items()}, {name: small for name, (_, _, small) in done.items()})


def write_increment(clean: DataFrame, warehouse: SnapshotWarehouse, model: StarModel = FREIGHT_MODEL,
                    as_of: int | None = None) -> dict[str, str]:
    """Write what ``clean`` adds to the star as of a version, unseen by readers: table -> folder.
    The fact gets one row per row."""
    folders, dimensions, small = write_members(clean, warehouse, model, as_of)
    return folders | {model.fact_name: warehouse.write(model.fact_name, build_fact(clean, dimensions, model, small))[0]}


def _publish_once(warehouse: SnapshotWarehouse, run_id: str, write: Callable[[int], dict[str, str]],
                  replace: tuple[str, ...] = ()) -> int:
    """Publish what ``write`` makes of the newest version, unless run ``run_id`` was published before.

    Loads through one warehouse object take turns, so none is computed in vain: each uses the whole cluster
    anyway. Only a load from elsewhere can still make this one start anew."""
    with warehouse.turn:
        while (version := warehouse.version_of(run_id)) is None:
            base = warehouse.latest()
            try:
                return warehouse.publish_load(write(base), run_id, based_on=base, replace=replace)
            except ConflictError:
                continue
        return version


def load_increment(clean: DataFrame, warehouse: SnapshotWarehouse, run_id: str,
                   model: StarModel = FREIGHT_MODEL) -> int:
    """Add the cleaned rows to the star in one step; returns the version that holds them.

    A run that was published before isn't loaded again. If another load is published meanwhile, this
    one starts anew from there, so loads side by side never give a key out twice."""
    return _publish_once(warehouse, run_id, lambda base: write_increment(clean, warehouse, model, base))


def replace_rows(old: DataFrame, new: DataFrame, warehouse: SnapshotWarehouse, run_id: str,
                 model: StarModel = FREIGHT_MODEL) -> int:
    """Swap the fact rows of the cleaned rows ``old`` for those of ``new`` in one step; returns the version.

    The fact doesn't say where its rows came from, so as many rows are taken out as ``old`` has of each kind;
    equal rows from elsewhere stay. Members keep their keys, also those that no fact row uses any more. A run
    that was published before changes nothing."""
    def write(base: int) -> dict[str, str]:
        folders, dimensions, small = write_members(new, warehouse, model, base)
        columns = list(model.fact_columns)
        # One count per distinct row, added up before the shuffle, however often a row occurs.
        signed = (warehouse.read(model.fact_name, base).select(*columns, F.lit(1).alias("_n"))
                  .unionByName(build_fact(old, dimensions, model, small).select(*columns, F.lit(-1).alias("_n")))
                  .unionByName(build_fact(new, dimensions, model, small).select(*columns, F.lit(1).alias("_n"))))
        left = signed.groupBy(*columns).agg(F.sum("_n").cast("int").alias("_n")).where("_n > 0")
        fact = left.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n")))).select(*columns)
        return folders | {model.fact_name: warehouse.write(model.fact_name, fact)[0]}

    return _publish_once(warehouse, run_id, write, (model.fact_name,))
