"""Build a star schema from a wide extract: clean, dimensions, fact.

These builders return DataFrame plans; :mod:`starloom.plans.etl` materialises them
once each (staged tables) and measures the dimensions before the fact decides
which of them it may broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cleaning import (
    cast_nullable_int,
    null_missing_text,
    null_nan,
    null_sentinel,
    parse_date,
)
from starloom.operators.columns import MissingColumnsError, drop_null_members, rename_columns
from starloom.operators.dedup import distinct_members, keep_first
from starloom.operators.keys import surrogate_keys
from starloom.operators.lookup import lookup_key
from starloom.plans.freight import FREIGHT_MODEL
from starloom.plans.model import DimensionSpec, StarModel


def rename_raw_columns(raw: DataFrame, model: StarModel = FREIGHT_MODEL) -> DataFrame:
    """Rename reader columns to clean names in one simultaneous step."""
    return rename_columns(raw, {c: model.clean_name(c) for c in raw.columns})


def check_required(columns: list[str], model: StarModel = FREIGHT_MODEL) -> None:
    """Fail before transforming, naming every missing required column."""
    missing = [c for c in model.required if c not in columns]
    if missing:
        raise MissingColumnsError(missing)
    for spec in model.dimensions:
        if spec.optional and not spec.present_attributes(columns):
            raise MissingColumnsError(list(spec.attributes))


def clean_extract(raw: DataFrame, model: StarModel = FREIGHT_MODEL) -> DataFrame:
    """Typed, renamed rows: missing tokens and NaN to null, sentinel removed, dates parsed,
    whole numbers as bigint (a fraction fails the job). One output row per input row."""
    renamed = rename_raw_columns(raw, model)
    check_required(renamed.columns, model)
    # Step 1: cell-level nulls (missing tokens, NaN, sentinels), computed once per cell.
    # Step 2: parsing and casts read the step-1 columns. Kept as two projections, the
    # token test is not repeated inside every branch of the date parser.
    nulled = []
    for field in renamed.schema.fields:
        name, dtype = field.name, field.dataType
        if name in model.drop_columns:
            continue
        c = F.col(name)
        if dtype.typeName() == "string":
            c = null_missing_text(c)
        if name in model.sentinels:
            c = null_sentinel(c, model.sentinels[name], dtype)
        if dtype.typeName() in ("double", "float"):
            c = null_nan(c)
        nulled.append(c.alias(name))
    step1 = renamed.select(*nulled)
    typed = []
    for field in step1.schema.fields:
        name, dtype = field.name, field.dataType
        c = F.col(name)
        if name in model.date_columns:
            c = parse_date(c, dtype)
        elif name in model.integer_columns:
            c = cast_nullable_int(c, name, dtype)
        typed.append(c.alias(name))
    return step1.select(*typed)


def dimension_members(clean: DataFrame, spec: DimensionSpec, order_col: str = "row_id") -> DataFrame:
    """Distinct members of a dimension with ``first_row``, the smallest row holding each."""
    attributes = spec.present_attributes(clean.columns)
    key = spec.present_key(clean.columns)
    rows = clean.select(order_col, *attributes)
    if spec.drop_null:
        rows = drop_null_members(rows, key)
    if set(key) == set(attributes):
        members = distinct_members(rows, list(attributes), order_col)
    else:
        others = [a for a in attributes if a not in key]
        members = keep_first(rows, list(key), others, order_col)
    for d in spec.derived:
        members = members.withColumn(d.name, d.compute(F.col(d.source)))
    return members


def shares_one_pass(spec: DimensionSpec, columns: list[str]) -> bool:
    """A dimension keyed on all its attributes: its members are plain distinct tuples."""
    return set(spec.present_key(columns)) == set(spec.present_attributes(columns))


def members_in_one_pass(clean: DataFrame, specs: list[DimensionSpec],
                        order_col: str = "row_id") -> dict[str, tuple[DataFrame, int]]:
    """Members (with ``first_row``) of several distinct-tuple dimensions from one scan.

    One grouping-sets aggregation (a single scan, an Expand, partial aggregation on
    the map side) is staged once; each dimension's members are the rows of its
    grouping set, read back with a filter. Returns ``name -> (members, count)``,
    the counts being observed during the staging write.
    """
    from starloom.sinks.staging import stage_table

    columns: list[str] = []
    for spec in specs:
        columns += [c for c in spec.present_key(clean.columns) if c not in columns]
    sets = [list(spec.present_key(clean.columns)) for spec in specs]

    def gid(key: list[str]) -> int:
        # grouping_id(): one bit per grouping column, first column most significant,
        # set when the column is not part of the grouping set.
        return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in key)

    grouped = (clean.select(order_col, *columns).groupingSets(sets, *columns)
               .agg(F.min(order_col).alias("first_row"), F.grouping_id().alias("_set")))
    staged = stage_table(grouped, "members", metrics={
        str(gid(key)): F.count_if(F.col("_set") == gid(key)) for key in sets})
    by_set = {int(k): v for k, v in staged.metrics.items()}
    out = {}
    for spec, key in zip(specs, sets):
        members = staged.frame.where(F.col("_set") == gid(key)).select(*key, "first_row")
        rows = by_set.get(gid(key), 0)
        if spec.drop_null:
            members = drop_null_members(members, key)
            rows = None
        for d in spec.derived:
            members = members.withColumn(d.name, d.compute(F.col(d.source)))
        out[spec.name] = (members, rows)
    return out


def key_members(members: DataFrame, spec: DimensionSpec, columns: list[str],
                rows: int | None = None) -> DataFrame:
    """Number members 1..N by first appearance and project the dimension's columns."""
    keyed = surrogate_keys(members, spec.id_col, "first_row", staged=rows is None)
    return keyed.select(*spec.output_columns(columns))


def build_dimension(clean: DataFrame, spec: DimensionSpec, order_col: str = "row_id",
                    keep_first_row: bool = False, staged: bool = True) -> DataFrame:
    """A dimension table: members keyed 1..N by first appearance, key column first.

    The members are staged before numbering (see :func:`surrogate_keys`); with
    ``staged=False`` the result is a pure plan, e.g. to read its schema.
    """
    members = dimension_members(clean, spec, order_col)
    keyed = surrogate_keys(members, spec.id_col, "first_row", staged=staged)
    cols = list(spec.output_columns(clean.columns)) + (["first_row"] if keep_first_row else [])
    return keyed.select(*cols)


def build_fact(clean: DataFrame, dims: dict[str, DataFrame], model: StarModel = FREIGHT_MODEL,
               broadcast: dict[str, bool] | None = None, salt: int = 1) -> DataFrame:
    """One fact row per clean row: natural keys swapped for surrogate keys.

    Broadcast lookups run first, so the natural-key columns they consume are dropped
    before any shuffle; the remaining lookups shuffle the narrowed rows (split over
    ``salt`` tasks per key when ``salt`` > 1, besides AQE's own skew splitting).
    """
    broadcast = broadcast or {}
    specs = sorted(model.dimensions, key=lambda s: not broadcast.get(s.name, False))
    needed = {k for s in specs for k in s.present_key(clean.columns)}
    fact = clean.select(*sorted(needed), *model.fact_attributes)
    for spec in specs:
        key = list(spec.present_key(clean.columns))
        fact = lookup_key(fact, dims[spec.name], key, spec.id_col, broadcast.get(spec.name, False), salt)
        still_needed = {k for s in specs[specs.index(spec) + 1:] for k in s.present_key(clean.columns)}
        fact = fact.drop(*[k for k in key if k not in still_needed])
    return fact.select(*model.fact_columns)


def star_table_schemas(clean_schema: T.StructType, model: StarModel = FREIGHT_MODEL) -> dict[str, T.StructType]:
    """Warehouse schemas of the star's tables, in load order, from the cleaned column types
    alone (no plan is built): surrogate keys are bigint, attributes keep their types."""
    types = {f.name: f.dataType for f in clean_schema.fields}
    columns = list(types)
    out = {}
    for spec in model.dimensions:
        fields = [T.StructField(spec.id_col, T.LongType(), False)]
        fields += [T.StructField(a, types[a], True) for a in spec.present_attributes(columns)]
        fields += [T.StructField(d.name, T.LongType(), True) for d in spec.derived]
        out[spec.name] = T.StructType(fields)
    out[model.fact_name] = T.StructType(
        [T.StructField(k, T.LongType(), True) for k in model.fact_keys]
        + [T.StructField(a, types[a], True) for a in model.fact_attributes])
    return out


@dataclass
class Star:
    """A star as DataFrames: the cleaned extract, the dimensions by table name, the fact."""

    model: StarModel
    clean: DataFrame
    dimensions: dict[str, DataFrame]
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """All six tables in load order (dimensions first, then the fact)."""
        return {**{s.name: self.dimensions[s.name] for s in self.model.dimensions},
                self.model.fact_name: self.fact}


def build_star(raw: DataFrame, model: StarModel = FREIGHT_MODEL,
               broadcast: dict[str, bool] | None = None, staged: bool = True) -> Star:
    """The whole transform as plans: clean, the dimensions, the fact.

    ``broadcast`` names the dimensions known to be small enough to broadcast into the
    fact lookups; the others are joined with a shuffle.
    """
    clean = clean_extract(raw, model)
    dims = {spec.name: build_dimension(clean, spec, model.order_col, staged=staged)
            for spec in model.dimensions}
    return Star(model, clean, dims, build_fact(clean, dims, model, broadcast))
