"""Jobs over warehouse catalog snapshots (``catalog_tables``, ``catalog_columns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import catalog as ops
from starloom.plans.etl import stage_star
from starloom.plans.freight import FREIGHT_MODEL, CLEAN_COLUMNS
from starloom.plans.model import StarModel
from starloom.sources.tables import read_table


def _tables(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_tables")


def _columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_columns")


def star_target_columns(model: StarModel = FREIGHT_MODEL) -> dict[str, list[str]]:
    """Warehouse tables of a star (lower-case names) and their columns in load order."""
    source_columns = list(CLEAN_COLUMNS)
    out = {spec.name.lower(): [c.lower() for c in spec.output_columns(source_columns)]
           for spec in model.dimensions}
    out[model.fact_name.lower()] = [c.lower() for c in model.fact_columns]
    return out


def list_public_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables of the public schema of each database, ranked by name."""
    return ops.list_tables(_tables(spark, folder), "public")


def table_columns(spark: SparkSession, folder: str, schema: str = "public",
                  table: str = "dim_vehiculo") -> DataFrame:
    """One table's columns per database, in ordinal order."""
    return ops.table_columns(_columns(spark, folder), schema, table)


def schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each public base table mapped to its ordered column list."""
    return ops.schema_inventory(_tables(spark, folder), _columns(spark, folder), "public")


def orphan_catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column rows whose table is missing from the table list."""
    return ops.orphan_columns(_tables(spark, folder), _columns(spark, folder))


def target_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per database: are the six star tables there, and which expected columns lack."""
    return ops.check_target_tables(_tables(spark, folder), _columns(spark, folder),
                                   star_target_columns(), "public")


def preload_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per database and column of the six star tables: values that would make an append fail."""
    star = stage_star(spark, read_table(spark, folder, "permit_rows"))
    loads = {name.lower(): t.frame.toDF(*[c.lower() for c in t.frame.columns]) for name, t in star.items()}
    return ops.rejected_values(_tables(spark, folder), _columns(spark, folder), loads)
