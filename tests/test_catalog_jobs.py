"""Catalog and extract-file jobs against their reference SQL."""

from __future__ import annotations

import pytest

from starloom.jobs import catalog, catalog_sql
from starloom.operators import catalog as ops
from tests.compare import assert_same

CATALOG = ("catalog_tables", "catalog_columns")
CASES = {
    "list_public_tables": (catalog.list_public_tables, catalog_sql.LIST_PUBLIC_TABLES_SQL, CATALOG),
    "table_columns": (catalog.table_columns, catalog_sql.TABLE_COLUMNS_SQL, CATALOG),
    "schema_inventory": (catalog.schema_inventory, catalog_sql.SCHEMA_INVENTORY_SQL, CATALOG),
    "orphan_catalog_columns": (catalog.orphan_catalog_columns, catalog_sql.ORPHAN_CATALOG_COLUMNS_SQL,
                               CATALOG),
    "target_schema_check": (catalog.target_schema_check, catalog_sql.TARGET_SCHEMA_CHECK_SQL, CATALOG),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql, tables = CASES[name]
    path = data_root / folder
    assert_same(job(spark, str(path)), path, sql, tables)


def test_inventory_keeps_empty_tables_and_drops_views(spark, data_root):
    rows = catalog.schema_inventory(spark, str(data_root / "sf0.1")).collect()
    assert all(r.columns is not None for r in rows)
    assert all(r.table_key.startswith("public.") for r in rows)


@pytest.mark.parametrize("table", ["dim_empresa", "hecho_vehiculo_carga", "no_such_table"])
def test_table_columns_for_other_tables(spark, data_root, table):
    path = data_root / "sf0.1"
    sql = catalog_sql.TABLE_COLUMNS_SQL.replace("'dim_vehiculo'", f"'{table}'")
    assert_same(catalog.table_columns(spark, str(path), "public", table), path, sql, CATALOG)


def test_positions_follow_code_points_per_database(spark):
    from starloom.operators.catalog import list_tables

    # Made-up catalog rows: mixed case, spaces, accents, a view and another schema.
    names = ["dim_b", "Dim_A", "dim a", "dím_c", "ZETA", "alpha"]
    rows = [("db1", "public", n, "BASE TABLE") for n in names]
    rows += [("db1", "public", "v_view", "VIEW"), ("db1", "staging", "aaa", "BASE TABLE"),
             ("db2", "public", "only", "BASE TABLE"), ("db2", "public", "ext", "FOREIGN")]
    tables = spark.createDataFrame(rows, "table_catalog string, table_schema string, table_name string, "
                                         "table_type string")
    got = {(r.table_catalog, r.table_name): r.position for r in list_tables(tables).collect()}
    expected = {("db1", n): i for i, n in enumerate(sorted(names), start=1)}
    expected[("db2", "only")] = 1
    assert got == expected


def test_orphans_compare_names_exactly(spark):
    from starloom.operators.catalog import orphan_columns

    # Made-up snapshots: the column list names one table in another case, one with a
    # trailing space, and one that was dropped from the table list.
    tables = spark.createDataFrame(
        [("db", "public", "fleet", "BASE TABLE"), ("db", "public", "Cargo", "VIEW")],
        "table_catalog string, table_schema string, table_name string, table_type string")
    columns = spark.createDataFrame(
        [("db", "public", "fleet", "a"), ("db", "public", "FLEET", "a"), ("db", "public", "fleet ", "a"),
         ("db", "public", "fleet ", "b"), ("db", "public", "Cargo", "x"), ("db", "public", "gone", "y")],
        "table_catalog string, table_schema string, table_name string, column_name string")
    got = {(r.table_name, r.n_columns) for r in orphan_columns(tables, columns).collect()}
    assert got == {("FLEET", 1), ("fleet ", 2), ("gone", 1)}


def test_target_check_reports_absent_tables_and_missing_columns(spark):
    from starloom.operators.catalog import check_target_tables

    expected = {"dim_a": ["id_a", "name"], "dim_b": ["id_b", "x", "y"], "fact": ["id_a", "id_b"]}
    # Made-up catalog: dim_a complete, dim_b lacks its last column, fact exists only as a view.
    tables = spark.createDataFrame(
        [("db", "public", "dim_a", "BASE TABLE"), ("db", "public", "dim_b", "BASE TABLE"),
         ("db", "public", "fact", "VIEW"), ("db", "public", "other", "BASE TABLE")],
        "table_catalog string, table_schema string, table_name string, table_type string")
    columns = spark.createDataFrame(
        [("db", "public", "dim_a", "id_a"), ("db", "public", "dim_a", "name"), ("db", "public", "dim_a", "extra"),
         ("db", "public", "dim_b", "id_b"), ("db", "public", "dim_b", "x"), ("db", "public", "fact", "id_a")],
        "table_catalog string, table_schema string, table_name string, column_name string")
    got = {r.table_name: (r.present, list(r.missing_columns))
           for r in check_target_tables(tables, columns, expected).collect()}
    assert got == {"dim_a": (True, []), "dim_b": (True, ["y"]), "fact": (False, ["id_a", "id_b"])}


def test_values_that_a_target_column_refuses(spark):
    loads = {"t": spark.createDataFrame([("abc  ", 40000, 1.5), ("ab", -5, None), (None, 3_000_000_000, 2.0), ("😀😀😀", None, 0.5)],
                                        "name string, n long, x double"),
             "empty": spark.createDataFrame([], "name string")}
    tables = spark.createDataFrame([(d, "public", t, "BASE TABLE") for d in "ab" for t in ("t", "empty")] + [("c", "public", "t", "VIEW")],
                                   "table_catalog string, table_schema string, table_name string, table_type string")
    columns = spark.createDataFrame(
        [("a", "public", "t", "name", "character varying", "NO", 2), ("a", "public", "t", "n", "smallint", "YES", None),
         ("a", "public", "t", "x", "numeric", "NO", None), ("a", "public", "t", "other", "text", "NO", None),
         ("b", "public", "t", "name", "character varying", "YES", 3), ("b", "public", "t", "n", "integer", "NO", None),
         ("b", "old", "t", "x", "numeric", "NO", None), ("b", "public", "empty", "name", "text", "NO", 1),
         ("c", "public", "t", "name", "text", "NO", 1)],
        "table_catalog string, table_schema string, table_name string, column_name string, data_type string, "
        "is_nullable string, character_maximum_length long")
    got = {tuple(r) for r in ops.rejected_values(tables, columns, loads).collect()}
    assert got == {("a", "t", "name", 3, 5), ("a", "t", "n", 2, None), ("a", "t", "x", 1, None), ("b", "t", "name", 0, 5),
                   ("b", "t", "n", 2, None), ("b", "empty", "name", 0, None)}
