"""A loaded warehouse star compared with the extract behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.difference import count_differences
from starloom.plans.freight import FREIGHT_MODEL, NATURAL_KEYS
from starloom.plans.star import clean_extract

RECORD = (*(c for columns in NATURAL_KEYS.values() for c in columns), "PERMISO_OPER")


def fact_records(warehouse, also: tuple[str, ...] = ()) -> DataFrame:
    """The fact's rows with their natural keys, read through the dimension keys, behind the columns ``also``.
    Dimensions are joined without a hint: Spark broadcasts those that it measures to be small. Those
    with the widest texts come last, as a join that shuffles the rows carries what was joined before."""
    rows = warehouse.read(FREIGHT_MODEL.fact_name)
    for table in ("DIM_TIEMPO", "DIM_VEHICULO", "DIM_EMPRESA", "DIM_COMBUSTIBLE"):
        columns = NATURAL_KEYS[table]
        key = FREIGHT_MODEL.dimension(table).id_col
        rows = rows.join(warehouse.read(table).select(key, *columns), key, "left")
    return rows.select(*also, *RECORD)


def reconcile_star(raw: DataFrame, warehouse) -> DataFrame:
    """Permit records that ``warehouse`` holds more or less often than the extract ``raw``.

    One row per distinct record: its eight columns, ``expected`` (rows in the extract) and ``found`` (rows in
    the warehouse). Lost records have fewer rows there, records loaded twice have more."""
    return count_differences(clean_extract(raw, FREIGHT_MODEL), fact_records(warehouse), RECORD)
