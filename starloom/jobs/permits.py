"""Jobs over a folder holding the ``permit_rows`` extract: cleaning steps, the five
dimensions, the fact, the lookups and the quality findings.

Each job takes ``(spark, folder)`` and returns a DataFrame over the whole table. Results
that feed several consumers (dimension members, the star tables) are computed once into
staged tables in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import (
    cast_nullable_int,
    date_parts,
    format_date,
    null_missing_text,
    null_sentinel,
    parse_date,
)
from starloom.operators.dedup import distinct_members, keep_first
from starloom.operators.keys import surrogate_keys
from starloom.operators.lookup import lookup_attributes, lookup_key, may_broadcast
from starloom.operators.quality import (
    approx_distinct_counts,
    exact_repeats,
    null_audit,
    star_integrity,
)
from starloom.plans import freight
from starloom.plans.freight import FREIGHT_MODEL
from starloom.plans.model import DimensionSpec
from starloom.plans.etl import stage_star, staged_null_audit
from starloom.plans.star import build_dimension, clean_extract, rename_raw_columns
from starloom.session import scratch_path
from starloom.sinks.staging import StagedTable, stage_table
from starloom.sources.tables import read_table

RAW_DATE_COLUMNS = {"fecha_resolucion": "FECHA_RESOLUCION", "vigencia_hasta": "VIGENCIA_HASTA",
                    "fecha_de_corte": "FECHA_CORTE"}
RAW_INTEGER_COLUMNS = {"anio_fab": "ANIO_FAB", "n_ejes": "N_EJES", "n_asientos": "N_ASIENTOS",
                       "n_llantas": "N_LLANTAS"}


def permit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's sheet rows."""
    return read_table(spark, folder, "permit_rows")


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The extract cleaned and typed (see :func:`starloom.plans.star.clean_extract`)."""
    return clean_extract(permit_rows(spark, folder), FREIGHT_MODEL)


# --- cleaning steps ------------------------------------------------------------------

def clean_permit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, renamed permit rows (missing tokens, NaN, sentinel to null; dates; integers)."""
    return clean_rows(spark, folder)


def rename_raw_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows under their clean names, values unchanged."""
    return rename_raw_columns(permit_rows(spark, folder), FREIGHT_MODEL)


def null_expiry_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """The raw valid-until text with the no-expiry sentinel replaced by null."""
    raw = permit_rows(spark, folder)
    sentinel = null_sentinel("vigencia_hasta", (freight.NO_EXPIRY_SENTINEL,),
                             raw.schema["vigencia_hasta"].dataType)
    return raw.select("row_id", sentinel.alias("VIGENCIA_HASTA"))


def parse_permit_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The three raw date cells parsed leniently (the sentinel is not removed here)."""
    raw = permit_rows(spark, folder)
    return raw.select("row_id", *[
        parse_date(raw_name, raw.schema[raw_name].dataType).alias(clean)
        for raw_name, clean in RAW_DATE_COLUMNS.items()
    ])


def format_permit_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned dates as yyyy-MM-dd text, nulls kept."""
    clean = clean_rows(spark, folder)
    return clean.select("row_id", *[format_date(c).alias(c) for c in freight.DATE_COLUMNS])


def cast_permit_integers(spark: SparkSession, folder: str) -> DataFrame:
    """The four whole-number attributes as bigint; a fraction fails the job."""
    raw = permit_rows(spark, folder)
    return raw.select("row_id", *[
        cast_nullable_int(raw_name, clean).alias(clean)
        for raw_name, clean in RAW_INTEGER_COLUMNS.items()
    ])


def snapshot_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Year and month of each row's cut date."""
    clean = clean_rows(spark, folder)
    year, month = date_parts("FECHA_CORTE")
    return clean.select("row_id", year.alias("ANIO"), month.alias("MES"))


# --- dimensions and fact -------------------------------------------------------------

def _dimension(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    return build_dimension(clean_rows(spark, folder), spec)


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """One member per distinct (RUC, RAZON_SOCIAL), keyed by first appearance."""
    return _dimension(spark, folder, freight.DIM_EMPRESA)


def dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """One member per plate, attributes taken whole from the plate's first row."""
    return _dimension(spark, folder, freight.DIM_VEHICULO)


def dim_specs(spark: SparkSession, folder: str) -> DataFrame:
    """One member per distinct combination of the spec columns present."""
    return _dimension(spark, folder, freight.DIM_CARACTERISTICAS_TECNICAS)


def dim_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """One member per distinct non-null fuel text."""
    return _dimension(spark, folder, freight.DIM_COMBUSTIBLE)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """One member per observed date triple, with the cut date's year and month."""
    return _dimension(spark, folder, freight.DIM_TIEMPO)


def star(spark: SparkSession, folder: str) -> dict[str, StagedTable]:
    """The six star tables, each computed once into the shared scratch folder."""
    return stage_star(spark, permit_rows(spark, folder), FREIGHT_MODEL)


def fact_vehicle_permit(spark: SparkSession, folder: str) -> DataFrame:
    """Each permit row with its natural keys swapped for the five surrogate keys."""
    return star(spark, folder)[FREIGHT_MODEL.fact_name].frame


def fact_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of each fact column that has nulls (counted while the fact was written)."""
    return staged_null_audit(spark, star(spark, folder)[FREIGHT_MODEL.fact_name])


def star_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read (SOURCE) and rows in each of the six star tables."""
    staged = star(spark, folder)
    source = permit_rows(spark, folder).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit("SOURCE").alias("table_name"), "rows")
    written = spark.createDataFrame([(n, t.rows) for n, t in staged.items()], "table_name string, rows bigint")
    return source.unionByName(written)


def star_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dense unique keys, unique natural keys and resolving fact keys, per dimension."""
    staged = star(spark, folder)
    dims = {n: t.frame for n, t in staged.items()}
    return star_integrity(dims, FREIGHT_MODEL.dimensions, dims[FREIGHT_MODEL.fact_name])


def fact_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined back to its dimensions: each row's natural keys recovered."""
    staged = star(spark, folder)
    out = staged[FREIGHT_MODEL.fact_name].frame
    for name, cols in freight.NATURAL_KEYS.items():
        spec = FREIGHT_MODEL.dimension(name)
        dim = staged[name].frame.select(spec.id_col, *cols)
        if may_broadcast(staged[name].rows, staged[name].frame.schema):
            dim = F.broadcast(dim)
        out = out.join(dim, spec.id_col, "left")
    return out.select("RUC", "RAZON_SOCIAL", "PLACA", "COMBUSTIBLE", "FECHA_RESOLUCION",
                      "VIGENCIA_HASTA", "FECHA_CORTE", "PERMISO_OPER")


# --- lookups -------------------------------------------------------------------------

def _measured_dimension(clean: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, bool]:
    """The dimension staged once, and whether its measured size allows a broadcast."""
    staged = stage_table(build_dimension(clean, spec), spec.name)
    return staged.frame, may_broadcast(staged.rows, staged.frame.schema)


def _lookup(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    clean = clean_rows(spark, folder)
    dim, small = _measured_dimension(clean, spec)
    key = list(spec.present_key(clean.columns))
    rows = clean.select("row_id", *key)
    return lookup_key(rows, dim, key, spec.id_col, small).select("row_id", spec.id_col)


def lookup_company_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's company key, matched null-safely on tax id and name."""
    return _lookup(spark, folder, freight.DIM_EMPRESA)


def lookup_specs_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's specs key, matched null-safely on the spec columns."""
    return _lookup(spark, folder, freight.DIM_CARACTERISTICAS_TECNICAS)


def lookup_fuel_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's fuel key; a row without fuel keeps a null key."""
    return _lookup(spark, folder, freight.DIM_COMBUSTIBLE)


def lookup_time_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's time key, matched null-safely on the three dates."""
    return _lookup(spark, folder, freight.DIM_TIEMPO)


def lookup_vehicle_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle key and the member's ANIO_FAB and MARCA beside the row's own."""
    clean = clean_rows(spark, folder)
    dim, small = _measured_dimension(clean, freight.DIM_VEHICULO)
    rows = clean.select("row_id", "PLACA", "ANIO_FAB", "MARCA")
    member = dim.select("PLACA", "ID_VEHICULO", "ANIO_FAB", "MARCA")
    return lookup_attributes(rows, member, ["PLACA"], "_y", small).select(
        "row_id", "ID_VEHICULO", "ANIO_FAB", "MARCA", "ANIO_FAB_y", "MARCA_y")


# --- deduplication building blocks ---------------------------------------------------

def distinct_make_class(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (MARCA, CLASE) pairs with the row that first shows each."""
    return distinct_members(clean_rows(spark, folder), ["MARCA", "CLASE"])


def first_row_per_chassis(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest whole row of each chassis number."""
    kept = keep_first(clean_rows(spark, folder), ["N_CHASIS"], ["PLACA", "RUC", "ANIO_FAB", "MARCA"],
                      first_col="row_id")
    return kept.select("N_CHASIS", "row_id", "PLACA", "RUC", "ANIO_FAB", "MARCA")


def chassis_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free keys for chassis numbers in order of first appearance."""
    members = distinct_members(clean_rows(spark, folder), ["N_CHASIS"])
    return surrogate_keys(members, "chassis_key", "first_row").select(
        "chassis_key", "N_CHASIS", "first_row")


# --- data-quality findings -----------------------------------------------------------

def company_respellings(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids seen under two or more company names, with the sorted names."""
    pairs = (clean_rows(spark, folder)
             .where(F.col("RUC").isNotNull() & F.col("RAZON_SOCIAL").isNotNull())
             .select("RUC", "RAZON_SOCIAL").distinct())
    return (pairs.groupBy("RUC")
            .agg(F.sort_array(F.collect_list("RAZON_SOCIAL")).alias("spellings"))
            .where(F.size("spellings") >= 2)
            .select("RUC", F.size("spellings").cast("long").alias("n_spellings"), "spellings"))


def plate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plates whose rows carry more than one vehicle attribute tuple."""
    attrs = ["ANIO_FAB", "N_CHASIS", "N_MOTOR", "MARCA", "SERVICIO", "CLASE"]
    clean = clean_rows(spark, folder).where(F.col("PLACA").isNotNull())
    variants = clean.groupBy("PLACA", *attrs).agg(
        F.min("row_id").alias("fr"), F.count(F.lit(1)).alias("n"))
    per_plate = variants.groupBy("PLACA").agg(
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.sum("n").alias("total"),
        F.min(F.struct("fr", "n")).alias("first"),
    )
    return per_plate.where(F.col("variants") >= 2).select(
        "PLACA", "variants", F.col("first.fr").alias("first_row"),
        (F.col("total") - F.col("first.n")).cast("long").alias("dropped_rows"))


def repeated_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows repeated in every sheet column (the fact keeps each copy)."""
    raw = permit_rows(spark, folder)
    sheet = [c for c in raw.columns if c not in ("row_id", "source_file")]
    return exact_repeats(raw, sheet, "row_id")


def bad_date_cell_rows(raw: DataFrame) -> DataFrame:
    """Date cells that hold something yet parse to null: ``(row_id, column_name, raw_value)``."""
    cells = []
    for raw_name in RAW_DATE_COLUMNS:
        dtype = raw.schema[raw_name].dataType
        value = null_missing_text(raw_name) if dtype.typeName() == "string" else F.col(raw_name)
        if raw_name == "vigencia_hasta":
            value = null_sentinel(value, (freight.NO_EXPIRY_SENTINEL,), dtype)
        bad = value.isNotNull() & parse_date(value, dtype).isNull()
        cells.append(F.when(bad, F.struct(F.lit(raw_name).alias("column_name"),
                                          F.col(raw_name).cast("string").alias("raw_value"))))
    exploded = raw.select("row_id", F.explode(F.array_compact(F.array(*cells))).alias("c"))
    return exploded.select("row_id", "c.column_name", "c.raw_value")


def bad_date_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparseable date cells to their own table and return that table."""
    target = scratch_path(spark, "bad_date_cells")
    bad_date_cell_rows(permit_rows(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def extract_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every cleaned column, zeros included."""
    clean = clean_rows(spark, folder)
    return null_audit(clean, [c for c in clean.columns if c != "row_id"], only_positive=False)


def approx_dimension_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of each dimension's member count, from one scan."""
    clean = clean_rows(spark, folder)
    keys = {
        spec.name: (list(spec.present_key(clean.columns)), not spec.drop_null)
        for spec in FREIGHT_MODEL.dimensions
    }
    return approx_distinct_counts(clean, keys)
