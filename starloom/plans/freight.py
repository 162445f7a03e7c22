"""The freight-permit preset: road-freight vehicle permits into a five-dimension star.

The source is a monthly workbook extract, one row per vehicle permit. Readers name
each column by its header cell in lower case with spaces as underscores, so
``FECHA DE CORTE`` arrives as ``fecha_de_corte``.
"""

from __future__ import annotations

from starloom.functions.cleaning import date_parts
from starloom.plans.model import DerivedColumn, DimensionSpec, StarModel

ORDER_COL = "row_id"
SOURCE_FILE_COL = "source_file"

# Reader column name -> clean column name, for the headers whose clean name is not
# just their upper-case form (or that the warehouse names differently).
HEADER_RENAMES = {
    "fecha_resolucion": "FECHA_RESOLUCION",
    "vigencia_hasta": "VIGENCIA_HASTA",
    "fecha_de_corte": "FECHA_CORTE",
    "motivo_habilitac": "PERMISO_OPER",
    "tipo_servicio": "SERVICIO",
}

# Columns that keep their reader names.
SHEET_ROW_COL = "sheet_row"
PASSTHROUGH_COLUMNS = (ORDER_COL, SOURCE_FILE_COL, SHEET_ROW_COL)

# The "valid until" value meaning the permit never expires.
NO_EXPIRY_SENTINEL = 88881231

TEXT_COLUMNS = (
    "RUC", "RAZON_SOCIAL", "PLACA", "N_CHASIS", "N_MOTOR", "MARCA", "SERVICIO", "CLASE",
    "COMBUSTIBLE", "PERMISO_OPER",
)
DATE_COLUMNS = ("FECHA_RESOLUCION", "VIGENCIA_HASTA", "FECHA_CORTE")
INTEGER_COLUMNS = ("ANIO_FAB", "N_EJES", "N_ASIENTOS", "N_LLANTAS")
DOUBLE_COLUMNS = ("CARGA_UTIL", "P_SECO", "P_BRUTO", "LARGO", "ANCHO", "ALTO")
SPEC_COLUMNS = ("N_ASIENTOS", "N_LLANTAS", "CARGA_UTIL", "P_SECO", "P_BRUTO", "LARGO", "ANCHO", "ALTO")

# Columns the star build needs, in the order a missing-column report lists them.
REQUIRED_COLUMNS = (
    "RUC", "RAZON_SOCIAL", "PLACA", "ANIO_FAB", "N_CHASIS", "N_MOTOR", "MARCA", "SERVICIO",
    "CLASE", "COMBUSTIBLE", "FECHA_RESOLUCION", "VIGENCIA_HASTA", "FECHA_CORTE", "N_ASIENTOS",
    "N_LLANTAS", "CARGA_UTIL", "P_SECO", "P_BRUTO", "LARGO", "ANCHO", "ALTO", "PERMISO_OPER",
)

# Column order of the cleaned extract (the reader's order, source file dropped).
CLEAN_COLUMNS = (
    ORDER_COL, "RUC", "RAZON_SOCIAL", "PLACA", "ANIO_FAB", "N_CHASIS", "N_MOTOR", "MARCA",
    "SERVICIO", "CLASE", "COMBUSTIBLE", "FECHA_RESOLUCION", "VIGENCIA_HASTA", "FECHA_CORTE",
    "N_EJES", "N_ASIENTOS", "N_LLANTAS", "CARGA_UTIL", "P_SECO", "P_BRUTO", "LARGO", "ANCHO",
    "ALTO", "PERMISO_OPER",
)


def clean_name(reader_name: str) -> str:
    """Clean column name for a reader column name (renames are applied once, never chained)."""
    if reader_name in PASSTHROUGH_COLUMNS:
        return reader_name
    return HEADER_RENAMES.get(reader_name, reader_name.upper())


def header_to_reader_name(header_cell: str) -> str:
    """How a reader names the column of a header cell: lower case, spaces as underscores."""
    return header_cell.lower().replace(" ", "_")


DIM_EMPRESA = DimensionSpec(
    name="DIM_EMPRESA", id_col="ID_EMPRESA", attributes=("RUC", "RAZON_SOCIAL"),
)
DIM_VEHICULO = DimensionSpec(
    name="DIM_VEHICULO", id_col="ID_VEHICULO",
    attributes=("PLACA", "ANIO_FAB", "N_CHASIS", "N_MOTOR", "MARCA", "SERVICIO", "CLASE"),
    key=("PLACA",),
)
DIM_CARACTERISTICAS_TECNICAS = DimensionSpec(
    name="DIM_CARACTERISTICAS_TECNICAS", id_col="ID_CARACTERISTICAS_TECNICAS",
    attributes=SPEC_COLUMNS, optional=True,
)
DIM_COMBUSTIBLE = DimensionSpec(
    name="DIM_COMBUSTIBLE", id_col="ID_COMBUSTIBLE", attributes=("COMBUSTIBLE",), drop_null=True,
)
DIM_TIEMPO = DimensionSpec(
    name="DIM_TIEMPO", id_col="ID_TIEMPO",
    attributes=("FECHA_RESOLUCION", "VIGENCIA_HASTA", "FECHA_CORTE"),
    derived=(
        DerivedColumn("ANIO", "FECHA_CORTE", lambda c: date_parts(c)[0]),
        DerivedColumn("MES", "FECHA_CORTE", lambda c: date_parts(c)[1]),
    ),
)

FACT_NAME = "HECHO_VEHICULO_CARGA"
FACT_KEYS = ("ID_TIEMPO", "ID_EMPRESA", "ID_VEHICULO", "ID_CARACTERISTICAS_TECNICAS", "ID_COMBUSTIBLE")

FREIGHT_MODEL = StarModel(
    clean_name=clean_name,
    order_col=ORDER_COL,
    text_columns=TEXT_COLUMNS,
    date_columns=DATE_COLUMNS,
    integer_columns=INTEGER_COLUMNS,
    double_columns=DOUBLE_COLUMNS,
    sentinels={"VIGENCIA_HASTA": (NO_EXPIRY_SENTINEL,)},
    drop_columns=(SOURCE_FILE_COL, SHEET_ROW_COL),
    required=tuple(c for c in REQUIRED_COLUMNS if c not in SPEC_COLUMNS),
    # Load order: the five dimensions, then the fact.
    dimensions=(DIM_EMPRESA, DIM_VEHICULO, DIM_CARACTERISTICAS_TECNICAS, DIM_COMBUSTIBLE, DIM_TIEMPO),
    fact_name=FACT_NAME,
    fact_keys=FACT_KEYS,
    fact_attributes=("PERMISO_OPER",),
)

# What identifies a fact row's members in words: the columns read back through each dimension key.
NATURAL_KEYS = {
    "DIM_EMPRESA": ("RUC", "RAZON_SOCIAL"),
    "DIM_VEHICULO": ("PLACA",),
    "DIM_COMBUSTIBLE": ("COMBUSTIBLE",),
    "DIM_TIEMPO": ("FECHA_RESOLUCION", "VIGENCIA_HASTA", "FECHA_CORTE"),
}
