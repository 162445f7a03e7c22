"""Propose a fuel for motorised permit rows that lack one, learned from rows that have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.permits import clean_rows
from starloom.operators.impute import BackoffModel, fit_backoff, predict_backoff

# Evidence levels, most specific first: the vehicle's own rows, then ever coarser
# groups of vehicle attributes, then all rows.
FUEL_LEVELS = (
    ("plate", ("PLACA",)),
    ("chassis", ("N_CHASIS",)),
    ("make_class_axles", ("MARCA", "CLASE", "N_EJES")),
    ("make_class", ("MARCA", "CLASE")),
    ("class", ("CLASE",)),
    ("all", ()),
)
# Groups of other vehicles: they answer only where their fuel is clear.
SHARED_LEVELS = ("make_class_axles", "make_class", "class")


def fuel_label(col):
    """Fuel text as a label: case and outer spaces do not make another fuel."""
    return F.upper(F.trim(col))


def motorised(df: DataFrame) -> F.Column:
    """A row describes a vehicle with an engine (trailers have no engine number)."""
    return F.col("N_MOTOR").isNotNull()


def fit_fuel_model(clean: DataFrame) -> BackoffModel:
    """Most frequent fuel per evidence level, learned from the rows that state one."""
    train = clean.where(F.col("COMBUSTIBLE").isNotNull()).withColumn("FUEL", fuel_label(F.col("COMBUSTIBLE")))
    vehicle = F.coalesce(F.concat(F.lit("P"), "PLACA"), F.concat(F.lit("R"), F.col("row_id").cast("string")))
    return fit_backoff(train, "FUEL", FUEL_LEVELS, clear=SHARED_LEVELS, subject=vehicle)


def propose_missing_fuel(clean: DataFrame) -> DataFrame:
    """Motorised rows without fuel, with the proposed fuel and the evidence behind it."""
    model = fit_fuel_model(clean)
    missing = clean.where(F.col("COMBUSTIBLE").isNull() & motorised(clean)).select(
        "row_id", "PLACA", "N_CHASIS", "MARCA", "CLASE", "N_EJES")
    return predict_backoff(missing, model, "proposed_fuel").select(
        "row_id", "PLACA", "MARCA", "CLASE", "proposed_fuel", "level", "share", "support")


def impute_missing_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed fuel for every motorised permit row of ``folder`` that has none."""
    return propose_missing_fuel(clean_rows(spark, folder))
