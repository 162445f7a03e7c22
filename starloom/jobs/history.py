"""How vehicles have changed over the monthly extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.permits import clean_rows
from starloom.operators.dependencies import minimal_determinants
from starloom.operators.history import attribute_history
from starloom.plans import freight


def vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each plate's attributes with its dates; the vehicle dimension keeps the first only."""
    attributes = [a for a in freight.DIM_VEHICULO.attributes if a != "PLACA"]
    return attribute_history(clean_rows(spark, folder), "PLACA", "FECHA_CORTE", attributes)


def vehicle_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Which vehicle attributes determine which others in at least 95% of all rows, to choose the vehicle
    dimension's key from the data."""
    return minimal_determinants(clean_rows(spark, folder), freight.DIM_VEHICULO.attributes)
