"""Reading the input tables of a folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of ``folder`` is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))
