"""Questions answered from the built star and the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import null_missing_text, parse_date
from starloom.jobs.permits import star
from starloom.operators.lookup import may_broadcast
from starloom.plans.freight import FREIGHT_MODEL
from starloom.sources.tables import read_table

# A file is late when it lands more than this many days after its cut date.
LATE_AFTER_DAYS = 31


def fleet_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and cut month: distinct vehicles and permit rows, from the fact and
    the time dimension. Counting distinct vehicles is planned as a two-level
    aggregation, so a carrier with a large share of rows is combined on the map side."""
    staged = star(spark, folder)
    fact = staged[FREIGHT_MODEL.fact_name].frame
    time = staged["DIM_TIEMPO"]
    months = time.frame.select("ID_TIEMPO", "ANIO", "MES")
    if may_broadcast(time.rows, months.schema):
        months = F.broadcast(months)
    return (fact.join(months, "ID_TIEMPO", "left")
            .groupBy("ID_EMPRESA", "ANIO", "MES")
            .agg(F.countDistinct("ID_VEHICULO").cast("long").alias("vehicles"),
                 F.count(F.lit(1)).cast("long").alias("permit_rows")))


def late_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose landing came more than a month after the cut date of their rows."""
    rows = read_table(spark, folder, "permit_rows")
    cut = (rows.select("source_file", parse_date(null_missing_text("fecha_de_corte"),
                                                 rows.schema["fecha_de_corte"].dataType).alias("cut"))
           .groupBy("source_file").agg(F.max("cut").alias("cut_date")))
    files = read_table(spark, folder, "extract_files").select("file_path", "modified_at")
    joined = files.join(cut, F.col("file_path") == F.col("source_file"))
    days = F.datediff(F.to_date("modified_at"), F.col("cut_date")).cast("long")
    return (joined.select("file_path", "modified_at", "cut_date", days.alias("days_late"))
            .where(F.col("days_late") > LATE_AFTER_DAYS))
