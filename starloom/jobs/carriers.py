"""One master record per carrier, and how the permitted fleet is shared among carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.normalize import normalize_tax_id
from starloom.jobs.fleet import carrier_rows, rows_by_vehicle
from starloom.jobs.identity import company_clusters
from starloom.jobs.permits import star
from starloom.plans.freight import FREIGHT_MODEL
from starloom.session import scratch_path, ship_package
from starloom.sinks.staging import stage


def merge_carriers(companies: DataFrame, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The master record of each carrier, and the fact with ``carrier_id`` in place of ``ID_EMPRESA``.

    A carrier is a group of company members that are the same company under respelled names or dirty
    tax ids. Its tax id and its name are the most frequent ones on the fact's rows, the smaller
    text on a tie.
    """
    per_member = fact.groupBy("ID_EMPRESA").agg(F.count("*").alias("rows"))
    clusters = stage(company_clusters(companies), "carriers").withColumnRenamed("cluster_id", "carrier_id")
    members = stage(companies.join(clusters, "ID_EMPRESA").join(per_member, "ID_EMPRESA", "left").select(
        "carrier_id", "RUC", "RAZON_SOCIAL", F.coalesce("rows", F.lit(0)).alias("rows")), "carrier_members")
    values = members.select("carrier_id", "rows", F.explode(F.array(
        F.struct(F.lit("RUC").alias("kind"), normalize_tax_id(F.col("RUC")).alias("value")),
        F.struct(F.lit("RAZON_SOCIAL").alias("kind"), F.col("RAZON_SOCIAL").alias("value")))).alias("v")).select(
        "carrier_id", "rows", "v.*").where("value is not null")
    counted = values.groupBy("carrier_id", "kind", "value").agg(F.sum("rows").alias("n"))
    first = F.struct((-F.col("n")).alias("n"), "value")
    chosen = counted.groupBy("carrier_id").agg(
        *[F.min(F.when(F.col("kind") == k, first))["value"].alias(k) for k in ("RUC", "RAZON_SOCIAL")])
    sizes = members.groupBy("carrier_id").agg(F.count("*").alias("members"), F.sum("rows").alias("sheet_rows"))
    master = sizes.join(chosen, "carrier_id", "left").select("carrier_id", "RUC", "RAZON_SOCIAL", "members", "sheet_rows")
    columns = ["carrier_id" if c == "ID_EMPRESA" else c for c in fact.columns]
    return master, fact.join(clusters, "ID_EMPRESA", "left").select(*columns)


def carrier_master(spark: SparkSession, folder: str) -> DataFrame:
    """One master record per carrier. The fact that points at them is written beside the staged star."""
    ship_package(spark)
    tables = star(spark, folder)
    master, fact = merge_carriers(tables["DIM_EMPRESA"].frame, tables[FREIGHT_MODEL.fact_name].frame)
    fact.write.parquet(scratch_path(spark, "fact_by_carrier"))
    return master


def freight_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cut date and vehicle class: vehicles, carriers, payload, mean age and the largest carrier's share.

    A vehicle is a chassis number, counted once per cut date with the values of its first row there; a
    row without one counts as a vehicle of its own."""
    rows = carrier_rows(spark, folder, ("FECHA_CORTE", "N_CHASIS", "CLASE", "CARGA_UTIL", "ANIO_FAB")).where("FECHA_CORTE is not null")
    vehicles = rows_by_vehicle(rows).groupBy("FECHA_CORTE", "N_CHASIS", "own").agg(
        F.min(F.struct("row_id", "CLASE", "carrier_id", "CARGA_UTIL", "ANIO_FAB")).alias("first")).select("FECHA_CORTE", "first.*")
    age = F.year("FECHA_CORTE") - F.col("ANIO_FAB")
    # Summed per carrier first, so that no task sees all vehicles of a large class.
    fleets = vehicles.groupBy("FECHA_CORTE", "CLASE", "carrier_id").agg(
        F.count("*").alias("n"), F.sum("CARGA_UTIL").alias("payload"), F.sum(age).alias("age"), F.count(age).alias("aged"))
    return fleets.groupBy("FECHA_CORTE", "CLASE").agg(
        F.sum("n").alias("vehicles"), F.count("*").alias("carriers"), F.coalesce(F.sum("payload"), F.lit(0.0)).alias("payload"),
        F.try_divide(F.sum("age"), F.sum("aged")).cast("double").alias("mean_age"),
        (F.max("n") / F.sum("n")).alias("top_share"))
