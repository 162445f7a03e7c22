"""Identity resolution over the star's members: the same carrier under respelled names
or dirty tax ids, the same vehicle under plate variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.normalize import normalize_company_name, normalize_plate, normalize_tax_id
from starloom.jobs.permits import clean_rows
from starloom.operators.components import attribute_components
from starloom.operators.similarity import near_texts
from starloom.plans import freight
from starloom.plans.star import build_dimension
from starloom.session import ship_package


def company_clusters(companies: DataFrame) -> DataFrame:
    """``(ID_EMPRESA, cluster_id)``: members linked by equal normalised tax id or name."""
    ruc = normalize_tax_id(F.col("RUC"))
    name = normalize_company_name(F.col("RAZON_SOCIAL"))
    memberships = companies.select(
        F.col("ID_EMPRESA").alias("node"),
        F.explode(F.array(F.concat(F.lit("R:"), ruc), F.concat(F.lit("N:"), name))).alias("value"))
    comps = attribute_components(companies.select(F.col("ID_EMPRESA").alias("node")), memberships)
    return comps.select(F.col("node").alias("ID_EMPRESA"), F.col("component").alias("cluster_id"))


def vehicle_clusters(vehicles: DataFrame, clean: DataFrame) -> DataFrame:
    """``(ID_VEHICULO, cluster_id)`` for members with a plate: linked by equal normalised
    plates, or by a chassis number seen on rows of both plates."""
    members = vehicles.where(F.col("PLACA").isNotNull()).select("ID_VEHICULO", "PLACA")
    by_plate = members.select(F.col("ID_VEHICULO").alias("node"),
                              F.concat(F.lit("P:"), normalize_plate(F.col("PLACA"))).alias("value"))
    chassis = (clean.where(F.col("PLACA").isNotNull() & F.col("N_CHASIS").isNotNull())
               .select("PLACA", "N_CHASIS").distinct())
    by_chassis = chassis.join(members, "PLACA").select(
        F.col("ID_VEHICULO").alias("node"), F.concat(F.lit("C:"), F.col("N_CHASIS")).alias("value"))
    comps = attribute_components(members.select(F.col("ID_VEHICULO").alias("node")),
                                 by_plate.unionByName(by_chassis))
    return comps.select(F.col("node").alias("ID_VEHICULO"), F.col("component").alias("cluster_id"))


def company_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Company members grouped into carriers (smallest member id names the cluster)."""
    ship_package(spark)
    return company_clusters(build_dimension(clean_rows(spark, folder), freight.DIM_EMPRESA))


def vehicle_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle members with a plate grouped into physical vehicles."""
    clean = clean_rows(spark, folder)
    return vehicle_clusters(build_dimension(clean, freight.DIM_VEHICULO), clean)


def misspelt_names(names: DataFrame) -> DataFrame:
    """Pairs of company names one or two typing errors apart, to review before carriers are merged.

    ``names`` has a normalised ``name`` for each permit row."""
    pairs = near_texts(names.select(F.col("name").alias("text")))
    return pairs.select(F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "distance", "rows_a", "rows_b")
