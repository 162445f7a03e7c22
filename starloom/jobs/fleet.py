"""Fleets of carriers over time. A carrier is a group of company members that are the same
company under respelled names or dirty tax ids; a vehicle is a chassis number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.jobs.identity import company_clusters
from starloom.jobs.permits import clean_rows
from starloom.operators.lookup import lookup_key, may_broadcast
from starloom.plans import freight
from starloom.plans.star import build_dimension
from starloom.session import ship_package
from starloom.sinks.staging import stage, stage_table

EXPIRY_DAYS = 90
CARRIER_TASKS = 16  # tasks that share the rows of one company where companies are too many to broadcast


def carrier_rows(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned permit rows (their company and ``columns``, if given) with ``carrier_id``, the smallest company
    member of their carrier. One company may hold a large share of all rows, so no task sorts all rows of a company."""
    ship_package(spark)
    clean = clean_rows(spark, folder)
    companies = stage(build_dimension(clean, freight.DIM_EMPRESA), "companies")
    carriers = stage_table(companies.join(company_clusters(companies), "ID_EMPRESA").select(
        "RUC", "RAZON_SOCIAL", F.col("cluster_id").alias("carrier_id")), "carriers")
    rows = clean if columns is None else clean.select("row_id", "RUC", "RAZON_SOCIAL", *columns)
    return lookup_key(rows, carriers.frame, ["RUC", "RAZON_SOCIAL"],
                      "carrier_id", may_broadcast(carriers.rows, carriers.frame.schema), CARRIER_TASKS)


def dealt_out(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt out by ``columns`` over all shuffle partitions, which are not put together again.

    For groups that rarely have two rows: grouping before the exchange would hold nearly every row of a file
    split in memory and save nothing."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def rows_by_vehicle(rows: DataFrame, *also: str) -> DataFrame:
    """The rows dealt out by cut date, ``also`` and vehicle. ``own`` tells rows without chassis number apart."""
    own = F.when(F.col("N_CHASIS").isNull(), F.col("row_id"))
    return dealt_out(rows.withColumn("own", own), "FECHA_CORTE", *also, "N_CHASIS", "own")


def permits_expiring_soon(spark: SparkSession, folder: str) -> DataFrame:
    """Per cut date and carrier, the vehicles whose latest permit ends within 90 days.

    A row without chassis number counts as a vehicle of its own. Permits without expiry or
    with an unreadable date are never listed."""
    rows = carrier_rows(spark, folder, ("FECHA_CORTE", "VIGENCIA_HASTA", "N_CHASIS", "PLACA")).where(
        "FECHA_CORTE is not null and VIGENCIA_HASTA is not null")
    latest = F.max(F.struct("VIGENCIA_HASTA", (-F.col("row_id")).alias("first"), "RAZON_SOCIAL", "PLACA"))
    vehicles = rows_by_vehicle(rows, "carrier_id").groupBy("FECHA_CORTE", "carrier_id", "N_CHASIS", "own").agg(latest.alias("permit"))
    days = F.datediff("permit.VIGENCIA_HASTA", "FECHA_CORTE").cast("long")
    return vehicles.where(days.between(1, EXPIRY_DAYS)).select(
        (-F.col("permit.first")).alias("row_id"), "FECHA_CORTE", "carrier_id", "permit.RAZON_SOCIAL", "permit.PLACA",
        "N_CHASIS", "permit.VIGENCIA_HASTA", days.alias("days_left"))


def fleet_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and pair of consecutive cut dates: vehicles that joined, left and stayed."""
    listed = "FECHA_CORTE is not null and N_CHASIS is not null"
    fleet = dealt_out(carrier_rows(spark, folder, ("FECHA_CORTE", "N_CHASIS")).where(listed).select(
        "carrier_id", "N_CHASIS", F.col("FECHA_CORTE").alias("cut")), "carrier_id", "N_CHASIS").distinct()
    by_date, of_vehicle = Window.orderBy("cut"), Window.partitionBy("carrier_id", "N_CHASIS").orderBy("cut")
    dates = clean_rows(spark, folder).where(listed).select(F.col("FECHA_CORTE").alias("cut")).distinct().select(
        F.col("cut").alias("_cut"),  # calendar days: a few thousand at most
        F.lag("cut").over(by_date).alias("before"), F.lead("cut").over(by_date).alias("after"))
    seen = fleet.select("*", F.lag("cut").over(of_vehicle).alias("last"), F.lead("cut").over(of_vehicle).alias("next")).join(
        F.broadcast(dates), F.col("cut") == F.col("_cut"))
    was, stays = F.col("last").eqNullSafe(F.col("before")), F.col("next").eqNullSafe(F.col("after"))
    none = F.lit(False)
    pairs = F.array(*[F.struct(*[c.alias(n) for c, n in zip(pair, ("from_cut", "to_cut", "joined", "departed", "stayed"), strict=True)])
                      for pair in ((F.col("before"), F.col("cut"), ~was, none, was), (F.col("cut"), F.col("after"), none, ~stays, none))])
    return seen.select("carrier_id", F.inline(pairs)).where("from_cut is not null and to_cut is not null").groupBy(
        "carrier_id", "from_cut", "to_cut").agg(*[F.count_if(n).alias(n) for n in ("joined", "departed", "stayed")])


def fleet_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle class, the share of vehicles that stay in the fleet for more than so many cut dates.

    A Kaplan-Meier estimate: vehicles still listed at the latest cut date count for as long as they have been
    seen. Those listed at the earliest one are left out, because their start is unknown. Gaps end no stay."""
    rows = clean_rows(spark, folder).where("N_CHASIS is not null and FECHA_CORTE is not null")
    vehicles = stage(rows.groupBy("N_CHASIS").agg(F.min("FECHA_CORTE").alias("first"), F.max("FECHA_CORTE").alias("last"),
                                                  F.min(F.struct("row_id", "CLASE"))["CLASE"].alias("CLASE")), "stays")
    dates = rows.select("FECHA_CORTE").distinct().select(  # calendar days: a few thousand at most
        "FECHA_CORTE", F.row_number().over(Window.orderBy("FECHA_CORTE")).cast("long").alias("n"),
        F.lead("FECHA_CORTE").over(Window.orderBy("FECHA_CORTE")).isNull().alias("latest"))
    begins, ends = (F.broadcast(dates.select(F.col("FECHA_CORTE").alias(c), F.col("n").alias(f"{c}_n"), F.col("latest").alias(f"{c}_is_latest")))
                    for c in ("first", "last"))
    stays = vehicles.join(begins, "first").join(ends, "last").where("first_n > 1").groupBy(
        "CLASE", (F.col("last_n") - F.col("first_n") + 1).alias("cuts")).agg(
        F.count("*").alias("n"), F.count_if(~F.col("last_is_latest")).alias("departed"))
    every = stays.groupBy("CLASE").agg(F.max("cuts").alias("longest")).select(
        "CLASE", F.explode(F.sequence(F.lit(1).cast("long"), "longest")).alias("cuts"), F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("departed"))
    filled = stays.unionByName(every).groupBy("CLASE", "cuts").agg(F.sum("n").alias("n"), F.sum("departed").alias("departed"))
    by_cuts = Window.partitionBy("CLASE").orderBy("cuts")  # no more rows than cut dates
    at_risk = filled.withColumn("at_risk", F.sum("n").over(by_cuts.rowsBetween(0, Window.unboundedFollowing)))
    return at_risk.select("CLASE", "cuts", "at_risk", "departed", F.product(1 - F.col("departed") / F.col("at_risk")).over(
        by_cuts.rowsBetween(Window.unboundedPreceding, 0)).alias("share_staying"))
