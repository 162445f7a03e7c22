"""Fuel imputation: held-out accuracy on rows whose fuel is hidden, and the rows it covers."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.jobs import fuel, permits
from starloom.operators.impute import predict_backoff


def test_held_out_accuracy(spark, data_root):
    clean = permits.clean_rows(spark, str(data_root / "sf0.01"))
    known = clean.where(F.col("COMBUSTIBLE").isNotNull() & fuel.motorised(clean))
    held_out = F.abs(F.xxhash64("row_id")) % 5 == 0
    train = clean.where(~held_out | F.col("COMBUSTIBLE").isNull())
    model = fuel.fit_fuel_model(train)
    test = known.where(held_out)
    scored = predict_backoff(test.select("row_id", "PLACA", "N_CHASIS", "MARCA", "CLASE", "N_EJES",
                                         "COMBUSTIBLE"), model, "proposed")
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("proposed") == fuel.fuel_label(F.col("COMBUSTIBLE"))).alias("hit")).first()
    assert stats.n > 100
    assert stats.hit / stats.n >= 0.9, stats


def test_every_motorised_row_without_fuel_gets_a_proposal(spark, data_root):
    path = str(data_root / "odd")
    clean = permits.clean_rows(spark, path)
    expected = clean.where(F.col("COMBUSTIBLE").isNull() & F.col("N_MOTOR").isNotNull()).count()
    out = fuel.impute_missing_fuel(spark, path)
    assert out.count() == expected
    assert out.where(F.col("proposed_fuel").isNull()).count() == 0


def test_unseen_vehicles_get_no_worse_than_the_commonest_fuel(spark, data_root):
    known = permits.clean_rows(spark, str(data_root / "sf0.01")).where("COMBUSTIBLE is not null and N_MOTOR is not null and PLACA is not null")
    held_out = F.pmod(F.xxhash64("PLACA"), F.lit(5)) == 0
    scored = predict_backoff(known.where(held_out), fuel.fit_fuel_model(known.where(~held_out)))
    truth = scored.select("proposed", fuel.fuel_label(F.col("COMBUSTIBLE")).alias("fuel")).toPandas()
    assert len(truth) > 100
    assert (truth.proposed == truth.fuel).mean() >= (truth.fuel == truth.fuel.mode()[0]).mean() - 0.002


def test_fuel_follows_the_class_where_it_tells(spark):
    # Made-up vehicles: tractors burn gas, all others diesel; one make has a single odd vehicle with many rows.
    rows = [(i, f"P{i}", None, "A", "TRACTOR" if i % 3 == 0 else "VAN", 2, "GAS" if i % 3 == 0 else "DIESEL") for i in range(60)]
    rows += [(100 + i, "ODD", None, "B", "VAN", 2, "GAS") for i in range(30)]
    schema = "row_id long, PLACA string, N_CHASIS string, MARCA string, CLASE string, N_EJES long, COMBUSTIBLE string"
    model = fuel.fit_fuel_model(spark.createDataFrame(rows, schema))
    new = spark.createDataFrame([(1, "X", None, "A", "TRACTOR", 2, None), (2, "Y", None, "B", "VAN", 2, None),
                                 (3, "ODD", None, "B", "VAN", 2, None), (4, None, None, "C", "TRACTOR", None, None)], schema)
    assert {r.row_id: r.proposed for r in predict_backoff(new, model).collect()} == {1: "GAS", 2: "DIESEL", 3: "GAS", 4: "GAS"}
