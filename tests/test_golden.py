"""A seven-row extract with every output worked out by hand, and the edge cases of cleaning.

All rows are made up for the test: tax ids, names, plates and dates are invented.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from starloom.operators.columns import MissingColumnsError, rename_columns
from starloom.plans.etl import stage_star
from starloom.plans.star import build_star, clean_extract

COLUMNS = ("row_id long, ruc string, razon_social string, placa string, anio_fab double, n_chasis string, "
           "n_motor string, marca string, tipo_servicio string, clase string, combustible string, "
           "fecha_resolucion long, vigencia_hasta long, fecha_de_corte long, n_ejes double, n_asientos double, "
           "n_llantas double, carga_util double, p_seco double, p_bruto double, largo double, ancho double, "
           "alto double, motivo_habilitac string")
N = None
ROWS = [
    (1, "20100000002", "SUR SAC", "B2B-200", 2018.0, "CH2", N, "VOLVO", "CARGA", "REMOLCADOR", "DIESEL",
     20230115, 20280115, 20241231, 3.0, 2.0, 10.0, 17.5, 8.5, 26.0, 7.2, 2.6, 3.9, "NUEVO"),
    (2, "20100000001", "ANDES SA", "A1A-100", 2015.0, "CH1", N, "RANDON", "CARGA", "SEMIRREMOLQUE", N,
     20230301, 88881231, 20241231, 3.0, N, 12.0, 30.0, 7.0, 37.0, 13.5, 2.6, N, "NUEVO"),
    (3, "20100000002", "SUR SAC", "B2B-200", 2019.0, "CH2", "M2", "SCANIA", "CARGA", "REMOLCADOR", "GNV",
     20230115, 20280115, 20241231, 2.0, 2.0, 10.0, 17.5, 8.5, 26.0, 7.2, 2.6, 3.9, "RENOVACION"),
    (4, "20100000001", "ANDES S.A.", "C3C-300", 2020.0, "CH3", N, "RANDON", "CARGA", "SEMIRREMOLQUE", N,
     20230301, N, 20241231, 3.0, N, 12.0, 30.0, 7.0, 37.0, 13.5, 2.6, N, N),
    (5, N, "SIN RUC", N, 2010.0, "CH4", "M4", "HINO", "CARGA", "CAMION", "DIESEL",
     20230230, 20250630, N, 2.0, 3.0, 6.0, 5.0, 3.5, 8.5, 6.0, 2.2, 2.8, "NUEVO"),
    (6, N, "SIN RUC", N, 2011.0, "CH5", "M5", "ISUZU", "CARGA", "CAMION", "BIODIESEL",
     20230230, 20250630, N, 2.0, 3.0, 6.0, 5.0, 3.5, 8.5, 6.0, 2.2, 2.8, "NUEVO"),
    (7, "20100000002", "SUR SAC", "B2B-200", 2018.0, "CH2", N, "VOLVO", "CARGA", "REMOLCADOR", "DIESEL",
     20230115, 20280115, 20241231, 3.0, 2.0, 10.0, 17.5, 8.5, 26.0, 7.2, 2.6, 3.9, "NUEVO"),
]
D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    raw = spark.createDataFrame(ROWS, COLUMNS)
    return {name: t.frame for name, t in stage_star(spark, raw).items()}


def rows_of(df):
    return [tuple(r) for r in df.orderBy(df.columns[0]).collect()]


def test_company(star):
    assert rows_of(star["DIM_EMPRESA"]) == [
        (1, "20100000002", "SUR SAC"), (2, "20100000001", "ANDES SA"),
        (3, "20100000001", "ANDES S.A."), (4, None, "SIN RUC")]


def test_vehicle(star):
    assert rows_of(star["DIM_VEHICULO"]) == [
        (1, "B2B-200", 2018, "CH2", None, "VOLVO", "CARGA", "REMOLCADOR"),
        (2, "A1A-100", 2015, "CH1", None, "RANDON", "CARGA", "SEMIRREMOLQUE"),
        (3, "C3C-300", 2020, "CH3", None, "RANDON", "CARGA", "SEMIRREMOLQUE"),
        (4, None, 2010, "CH4", "M4", "HINO", "CARGA", "CAMION")]


def test_specs(star):
    assert rows_of(star["DIM_CARACTERISTICAS_TECNICAS"]) == [
        (1, 2, 10, 17.5, 8.5, 26.0, 7.2, 2.6, 3.9),
        (2, None, 12, 30.0, 7.0, 37.0, 13.5, 2.6, None),
        (3, 3, 6, 5.0, 3.5, 8.5, 6.0, 2.2, 2.8)]


def test_fuel(star):
    assert rows_of(star["DIM_COMBUSTIBLE"]) == [(1, "DIESEL"), (2, "GNV"), (3, "BIODIESEL")]


def test_time(star):
    assert rows_of(star["DIM_TIEMPO"]) == [
        (1, D(2023, 1, 15), D(2028, 1, 15), D(2024, 12, 31), 2024, 12),
        (2, D(2023, 3, 1), None, D(2024, 12, 31), 2024, 12),
        (3, None, D(2025, 6, 30), None, None, None)]


def test_fact(star):
    got = sorted(tuple(r) for r in star["HECHO_VEHICULO_CARGA"].collect())
    assert got == sorted([
        (1, 1, 1, 1, 1, "NUEVO"), (2, 2, 2, 2, None, "NUEVO"), (1, 1, 1, 1, 2, "RENOVACION"),
        (2, 3, 3, 2, None, None), (3, 4, 4, 3, 1, "NUEVO"), (3, 4, 4, 3, 3, "NUEVO"),
        (1, 1, 1, 1, 1, "NUEVO")])


def test_repartitioned_input_gives_the_same_star(spark, star):
    raw = spark.createDataFrame(ROWS, COLUMNS).repartition(5)
    again = {name: t.frame for name, t in stage_star(spark, raw).items()}
    for name in star:
        assert sorted(map(tuple, again[name].collect()), key=repr) == sorted(map(tuple, star[name].collect()), key=repr)


def test_renames_are_simultaneous_and_exact(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, x long, A long")
    out = rename_columns(df, {"a": "x", "x": "y", "missing": "z"})
    assert out.columns == ["x", "y", "A"]
    assert out.first() == (1, 2, 3)


@pytest.mark.parametrize("value", ["88881231", "88881231.0"])
def test_sentinel_text_is_null(spark, value):
    raw = spark.createDataFrame([r[:12] + (value,) + r[13:] for r in ROWS[:1]],
                                COLUMNS.replace("vigencia_hasta long", "vigencia_hasta string"))
    assert clean_extract(raw).first().VIGENCIA_HASTA is None


@pytest.mark.parametrize("value", [88881231, 88881231.0])
def test_sentinel_number_is_null(spark, value):
    kind = "long" if isinstance(value, int) else "double"
    raw = spark.createDataFrame([r[:12] + (value,) + r[13:] for r in ROWS[:1]],
                                COLUMNS.replace("vigencia_hasta long", f"vigencia_hasta {kind}"))
    assert clean_extract(raw).first().VIGENCIA_HASTA is None


@pytest.mark.parametrize("text, expected", [
    ("20230115", D(2023, 1, 15)), ("20230115.0", D(2023, 1, 15)), ("2023-01-15", D(2023, 1, 15)),
    ("2023-01-15 10:00:00", D(2023, 1, 15)), ("1/15/2023", D(2023, 1, 15)), ("20230230", None),
    ("20231340", None), ("abc", None), ("N/A", None), ("", None), (None, None), ("2023", None)])
def test_date_cells(spark, text, expected):
    raw = spark.createDataFrame([r[:11] + (text,) + r[12:] for r in ROWS[:1]],
                                COLUMNS.replace("fecha_resolucion long", "fecha_resolucion string"))
    assert clean_extract(raw).first().FECHA_RESOLUCION == expected


def test_double_date_cell(spark):
    raw = spark.createDataFrame([r[:11] + (20230115.0,) + r[12:] for r in ROWS[:1]],
                                COLUMNS.replace("fecha_resolucion long", "fecha_resolucion double"))
    assert clean_extract(raw).first().FECHA_RESOLUCION == D(2023, 1, 15)


@pytest.mark.parametrize("value, expected", [("2015.0", 2015), (None, None)])
def test_integer_text_cells(spark, value, expected):
    raw = spark.createDataFrame([r[:4] + (value,) + r[5:] for r in ROWS[:1]],
                                COLUMNS.replace("anio_fab double", "anio_fab string"))
    assert clean_extract(raw).first().ANIO_FAB == expected


@pytest.mark.parametrize("value, kind", [(2.5, "double"), ("2.5", "string"), ("abc", "string")])
def test_lossy_integer_fails_the_job(spark, value, kind):
    raw = spark.createDataFrame([r[:4] + (value,) + r[5:] for r in ROWS[:1]],
                                COLUMNS.replace("anio_fab double", f"anio_fab {kind}"))
    with pytest.raises(PySparkException):
        clean_extract(raw).collect()


def test_case_spaces_and_accents_make_members(spark):
    names = ["ACME", "acme", "ACME ", "ACMÉ", "ACMÉ"]
    raw = spark.createDataFrame([(i, *ROWS[0][1:2], n, *ROWS[0][3:]) for i, n in enumerate(names)], COLUMNS)
    assert build_star(raw).dimensions["DIM_EMPRESA"].count() == len(names)


def test_nan_and_null_are_one_member(spark):
    nan_row = ROWS[1][:15] + (float("nan"),) + ROWS[1][16:]
    raw = spark.createDataFrame([ROWS[1], (8, *nan_row[1:])], COLUMNS)
    assert build_star(raw).dimensions["DIM_CARACTERISTICAS_TECNICAS"].count() == 1


def test_missing_spec_column_narrows_specs(spark):
    raw = spark.createDataFrame(ROWS, COLUMNS).drop("alto")
    dim = build_star(raw).dimensions["DIM_CARACTERISTICAS_TECNICAS"]
    assert dim.columns == ["ID_CARACTERISTICAS_TECNICAS", "N_ASIENTOS", "N_LLANTAS", "CARGA_UTIL",
                           "P_SECO", "P_BRUTO", "LARGO", "ANCHO"]
    assert dim.count() == 3


def test_missing_required_columns_fail_naming_all(spark):
    raw = spark.createDataFrame(ROWS, COLUMNS).drop("placa", "motivo_habilitac")
    with pytest.raises(MissingColumnsError) as err:
        clean_extract(raw)
    assert err.value.missing == ["PLACA", "PERMISO_OPER"]


def test_salted_shuffle_lookups_give_the_same_fact(spark, star):
    from starloom.plans.etl import stage_star as stage

    raw = spark.createDataFrame(ROWS * 3, COLUMNS)
    plain = stage(spark, raw, max_broadcast_rows=0)["HECHO_VEHICULO_CARGA"].frame
    salted = stage(spark, raw, max_broadcast_rows=0, salt=4)["HECHO_VEHICULO_CARGA"].frame
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert salted.count() == 21
