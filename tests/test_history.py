"""Vehicle history, carrier records and the market report against plain programs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from starloom.jobs import carriers, fleet, history, permits
from starloom.operators.dependencies import search_determinants
from starloom.operators.difference import count_differences
from starloom.operators.history import attribute_history

ATTRIBUTES = ("ANIO_FAB", "N_CHASIS", "N_MOTOR", "MARCA", "SERVICIO", "CLASE")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def plain_history(rows, attributes):
    states = defaultdict(dict)
    for r in sorted(rows, key=lambda r: -r.row_id):
        if r.PLACA is not None and r.FECHA_CORTE is not None:
            states[r.PLACA][r.FECHA_CORTE] = [r[a] for a in attributes]
    for plate, by_date in states.items():
        dates = sorted(by_date)
        filled = []
        for i, d in enumerate(dates):
            near = [by_date[x] for x in [*dates[i::-1], *dates[i + 1:]]]
            filled.append((d, [next((s[k] for s in near if s[k] is not None), None) for k in range(len(attributes))]))
        starts = [s for i, s in enumerate(filled) if i == 0 or s[1] != filled[i - 1][1]]
        for i, (d, values) in enumerate(starts):
            yield (plate, i + 1, d, starts[i + 1][0] if i + 1 < len(starts) else None, *values)


def test_vehicle_history(spark, folder):
    got = history.vehicle_history(spark, folder)
    assert got.columns == ["PLACA", "version", "valid_from", "valid_to", *ATTRIBUTES]
    want = Counter(plain_history(permits.clean_rows(spark, folder).collect(), ATTRIBUTES))
    assert Counter(map(tuple, got.collect())) == want
    assert any(key[1] > 1 for key in want)


def test_versions_return_and_unknown_values_are_filled(spark):
    rows = [(1, "A", "2023-03-31", "x"), (2, "A", "2023-01-31", None), (3, "A", "2023-02-28", "y"), (4, "A", "2023-02-28", "z"),
            (5, "A", "2023-06-30", None), (6, "A", "2023-07-31", "y"), (7, "B", "2023-01-31", None), (8, None, "2023-01-31", "x"),
            (9, "A", None, "q")]
    table = spark.createDataFrame(rows, "row_id long, e string, at string, v string").selectExpr("row_id", "e", "cast(at as date) at", "v")
    got = sorted((r.e, r.version, str(r.valid_from), str(r.valid_to), r.v) for r in attribute_history(table, "e", "at", ["v"]).collect())
    assert got == [("A", 1, "2023-01-31", "2023-03-31", "y"), ("A", 2, "2023-03-31", "2023-07-31", "x"),
                   ("A", 3, "2023-07-31", "None", "y"), ("B", 1, "2023-01-31", "None", None)]


def test_count_differences(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([("x", 2), (None, 1), ("z", 3), ("z", 3)], "v string, k int")
    got = {tuple(r) for r in count_differences(a, b, ["k", "v"]).collect()}
    assert got == {(1, None, 2, 1), (3, "y", 1, 0), (3, "z", 0, 2)}


def test_carrier_master(spark, folder):
    rows = fleet.carrier_rows(spark, folder).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.carrier_id].append(r)

    def commonest(values):
        counts = Counter(v for v in values if v is not None)
        return min(counts, key=lambda v: (-counts[v], v.encode()), default=None)

    want = {(c, commonest([None if r.RUC is None else r.RUC.strip(" ").removesuffix(".0") for r in some]),
             commonest([r.RAZON_SOCIAL for r in some]), len({(r.RUC, r.RAZON_SOCIAL) for r in some}), len(some))
            for c, some in groups.items()}
    tables = permits.star(spark, folder)
    master, fact = carriers.merge_carriers(tables["DIM_EMPRESA"].frame, tables["HECHO_VEHICULO_CARGA"].frame)
    assert {tuple(r) for r in master.collect()} == want
    assert Counter(r.carrier_id for r in fact.collect()) == Counter(r.carrier_id for r in rows)
    assert fact.columns == ["ID_TIEMPO", "carrier_id", "ID_VEHICULO", "ID_CARACTERISTICAS_TECNICAS", "ID_COMBUSTIBLE", "PERMISO_OPER"]


def test_freight_market_report(spark, folder):
    first = {}
    for r in sorted(fleet.carrier_rows(spark, folder).collect(), key=lambda r: r.row_id):
        if r.FECHA_CORTE:
            first.setdefault((r.FECHA_CORTE, r.N_CHASIS, r.row_id if r.N_CHASIS is None else None), r)
    groups = defaultdict(list)
    for r in first.values():
        groups[r.FECHA_CORTE, r.CLASE].append(r)
    got = {(r.FECHA_CORTE, r.CLASE): r for r in carriers.freight_market_report(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, some in groups.items():
        ages = [key[0].year - r.ANIO_FAB for r in some if r.ANIO_FAB is not None]
        by_carrier, r = Counter(r.carrier_id for r in some), got[key]
        assert (r.vehicles, r.carriers) == (len(some), len(by_carrier))
        assert r.payload == pytest.approx(sum(r.CARGA_UTIL or 0 for r in some))
        assert r.mean_age == (pytest.approx(sum(ages) / len(ages)) if ages else None)
        assert r.top_share == pytest.approx(max(by_carrier.values()) / len(some))


def test_vehicle_key_discovery(spark, folder):
    from itertools import combinations

    columns = ("PLACA", *ATTRIBUTES)
    rows = [tuple(r[c] for c in columns) for r in permits.clean_rows(spark, folder).collect()]
    want = {}
    for size in range(1, 7):
        for some in combinations(range(7), size):
            for dependent in set(range(7)) - set(some):
                if any(set(part) <= set(some) and d == dependent for part, d in want):
                    continue
                pairs = Counter((tuple(r[i] for i in some), r[dependent]) for r in rows)
                largest = {}
                for (key, _), n in pairs.items():
                    largest[key] = max(n, largest.get(key, 0))
                exceptions = len(rows) - sum(largest.values())
                if 20 * exceptions <= len(rows):
                    want[some, dependent] = exceptions
    got = history.vehicle_key_discovery(spark, folder).collect()
    assert {tuple(r) for r in got} == {(",".join(columns[i] for i in some), columns[d], n) for (some, d), n in want.items()}
    assert len(got) == len(want) > 0


def test_determinants_are_searched_from_both_ends():
    asked = []

    def exceptions(tried):
        # Only the column "a" determines anything: every other.
        asked.extend(tried)
        return [0 if "a" in some else 9 for some, _ in tried]

    found = search_determinants("abcdefg", exceptions, 5)
    assert found == [(("a",), c, 0) for c in "bcdefg"]
    # 42 single columns, then for each column the set of all that are left.
    assert len(asked) == len(set(asked)) == 42 + 7
