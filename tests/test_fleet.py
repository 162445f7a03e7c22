"""Fleet reports against plain programs over the same carrier rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.jobs import fleet, permits


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_fleet_reports(spark, folder):
    rows = fleet.carrier_rows(spark, folder).collect()
    latest = {}
    fleets = defaultdict(set)
    for r in rows:
        if r.FECHA_CORTE and r.VIGENCIA_HASTA:
            key = (r.FECHA_CORTE, r.carrier_id, r.N_CHASIS, r.row_id if r.N_CHASIS is None else None)
            if key not in latest or (r.VIGENCIA_HASTA, -r.row_id) > (latest[key].VIGENCIA_HASTA, -latest[key].row_id):
                latest[key] = r
        if r.FECHA_CORTE and r.N_CHASIS is not None:
            fleets[r.carrier_id, r.FECHA_CORTE].add(r.N_CHASIS)
    want = {(r.row_id, r.carrier_id, r.RAZON_SOCIAL, r.PLACA, r.N_CHASIS, (r.VIGENCIA_HASTA - r.FECHA_CORTE).days)
            for r in latest.values() if 1 <= (r.VIGENCIA_HASTA - r.FECHA_CORTE).days <= 90}
    got = fleet.permits_expiring_soon(spark, folder).collect()
    assert {(r.row_id, r.carrier_id, r.RAZON_SOCIAL, r.PLACA, r.N_CHASIS, r.days_left) for r in got} == want
    assert len(got) == len(want) > 0

    cuts = sorted({d for _, d in fleets})
    turnover = {}
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        for carrier in {c for c, d in fleets if d in (a, b)}:
            old, new = fleets.get((carrier, a), set()), fleets.get((carrier, b), set())
            turnover[carrier, a, b] = (len(new - old), len(old - new), len(old & new))
    got = fleet.fleet_turnover(spark, folder).collect()
    assert {(r.carrier_id, r.from_cut, r.to_cut): (r.joined, r.departed, r.stayed) for r in got} == turnover
    assert len(got) == len(turnover)


def test_rows_of_one_company_are_shared_by_tasks(spark, data_root, monkeypatch):
    folder = str(data_root / "sf0.001")
    want = {(r.row_id, r.carrier_id) for r in fleet.carrier_rows(spark, folder).collect()}
    monkeypatch.setattr(fleet, "may_broadcast", lambda *_: False)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = fleet.carrier_rows(spark, folder).select("row_id", "carrier_id", "RUC", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.row_id, r.carrier_id) for r in got} == want and len(got) == len(want)
    tasks = defaultdict(list)
    for r in got:
        tasks[r.RUC].append(r.task)
    assert len(set(max(tasks.values(), key=len))) > 1


def test_fleet_survival(spark, folder):
    seen, first = defaultdict(set), {}
    for r in sorted(permits.clean_rows(spark, folder).collect(), key=lambda r: r.row_id):
        if r.N_CHASIS is not None and r.FECHA_CORTE is not None:
            seen[r.N_CHASIS].add(r.FECHA_CORTE)
            first.setdefault(r.N_CHASIS, r.CLASE)
    cuts = sorted(set().union(*seen.values()))
    stays = defaultdict(list)
    for vehicle, dates in seen.items():
        if min(dates) > cuts[0]:
            stays[first[vehicle]].append((cuts.index(max(dates)) - cuts.index(min(dates)) + 1, max(dates) < cuts[-1]))
    want = {}
    for kind, some in stays.items():
        share = 1.0
        for n in range(1, max(s for s, _ in some) + 1):
            at_risk, departed = sum(s >= n for s, _ in some), sum(s == n and ended for s, ended in some)
            share *= 1 - departed / at_risk
            want[kind, n] = (at_risk, departed, pytest.approx(share))
    got = fleet.fleet_survival(spark, folder).collect()
    assert {(r.CLASE, r.cuts): (r.at_risk, r.departed, r.share_staying) for r in got} == want and len(got) == len(want)
