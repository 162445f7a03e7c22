"""Identity clusters against a brute-force union-find over the same members."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from starloom.jobs import identity, permits
from starloom.operators.components import attribute_components


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def _by_value(pairs):
    seen, links = {}, []
    for node, value in pairs:
        if value is None:
            continue
        if value in seen:
            links.append((seen[value], node))
        else:
            seen[value] = node
    return links


def test_components_on_a_chain_and_a_hub(spark):
    # Made-up links: 1-2-3-4 chained through values, 10..14 sharing one hub value, 20 alone.
    memberships = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c")]
    memberships += [(n, "hub") for n in range(10, 15)] + [(20, None)]
    nodes = spark.createDataFrame([(n,) for n in {m[0] for m in memberships}], "node long")
    edges = spark.createDataFrame(memberships, "node long, value string")
    got = {r.node: r.component for r in attribute_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 12: 10, 13: 10, 14: 10, 20: 20}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_company_clusters_match_union_find(spark, data_root, folder):
    path = str(data_root / folder)
    members = permits.dim_company(spark, path).collect()

    def name(s):
        if s is None:
            return None
        return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).upper().replace(".", "")).strip()

    def ruc(s):
        return None if s is None else re.sub(r"\.0$", "", s.strip())

    links = _by_value([(m.ID_EMPRESA, ruc(m.RUC)) for m in members])
    links += _by_value([(m.ID_EMPRESA, name(m.RAZON_SOCIAL)) for m in members])
    expected = _union_find([m.ID_EMPRESA for m in members], links)
    got = {r.ID_EMPRESA: r.cluster_id for r in identity.company_identity_clusters(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vehicle_clusters_match_union_find(spark, data_root, folder):
    path = str(data_root / folder)
    members = [m for m in permits.dim_vehicle(spark, path).collect() if m.PLACA is not None]
    ids = {m.PLACA: m.ID_VEHICULO for m in members}
    rows = (permits.clean_rows(spark, path).where(F.col("PLACA").isNotNull() & F.col("N_CHASIS").isNotNull())
            .select("PLACA", "N_CHASIS").distinct().collect())
    links = _by_value([(m.ID_VEHICULO, re.sub(r"[- ]", "", m.PLACA.upper())) for m in members])
    links += _by_value([(ids[r.PLACA], r.N_CHASIS) for r in rows])
    expected = _union_find(list(ids.values()), links)
    got = {r.ID_VEHICULO: r.cluster_id for r in identity.vehicle_identity_clusters(spark, path).collect()}
    assert got == expected
