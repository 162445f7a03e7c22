"""Dense surrogate keys: equal to a global ranking, whatever the partitioning."""

from __future__ import annotations

import random

import pytest

from starloom.operators.keys import surrogate_keys


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_rank_the_order_column(spark, partitions):
    rng = random.Random(partitions)
    values = rng.sample(range(-5_000, 200_000), 700) + [2**40 + 7, 2**40 + 3, -2**35]
    df = spark.createDataFrame([(v, f"m{v}") for v in values], "first_row long, name string")
    keyed = surrogate_keys(df.repartition(partitions), "id", "first_row", bucket_bits=3, group_bits=2)
    got = {r.first_row: r.id for r in keyed.collect()}
    expected = {v: i for i, v in enumerate(sorted(values), start=1)}
    assert got == expected


def test_empty_input_gives_no_keys(spark):
    df = spark.createDataFrame([], "first_row long")
    assert surrogate_keys(df, "id", "first_row").count() == 0


@pytest.mark.parametrize("name", ["dim_company", "dim_vehicle", "dim_time"])
def test_bucketed_numbering_on_the_extract(spark, data_root, name):
    """The numbering large member sets get (tiny buckets, many levels) on real members."""
    from starloom.jobs import permits, permits_sql
    from starloom.plans import freight
    from starloom.plans.star import dimension_members
    from tests.compare import assert_same

    spec = {"dim_company": freight.DIM_EMPRESA, "dim_vehicle": freight.DIM_VEHICULO,
            "dim_time": freight.DIM_TIEMPO}[name]
    folder = data_root / "sf0.01"
    clean = permits.clean_rows(spark, str(folder))
    members = dimension_members(clean, spec)
    keyed = surrogate_keys(members, spec.id_col, "first_row", bucket_bits=6, group_bits=5)
    dim = keyed.select(*spec.output_columns(clean.columns))
    sql = getattr(permits_sql, {"dim_company": "DIM_COMPANY_SQL", "dim_vehicle": "DIM_VEHICLE_SQL",
                                "dim_time": "DIM_TIME_SQL"}[name])
    assert assert_same(dim, folder, sql, ("permit_rows",)) > 0
