"""Every permit job against its reference SQL, on small tables and on the odd tables."""

from __future__ import annotations

import pytest

from starloom.jobs import permits, permits_sql
from tests.compare import assert_same

CASES = {
    "clean_permit_rows": (permits.clean_permit_rows, permits_sql.CLEAN_PERMIT_ROWS_SQL),
    "rename_raw_headers": (permits.rename_raw_headers, permits_sql.RENAME_RAW_HEADERS_SQL),
    "null_expiry_sentinel": (permits.null_expiry_sentinel, permits_sql.NULL_EXPIRY_SENTINEL_SQL),
    "parse_permit_dates": (permits.parse_permit_dates, permits_sql.PARSE_PERMIT_DATES_SQL),
    "format_permit_dates": (permits.format_permit_dates, permits_sql.FORMAT_PERMIT_DATES_SQL),
    "cast_permit_integers": (permits.cast_permit_integers, permits_sql.CAST_PERMIT_INTEGERS_SQL),
    "snapshot_year_month": (permits.snapshot_year_month, permits_sql.SNAPSHOT_YEAR_MONTH_SQL),
    "dim_company": (permits.dim_company, permits_sql.DIM_COMPANY_SQL),
    "dim_vehicle": (permits.dim_vehicle, permits_sql.DIM_VEHICLE_SQL),
    "dim_specs": (permits.dim_specs, permits_sql.DIM_SPECS_SQL),
    "dim_fuel": (permits.dim_fuel, permits_sql.DIM_FUEL_SQL),
    "dim_time": (permits.dim_time, permits_sql.DIM_TIME_SQL),
    "fact_vehicle_permit": (permits.fact_vehicle_permit, permits_sql.FACT_VEHICLE_PERMIT_SQL),
    "fact_null_audit": (permits.fact_null_audit, permits_sql.FACT_NULL_AUDIT_SQL),
    "star_row_counts": (permits.star_row_counts, permits_sql.STAR_ROW_COUNTS_SQL),
    "fact_natural_keys": (permits.fact_natural_keys, permits_sql.FACT_NATURAL_KEYS_SQL),
    "lookup_company_key": (permits.lookup_company_key, permits_sql.LOOKUP_COMPANY_KEY_SQL),
    "lookup_vehicle_attributes": (permits.lookup_vehicle_attributes,
                                  permits_sql.LOOKUP_VEHICLE_ATTRIBUTES_SQL),
    "lookup_specs_key": (permits.lookup_specs_key, permits_sql.LOOKUP_SPECS_KEY_SQL),
    "lookup_fuel_key": (permits.lookup_fuel_key, permits_sql.LOOKUP_FUEL_KEY_SQL),
    "lookup_time_key": (permits.lookup_time_key, permits_sql.LOOKUP_TIME_KEY_SQL),
    "distinct_make_class": (permits.distinct_make_class, permits_sql.DISTINCT_MAKE_CLASS_SQL),
    "first_row_per_chassis": (permits.first_row_per_chassis, permits_sql.FIRST_ROW_PER_CHASSIS_SQL),
    "chassis_surrogate_keys": (permits.chassis_surrogate_keys, permits_sql.CHASSIS_SURROGATE_KEYS_SQL),
    "company_respellings": (permits.company_respellings, permits_sql.COMPANY_RESPELLINGS_SQL),
    "plate_conflicts": (permits.plate_conflicts, permits_sql.PLATE_CONFLICTS_SQL),
    "repeated_sheet_rows": (permits.repeated_sheet_rows, permits_sql.REPEATED_SHEET_ROWS_SQL),
    "bad_date_cells": (permits.bad_date_cells, permits_sql.BAD_DATE_CELLS_SQL),
    "extract_null_profile": (permits.extract_null_profile, permits_sql.EXTRACT_NULL_PROFILE_SQL),
    "star_integrity_report": (permits.star_integrity_report, permits_sql.STAR_INTEGRITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = data_root / folder
    n = assert_same(job(spark, str(path)), path, sql, ("permit_rows",))
    assert n > 0


def test_dimension_sizes_estimate_within_five_percent(spark, data_root):
    path = str(data_root / "sf0.01")
    approx = {r.table_name: r.approx_members for r in permits.approx_dimension_sizes(spark, path).collect()}
    exact = {r.table_name: r.rows for r in permits.star_row_counts(spark, path).collect()}
    for name, estimate in approx.items():
        assert abs(estimate - exact[name]) <= 0.05 * exact[name], (name, estimate, exact[name])
