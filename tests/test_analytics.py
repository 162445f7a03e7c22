"""Analytics jobs against their reference SQL."""

from __future__ import annotations

import pytest

from starloom.jobs import analytics, analytics_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_by_company_month(spark, data_root, folder):
    path = data_root / folder
    assert assert_same(analytics.fleet_by_company_month(spark, str(path)), path,
                       analytics_sql.FLEET_BY_COMPANY_MONTH_SQL, ("permit_rows",)) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_late_extract_files(spark, data_root, folder):
    path = data_root / folder
    assert_same(analytics.late_extract_files(spark, str(path)), path, analytics_sql.LATE_EXTRACT_FILES_SQL,
                ("permit_rows", "extract_files"))
