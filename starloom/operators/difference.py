"""Differences between two tables that may hold equal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_differences(expected: DataFrame, found: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows that the two tables hold in different numbers: ``columns``, ``expected`` and ``found``.

    Null equals null. Both tables go through one aggregation, in which equal rows are counted
    before they are shuffled; there is no join.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = expected.select(*columns, one.alias("_expected"), none.alias("_found")).unionByName(
        found.select(*columns, none.alias("_expected"), one.alias("_found")))
    return both.groupBy(*columns).agg(F.sum("_expected").alias("expected"), F.sum("_found").alias("found")).where(
        "expected != found")
