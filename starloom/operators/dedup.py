"""Deduplication with a deterministic survivor: the row that came first.

Row order is carried by an explicit unique, non-null ordering column (``row_id``);
"first" is its smallest value. Both operators aggregate partially on the map side,
so a key holding a large share of all rows is combined before the shuffle and
never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_members(df: DataFrame, columns: Sequence[str], order_col: str = "row_id",
                     first_col: str = "first_row") -> DataFrame:
    """Distinct tuples of ``columns`` with the smallest ``order_col`` holding each.

    Grouping treats null as equal to null, as a dimension member must.
    """
    return df.groupBy(*columns).agg(F.min(order_col).alias(first_col))


def keep_first(df: DataFrame, key: Sequence[str], attributes: Sequence[str],
               order_col: str = "row_id", first_col: str = "first_row") -> DataFrame:
    """One whole row per key: the one with the smallest ``order_col``, nulls included.

    ``min`` over a struct led by the unique ordering column selects exactly one
    source row per key, so attributes are never mixed from several rows.
    """
    first = F.min(F.struct(F.col(order_col).alias("_o"), *[F.col(a) for a in attributes]))
    return (
        df.groupBy(*key)
        .agg(first.alias("_first"))
        .select(*key, F.col("_first._o").alias(first_col),
                *[F.col(f"_first.{a}").alias(a) for a in attributes])
    )
