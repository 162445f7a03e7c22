"""Versions of an entity's attributes over time, from states seen at dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_history(rows: DataFrame, entity: str, date: str, attributes: Sequence[str],
                      order_col: str = "row_id") -> DataFrame:
    """One row per ``entity`` and version of its ``attributes``, valid from a date to the next version's.

    The state at a date is that of the entity's first row there. An unknown (null) attribute takes the
    nearest earlier value, else the nearest later one. A version begins at the first state and wherever a
    state differs from the one before, also when it returns to old values; a date without the
    entity ends none. Rows without entity or date are left out.

    Rows are combined per entity and date before they are sorted, so a window holds no more rows
    than there are dates.
    """
    known = rows.where(F.col(entity).isNotNull() & F.col(date).isNotNull())
    states = known.groupBy(entity, date).agg(F.min(F.struct(order_col, *attributes)).alias("_first")).select(
        entity, date, *[F.col(f"_first.{a}").alias(a) for a in attributes])
    by_date = Window.partitionBy(entity).orderBy(date)
    so_far, ever = (by_date.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    # Where nothing is known so far, the nearest later value is the first one ever.
    filled = states.select(entity, date, *[
        F.coalesce(F.last(a, ignorenulls=True).over(so_far), F.first(a, ignorenulls=True).over(ever)).alias(a) for a in attributes])
    state = F.struct(*attributes)
    starts = filled.withColumn("_before", F.lag(state).over(by_date)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return starts.select(entity, F.row_number().over(by_date).cast("long").alias("version"), F.col(date).alias("valid_from"),
                         F.lead(date).over(by_date).alias("valid_to"), *attributes)
