"""Dense surrogate keys 1..N in a given order, with no unbounded single-partition step.

``row_number()`` over an unpartitioned window moves every member to one task, and
``monotonically_increasing_id`` is neither dense nor stable. Sets of every size have
their ordering values bucketed by their high bits and are numbered in three bounded passes:

1. bucket = value >> ``bucket_bits``: ``row_number`` inside each bucket (at most
   2**bucket_bits members per window partition, since values are unique);
2. the bucket sizes are turned into exclusive prefix sums by the same scheme one
   level up (groups of at most 2**``group_bits`` buckets);
3. the group totals, at most 2**(63 - bucket_bits - group_bits) rows, are summed in
   a single small window.

Every step is a pure function of the ordering values, so keys are identical however
the input is partitioned, and a recomputed partition after an executor loss yields
the same keys. The offset tables are joined back without a broadcast hint: AQE
broadcasts them only when their measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks.staging import stage_table

DEFAULT_BUCKET_BITS = 20
DEFAULT_GROUP_BITS = 22


def _exclusive_offsets(counts: DataFrame, id_col: str, n_col: str, group_bits: int | None) -> DataFrame:
    """For each unique ``id_col``: the sum of ``n_col`` over all smaller ids."""
    if group_bits is None:
        # Last level: a bounded number of rows, summed in order in one window.
        w = Window.orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
        return counts.select(id_col, F.coalesce(F.sum(n_col).over(w), F.lit(0)).alias("_off"))
    grp = F.shiftright(F.col(id_col), group_bits)
    w = Window.partitionBy("_grp").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_grp", grp).withColumn(
        "_local", F.coalesce(F.sum(n_col).over(w), F.lit(0))
    )
    totals = local.groupBy("_grp").agg(F.sum(n_col).alias("_n"))
    group_off = _exclusive_offsets(totals, "_grp", "_n", None).withColumnRenamed("_off", "_goff")
    return local.join(group_off, "_grp").select(
        id_col, (F.col("_local") + F.col("_goff")).alias("_off")
    )


def surrogate_keys(df: DataFrame, id_col: str, order_col: str,
                   bucket_bits: int = DEFAULT_BUCKET_BITS,
                   group_bits: int = DEFAULT_GROUP_BITS,
                   staged: bool = True) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N, without gaps, by ascending ``order_col``.

    ``order_col`` must be unique and non-null (for a dimension: each member's first
    row). ``bucket_bits`` and ``group_bits`` bound the work of any one task; tests use
    small values to exercise many buckets. The input feeds both the numbering and its
    offsets, so it is first written once to the shared scratch folder; ``staged=False``
    is for an input that is already cheap to read again.
    """
    if staged:
        df = stage_table(df, "keys_input").frame
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    ranked = df.withColumn("_bkt", bucket).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bkt").orderBy(order_col))
    )
    # The window output is already hash-partitioned by bucket: counting reuses it.
    counts = ranked.groupBy("_bkt").agg(F.max("_pos").alias("_n"))
    offsets = _exclusive_offsets(counts, "_bkt", "_n", group_bits)
    return (
        ranked.join(offsets, "_bkt")
        .withColumn(id_col, (F.col("_off") + F.col("_pos")).cast("long"))
        .drop("_bkt", "_pos", "_off")
    )
