"""Null-safe, many-to-one lookups of dimension keys and attributes.

A plain ``df.join(dim, ["k"], "left")`` never matches null keys, so rows whose key is
null would lose their member. Conditions here use ``<=>`` (``eqNullSafe``), which
Spark still plans as a hash or sort-merge equi-join.

Join strategy: a dimension is broadcast only after its row count has been measured
and found under a bound (see :func:`may_broadcast`); otherwise the join shuffles
both sides and AQE splits skewed partitions (a carrier or a null key holding a
large share of rows) across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds on a dimension that may be broadcast to every executor: its measured row
# count, and that count times a conservative width estimated from its schema.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_FIELD_BYTES = {"long": 8, "double": 8, "integer": 4, "date": 4, "timestamp": 8, "boolean": 1}


def estimated_row_bytes(schema: T.StructType, text_bytes: int = 64) -> int:
    """A generous per-row size for a schema (text counted at ``text_bytes``)."""
    return 16 + sum(_FIELD_BYTES.get(f.dataType.typeName(), text_bytes) for f in schema.fields)


def may_broadcast(rows: int, schema: T.StructType, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """Whether a table of ``rows`` measured rows may be broadcast."""
    return rows <= max_rows and rows * estimated_row_bytes(schema) <= max_bytes


def _right_side(dim: DataFrame, on: Sequence[str], keep: Sequence[str], broadcast: bool) -> DataFrame:
    right = dim.select(*[F.col(c).alias(f"_lk{i}") for i, c in enumerate(on)], *keep)
    return F.broadcast(right) if broadcast else right


def lookup_key(df: DataFrame, dim: DataFrame, on: Sequence[str], id_col: str,
               broadcast: bool = False, salt: int = 1) -> DataFrame:
    """Attach ``dim[id_col]`` to each row of ``df`` matching on ``on``, null equal to null.

    A left join: a row without a member keeps a null key; as ``dim`` is unique on
    ``on``, no row is lost or doubled.

    ``salt`` > 1 (shuffle joins only) splits every key over ``salt`` tasks: each row
    takes a salt from a hash of its own values (the same on any recomputation) and
    the dimension is replicated once per salt, so a key held by a large share of the
    rows is joined by ``salt`` tasks instead of one.
    """
    right = _right_side(dim, on, [id_col], broadcast)
    cond = [F.col(c).eqNullSafe(F.col(f"_lk{i}")) for i, c in enumerate(on)]
    if salt > 1 and not broadcast:
        left = df.withColumn("_salt_l", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt)))
        right = right.withColumn("_salt_r", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))))
        joined = left.join(right, cond + [F.col("_salt_l") == F.col("_salt_r")], "left")
        return joined.drop("_salt_l", "_salt_r", *[f"_lk{i}" for i in range(len(on))])
    return df.join(right, cond, "left").drop(*[f"_lk{i}" for i in range(len(on))])


def lookup_attributes(df: DataFrame, dim: DataFrame, on: Sequence[str], suffix: str = "_y",
                      broadcast: bool = False) -> DataFrame:
    """Like :func:`lookup_key`, also bringing every other column of ``dim``.

    A dimension column whose name is already used in ``df`` is suffixed (``MARCA_y``).
    """
    extra = [c for c in dim.columns if c not in on]
    renamed = dim.select(*on, *[F.col(c).alias(c + suffix if c in df.columns else c) for c in extra])
    keep = [c + suffix if c in df.columns else c for c in extra]
    right = _right_side(renamed, on, keep, broadcast)
    cond = [F.col(c).eqNullSafe(F.col(f"_lk{i}")) for i, c in enumerate(on)]
    return df.join(right, cond, "left").drop(*[f"_lk{i}" for i in range(len(on))])
