"""Planning rules: when a dimension may be broadcast."""

from __future__ import annotations

from pyspark.sql import types as T

from starloom.operators.lookup import estimated_row_bytes, may_broadcast

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_broadcast_needs_both_bounds():
    assert estimated_row_bytes(SCHEMA) == 16 + 8 + 64
    assert may_broadcast(1_000, SCHEMA)
    assert not may_broadcast(3_000_000, SCHEMA)                 # too many rows
    assert not may_broadcast(1_000_000, SCHEMA, max_bytes=1 << 20)  # too many bytes
