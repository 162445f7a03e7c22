"""Rows repeated in every column."""

from __future__ import annotations

from starloom.operators.quality import exact_repeats


def test_only_rows_whose_hash_occurs_again_are_grouped_whole(spark):
    nan = float("nan")
    # Null columns don't count in a hash, so rows 5 and 6 share theirs without being equal.
    rows = [(1, "A", None, nan), (2, "A", None, nan), (3, "B", "C", 0.0), (4, "B", "C", -0.0), (5, None, "D", 1.0),
            (6, "D", None, 1.0), (7, None, None, None), (8, None, None, None), (9, None, None, None), (10, "E", "F", 2.0)]
    found = exact_repeats(spark.createDataFrame(rows, "row_id long, a string, b string, c double"), ["a", "b", "c"])
    assert sorted(map(tuple, found.collect())) == [(1, 2), (3, 2), (7, 3)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
