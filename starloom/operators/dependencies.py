"""Which columns determine which others, found from the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sinks.staging import stage_table


def search_determinants(columns: Sequence[str], count_exceptions: Callable[[list[tuple[tuple[str, ...], str]]], list[int]],
                        allowed: float) -> list[tuple[tuple[str, ...], str, int]]:
    """Minimal sets with at most ``allowed`` exceptions: set, dependent column, exceptions.

    ``count_exceptions`` is asked for many sets, each with its dependent column, at once. A larger set never has
    more exceptions. So sets are tried by size, but the widest ones still open come first: where such a set
    has too many exceptions, so has every part of it, and none of them is tried.
    """
    counts: dict[tuple[tuple[str, ...], str], int] = {}
    found: list[tuple[tuple[str, ...], str, int]] = []

    def undecided(size: int) -> list[tuple[tuple[str, ...], str]]:
        enough = [(set(some), c) for some, c, _ in found]
        too_few = [(set(some), c) for (some, c), n in counts.items() if n > allowed]
        return [(some, c) for c in columns for some in combinations([x for x in columns if x != c], size)
                if not any(c == d and part <= set(some) for part, d in enough)
                and not any(c == d and set(some) <= whole for whole, d in too_few)]

    def count(tried: list[tuple[tuple[str, ...], str]]) -> None:
        if new := [t for t in tried if t not in counts]:
            counts.update(zip(new, count_exceptions(new), strict=True))

    for size in range(1, len(columns)):
        if size > 1:
            widest: list[tuple[tuple[str, ...], str]] = []
            for larger in range(len(columns) - 1, size - 1, -1):
                widest += [(some, c) for some, c in undecided(larger)
                           if not any(c == d and set(some) < set(whole) for whole, d in widest)]
            count(widest)
        tried = undecided(size)
        count(tried)
        found += [(*t, counts[t]) for t in tried if counts[t] <= allowed]
    return found


def minimal_determinants(rows: DataFrame, columns: Sequence[str], tolerance: float = 0.05) -> DataFrame:
    """Minimal sets of columns that determine another column, but for a few rows.

    ``exceptions`` is the least number of rows to remove so that rows equal in the whole ``determinant``
    are equal in ``dependent``; it may be at most ``tolerance`` of all rows. Null equals null. A set of which
    a part is enough is left out. On an empty table every column determines every other.

    Equal rows are counted once at the start. Then sets are tried, many in one aggregation, as
    :func:`search_determinants` asks for them. The driver receives one number for each set that is tried.
    """
    counted = stage_table(rows.groupBy(*columns).agg(F.count("*").alias("_n")), "distinct_rows", metrics={"rows": F.sum("_n")})
    spark, total = counted.frame.sparkSession, counted.metrics["rows"]

    def count_exceptions(tried: list[tuple[tuple[str, ...], str]]) -> list[int]:
        # Each set with its dependent column is one grouping set; the bit of an absent column is set in its id.
        ids = [sum(1 << (len(columns) - 1 - k) for k, x in enumerate(columns) if x not in (*some, c)) for some, c in tried]
        sets = {i: [x for x in columns if x in (*some, c)] for i, (some, c) in zip(ids, tried, strict=True)}
        trials = spark.createDataFrame([(ids[i], i, c) for i, (_, c) in enumerate(tried)],
                                       "_set long, _trial int, _dependent string")
        groups = counted.frame.groupingSets(list(sets.values()), *columns).agg(
            F.sum("_n").alias("_rows"), F.grouping_id().alias("_set")).join(F.broadcast(trials), "_set")
        largest = groups.groupBy("_trial", *[F.when(F.col("_dependent") != c, F.col(c)).alias(c) for c in columns]).agg(
            F.max("_rows").alias("_rows"))
        kept = {r[0]: r[1] for r in largest.groupBy("_trial").agg(F.sum("_rows")).collect()}
        return [total - kept.get(i, 0) for i in range(len(tried))]

    found = search_determinants(columns, count_exceptions, tolerance * total)
    return spark.createDataFrame([(",".join(some), c, n) for some, c, n in found],
                                 "determinant string, dependent string, exceptions long")
