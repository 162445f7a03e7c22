"""Near texts against a plain comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.operators.similarity import SHORT, near_texts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        at, how = rng.randint(0, len(text)), rng.randint(0, 2)
        text = text[:at] + ("" if how == 0 else rng.choice("ABÑ😀 ")) + text[at + (how != 1):]
    return text


@pytest.mark.parametrize("lengths", [(0, 5), (10, 40), (SHORT - 3, SHORT + 5), (90, 130)])
def test_pairs_equal_a_plain_comparison(spark, lengths):
    rng = random.Random(lengths[0])
    base = ["".join(rng.choice("ABCDE ÑÉ") for _ in range(rng.randint(*lengths))) for _ in range(12)]
    rows = [changed(rng, t, k) for t in base for k in (0, 1, 1, 2, 2, 3)] + base[:3] + [None, ""]
    counts = Counter(t for t in rows if t is not None)
    names = sorted(counts)
    want = {(a, b, d, counts[a], counts[b]) for i, a in enumerate(names) for b in names[i + 1:]
            if abs(len(a) - len(b)) < 3 and (d := edits(a, b)) <= 2}
    got = near_texts(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert len(got) == len(want) > 10 and {tuple(r) for r in got} == want


def test_no_texts_give_no_pairs(spark):
    assert near_texts(spark.createDataFrame([], "text string")).collect() == []


def test_remainders_are_never_collected(spark):
    plan = near_texts(spark.createDataFrame([("ANDINA",), ("ANDINO",)], "text string"))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "key#" in line]
    assert len(joins) == 2 and all("ShuffledHashJoin" in j for j in joins)
