"""Property tests: the date parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.cleaning import parse_date


def expected_date(text):
    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{8}(\.0)?", text):
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
            if len(text) > 10:
                h, m, s = map(int, text[11:].split(":"))
                if h > 23 or m > 59 or s > 59:
                    return None
            return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            month, day, year = map(int, text.split("/"))
            return dt.date(year, month, day)
    except ValueError:
        return None
    return None


parts = st.tuples(st.integers(1000, 9999), st.integers(0, 14), st.integers(0, 33))
cells = st.one_of(
    st.none(),
    parts.map(lambda p: f"{p[0]:04d}{p[1]:02d}{p[2]:02d}"),
    parts.map(lambda p: f"{p[0]:04d}{p[1]:02d}{p[2]:02d}.0"),
    parts.map(lambda p: f"{p[0]:04d}-{p[1]:02d}-{p[2]:02d}"),
    st.tuples(parts, st.integers(0, 25), st.integers(0, 61)).map(
        lambda q: f"{q[0][0]:04d}-{q[0][1]:02d}-{q[0][2]:02d} {q[1]:02d}:{q[2]:02d}:00"),
    parts.map(lambda p: f"{p[1]}/{p[2]}/{p[0]}"),
    st.text(alphabet="0123456789-/. :aN", max_size=12),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(cells, min_size=1, max_size=60))
def test_parse_date_matches_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, s string")
    got = {r.i: r.d for r in df.select("i", parse_date("s").alias("d")).collect()}
    assert got == {i: expected_date(v) for i, v in enumerate(values)}
