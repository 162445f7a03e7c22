"""Secrets in texts, found by patterns and by entropy, in DataFrame operations only.

Three patterns find credentials with a known shape. Besides, long strings of key-like
characters are scanned with a sliding window: the counts of the window's characters are
updated as it moves on, and a string is a secret if some window's Shannon entropy reaches the
threshold of the string's character class. An allow-list suppresses strings that look random
but are not secret, such as plain words and numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order used for spans that start at the same place.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_LEAST = 6  # characters of the value
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
# Character classes, the first that fits counts, and the entropy in bits a character from
# which a window of 20 is taken for random.
CLASSES = ((r"^[0-9a-fA-F-]+$", 3.0), (r"^[A-Z0-9_-]+$", 3.6), (r"^[A-Za-z0-9_-]+$", 3.7), (r"", 3.8))
# Letters that look like words: of one case, capitalised, or camel case.
WORDLIKE = r"^(?!.*([a-z][A-Z](?![a-z])|[A-Z]{2}[a-z]))"
# Not secret: words without digits, digits and marks only, paths and dashed words, UUIDs.
ALLOWED = (WORDLIKE + r"[^0-9]+$", r"^[0-9+/_-]+$", WORDLIKE + r"(?!.*[/_-]{2})/?[A-Za-z][A-Za-z/_-]*[/_-][A-Za-z]*[0-9]{0,4}$",
           r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$")
SPANS = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, pattern: str, rank: int, keep: Column | None = None) -> Column:
    """The pattern's matches as spans; positions follow from the text between the matches.

    ``keep`` holds a flag per match."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    flags = keep if keep is not None else F.transform(found, lambda _: F.lit(True))
    steps = F.zip_with(F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"))), flags,
        lambda s, k: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), k.alias("keep")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def add(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + s["size"]).alias("end"))
        return F.struct((start + s["size"]).alias("at"),
                        F.when(s["keep"], F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    return F.aggregate(steps, nothing, add, lambda s: s["out"])


def window_entropy(string: Column, size: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of ``size`` ASCII
    characters; the counts are updated for the character that enters and the one that leaves.

    Each step reads the counts before it only, so the time is in proportion to the string's length."""
    def weight(n: Column) -> Column:  # n log2 n
        return F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), F.ascii)
    leaving = F.concat(F.array_repeat(F.lit(-1), size), codes)
    moves = F.zip_with(codes, F.slice(leaving, 1, F.length(string)), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"),
                     F.lit(0.0).alias("best"))

    def step(state: Column, move: Column) -> Column:
        enters = F.get(state["counts"], move["new"])
        leaves = F.get(state["counts"], move["old"]) + (move["new"] == move["old"]).cast("int")
        total = (state["sum"] + weight(enters + 1) - weight(enters)
                 + F.when(move["old"] >= 0, weight(leaves - 1) - weight(leaves)).otherwise(0.0))
        entropy = F.when(state["seen"] + 1 >= size, F.log2(F.lit(float(size))) - total / size).otherwise(0.0)
        counts = F.transform(state["counts"], lambda n, code: F.when(
            code == move["new"], n + (move["old"] != code).cast("int")).when(code == move["old"], n - 1).otherwise(n))
        return F.struct(counts.alias("counts"), total.alias("sum"), (state["seen"] + 1).alias("seen"),
                        F.greatest(state["best"], entropy).alias("best"))

    return F.aggregate(moves, start, step, lambda s: s["best"])


def looks_random(string: Column) -> Column:
    """Whether a key-like string reaches its class's entropy and is not on the allow-list."""
    threshold = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        threshold = F.when(string.rlike(pattern), bits).otherwise(threshold)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(string) >= threshold)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: spans of ``start``, ``rank`` (position in ``KINDS``) and
    ``end`` (exclusive), in code points, sorted by start and rank.

    ``docs`` needs ``text``; a null or empty text has no spans. Pattern spans always stay; an
    entropy span is added only where it overlaps none of them.
    """
    text, none = F.coalesce(F.col("text"), F.lit("")), F.array().cast(SPANS)
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assign = F.when((text.contains("=") | text.contains(":")) & text.rlike(ASSIGN),
                    _spans(text, ASSIGN, 0, F.transform(values, lambda v: F.length(v) >= ASSIGN_LEAST)))
    access = F.when(text.contains("AKIA") & text.rlike(ACCESS), _spans(text, ACCESS, 1))
    digits = F.when(text.rlike(HEX), _spans(text, HEX, 2))
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    entropy = F.when(text.rlike(CANDIDATE), _spans(text, CANDIDATE, 3, F.transform(strings, looks_random)))
    base = F.concat(*[F.coalesce(c, none) for c in (assign, access, digits)])
    found = docs.withColumn("secrets", F.struct(base.alias("base"), F.coalesce(entropy, none).alias("more")))
    base, more = F.col("secrets.base"), F.col("secrets.more")
    new = F.filter(more, lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat(base, new)))


def _is(value: int) -> Callable[[Column], Column]:
    return lambda x: x == value


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern spans, and all spans as text.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``, ``spans``."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    spans = F.col("secrets")
    ranks = F.transform(spans, lambda s: s["rank"])
    counts = [F.size(F.filter(ranks, _is(rank))).cast("long").alias(f"n_{KINDS[rank]}") for rank in range(3)]
    return found.select("doc_id", *counts,
                        F.sha2(spans_text(F.filter(spans, lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
                        spans_text(spans).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; rows, columns and all other text stay.

    ``n_chars``, where there is such a column, is counted anew for changed texts."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs["text"].alias("text"))
    found = find_secrets(row)
    text, spans = F.col("text"), F.col("secrets")
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(state: Column, s: Column) -> Column:
        clear = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.when(s["start"] >= state["at"], clear).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    clean = F.aggregate(spans, start, cut, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    masked = found.select("_row", F.when(F.size(spans) > 0, clean).alias("masked"))
    made = {"text": F.coalesce("masked", "_row.text")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.coalesce(F.length("masked"), F.col("_row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.select(*[made.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
