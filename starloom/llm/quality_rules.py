"""Quality rules with a ledger: every rule is evaluated once, policies come later.

One pass over the texts stores each document's measurements and a bitmask of the rules it
fails. A policy is a mask of rules that count. Trying another policy, or asking what one rule
costs, is bitwise work on the small ledger and never reads the texts again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ship_package

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
UPPER = re.compile(r"[^\W\d_a-zà-öø-ÿ]+")
LETTERS = re.compile(r"[^\W\d_]+")

# A rule's place is its bit in ``failed``; add new rules at the end so that stored ledgers stay valid.
RULES = ("few_words", "repeated_words", "word_length", "symbols", "repeated_lines", "upper_case", "few_letters")
# Policies by version; the newest is the default.
POLICIES = {1: ("few_words", "repeated_words"), 2: RULES}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper")
LEDGER = "doc_id long, failed long, " + ", ".join(f"{m} long" for m in MEASURES)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 1_000_000:  # keeps the product below in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text; a null text has no words."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words),
            sum(map(len, LETTERS.findall(text))), sum(c.isupper() for w in UPPER.findall(text) for c in w))


def failed_rules(m: tuple[int, ...]) -> int:
    """The bitmask of ``RULES`` that these measurements fail."""
    words, chars, symbols, lines, dup_lines, repeats, letters, upper = m
    return sum(1 << bit for bit, fails in enumerate((
        words < 50,
        100 * repeats > 50 * words,
        not 2 * words <= chars <= 20 * words,
        10 * symbols > words,
        lines >= 5 and 100 * dup_lines > 30 * lines,
        100 * upper > 50 * letters,
        2 * letters < chars,
    )) if fails)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``failed`` (bitmask) and the measurements.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Repeated rows give
    repeated rows; an empty table gives an empty one."""
    ship_package(docs.sparkSession)

    def rate(batches):
        for batch in batches:
            rows = [(i, failed_rules(m := measure(t.as_py())), *m)
                    for i, t in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * (2 + len(MEASURES))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "failed", *MEASURES])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, LEDGER)


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << RULES.index(r) for r in rules)


def apply_policy(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """The ledger with ``kept``: no rule of that policy version failed."""
    mask = F.lit(policy_mask(POLICIES[version])).cast("long")
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(mask) == 0)


def rule_ablation(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed`` documents, and ``n_only``, those
    that would be kept without it."""
    rules = POLICIES[version]
    counted = F.col("failed").bitwiseAND(F.lit(policy_mask(rules)).cast("long"))
    bits = {r: 1 << RULES.index(r) for r in rules}
    sums = ledger.groupBy(counted.alias("failed")).agg(F.count("*").alias("n")).agg(*[
        F.struct(F.lit(r).alias("rule"),
                 F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(b).cast("long")) != 0, F.col("n"))),
                            F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == b, F.col("n"))), F.lit(0)).alias("n_only")).alias(r)
        for r, b in bits.items()])
    return sums.select(F.inline(F.array(*[F.col(r) for r in rules])))
