"""Small made-up texts for the tests, odd ones included, and helpers."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bits int, secrets string"
ODD = [None, "", " \n\t ", "one", "a b", "x  y\n\n z ", "é ́ Σας", "#!$%& |||", "1 2 3 4", "\x1c\x85 \xa0 a", "word " * 9000]


def texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """Invented sentences, near and exact copies of some, and the odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 300))).capitalize() + ".\nEnd." for _ in range(n)]
    copies = [made[0], made[0], made[1] + " tail", made[2].replace(" ", "  ", 3)]
    return made + copies + ODD


def documents(spark, rows: list[str | None], **columns):
    """A documents table with extra columns named like internal ones."""
    values = [(i, t, columns.get("lang", ["en", "de", None])[i % 3], ["b", "a", None, "b"][i % 4],
               None if t is None else len(t), "x", i, None) for i, t in enumerate(rows)]
    return spark.createDataFrame(values, SCHEMA)
