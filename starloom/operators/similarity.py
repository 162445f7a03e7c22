"""Pairs of texts within two typing errors of each other, without comparing all texts.

Two texts are at most two edits apart only if deleting up to two characters from each can make
them equal. Texts are therefore joined on what is left after such deletions; a common word
doesn't make two texts meet, only nearly all of their characters do. Long texts would have too many
such remainders. They are cut in half instead: of two edits, one half has at most one, so a
single deletion on each side is enough there. The join only proposes pairs; each is then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sinks.staging import stage_table

SHORT = 64  # characters; pairs whose shorter text is at most this long meet by two deletions
TASK_REMAINDERS = 1 << 21  # remainders that one task joins, whatever the number of texts


def _shortened(text: Column) -> Column:
    """The text and all that deleting one character can leave of it."""
    return F.concat(F.array(text), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def _keys(parts: Column) -> Column:
    return F.explode(F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p))))


def _meet(left: DataFrame, right: DataFrame, on: list[str], tasks: int) -> DataFrame:
    """Join remainders by a shuffle. There are hundreds for each text, which the planner, going by the size
    of the texts, would take for few enough to collect and broadcast."""
    return left.repartition(tasks, *on).join(right.repartition(tasks, *on).hint("shuffle_hash"), on)


def _short_pairs(texts: DataFrame, tasks: int) -> DataFrame:
    # Characters i < j are left out, 0 meaning none.
    n = F.length("text")
    places = texts.where(n <= SHORT + 2).select("id", "text", F.explode(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))).alias("i"))
    places = places.select("id", "text", "i", F.explode(F.sequence(F.when(F.col("i") == 0, 0).otherwise(F.col("i") + 1), n)).alias("j"))
    text, i, j = F.col("text"), F.col("i"), F.col("j")
    left = F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, j - i - 1), F.substring(text, j + 1, n))
    keys = places.select("id", F.xxhash64(left).alias("key"))
    return _meet(keys.select(F.col("id").alias("a"), "key"), keys.select(F.col("id").alias("b"), "key"), ["key"], tasks).where("a < b")


def _long_pairs(texts: DataFrame, tasks: int) -> DataFrame:
    """Each text is cut at its middle; a shorter or equally long one is cut near the same place."""
    texts = texts.where(F.length("text") > SHORT).withColumn("n", F.length("text"))
    text, n, cut = F.col("text"), F.col("n"), F.floor(F.col("m") / 2).cast("int")

    def halves(places: list[Column], tails: list[Column]) -> Column:
        return F.explode(F.array(
            F.struct(F.lit(0).alias("half"), F.flatten(F.array(*[
                _shortened(F.substring(text, F.lit(1), p)) for p in places])).alias("parts")),
            F.struct(F.lit(1).alias("half"), F.flatten(F.array(*[
                _shortened(F.substring(text, n - t + 1, t)) for t in tails])).alias("parts"))))

    middle = texts.withColumn("m", n).select("id", "m", halves([cut], [F.col("m") - cut]).alias("h"))
    near = texts.withColumn("m", F.explode(F.array(n, n + 1, n + 2))).select("id", "m", halves(
        [cut - 1, cut, cut + 1], [F.col("m") - cut + d for d in (-1, 0, 1)]).alias("h"))
    a, b = (side.select(F.col("id").alias(name), "m", F.col("h.half").alias("half"), _keys(F.col("h.parts")).alias("key"))
            for side, name in ((middle, "a"), (near, "b")))
    return _meet(a, b, ["m", "half", "key"], tasks).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_texts(texts: DataFrame) -> DataFrame:
    """Pairs of distinct texts that differ by one or two inserted, deleted or replaced characters.

    ``texts`` has a column ``text``; repeats count, nulls are ignored, an empty text is a text. Returns
    ``text_a`` (the smaller one in code-point order), ``text_b``, ``distance``, ``rows_a`` and ``rows_b``
    (rows with each text). No pair is missing, however long its texts or common their words."""
    n = F.length("text").cast("long")
    staged = stage_table(texts.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("rows"))
                         .withColumn("id", F.monotonically_increasing_id()), "near_texts",
                         metrics={"remainders": F.sum(F.when(n <= SHORT + 2, n * n / 2).otherwise(10 * n)).cast("long")})
    counted = staged.frame
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, staged.metrics["remainders"] // TASK_REMAINDERS + 1)
    spread = counted.repartition(tasks, "id")
    pairs = _short_pairs(spread, tasks).select("a", "b").unionByName(_long_pairs(spread, tasks)).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(counted.select(F.col("id").alias(side), F.struct("text", "rows").alias(f"_{side}")), side)
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    return pairs.select(first["text"].alias("text_a"), second["text"].alias("text_b"),
                        F.levenshtein(first["text"], second["text"], 2).cast("long").alias("distance"),
                        first["rows"].alias("rows_a"), second["rows"].alias("rows_b")).where("distance > 0")
