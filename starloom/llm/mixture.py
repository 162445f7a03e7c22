"""Mixing documents of several sources to target weights, in DataFrame operations only.

Targets come from capped water-filling: every source gets its weight's share of the total,
sources above their cap (``max_epochs`` times their size) are clamped to it, and the excess
is dealt again by weight among the others until none is above its cap.

A source's documents are then taken as often as the whole part of target / size says. For the
rest, documents are taken once more in a seeded order until the target is reached. That order
has 1,024 steps, so that it needs no sort of a source: steps before the target are taken whole.
Only the documents of the one step that straddles it are sorted; they are taken whole, too, up to
the one that reaches the target, which gives its first words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
BEFORE_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"  # between a word and white space
STEPS = 1024


def weights_by_position(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the distinct values of ``source``, in code-point order with null last, the
    ``weights`` in turn, starting over after the last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    repeated = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().withColumn(
        "weight", F.get(repeated, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` by capped water-filling.

    ``sizes`` holds ``source`` and ``size`` per document, ``weights`` a ``weight`` per source;
    the targets add up to ``share`` times all sizes, or to all caps if that is less.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = stage(totals.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                  .select("source", "source_size", "weight",
                          (F.col("source_size") * float(max_epochs)).alias("cap")), "mixture_sources")
    wanted = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > F.col("cap")
        n, fixed, free = table.agg(F.count_if(above), F.sum(F.when(above, F.col("cap")).otherwise(0.0)),
                                   F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if n == clamped:
            break
        clamped = n
        level = (wanted - fixed) / free if free else float("inf")
    return table.select("source", "source_size",
                        F.least(F.col("weight") * F.lit(level), F.col("cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``, ``target`` (the source's)
    and ``taken`` (repeats counted, at most ``max_epochs`` rounded up times ``size``). Null is a
    source of its own. Equal seeds give equal mixes; an empty table gives an empty one.
    """
    sized = stage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order")).withColumn("step", F.pmod("order", F.lit(STEPS))), "mixture_sizes")
    weighted = weights_by_position(sized, weights)
    targets = source_targets(sized, weighted, share, max_epochs)
    steps = sized.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    so_far = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (steps.withColumn("before", F.coalesce(F.sum("step_size").over(so_far), F.lit(0)))
            .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("whole", rate)
            .withColumn("open", F.col("target") - F.col("whole") * F.col("source_size") - F.col("before"))
            .select(F.col("source").alias("_s"), F.col("step").alias("_step"), "step_size", "source_size", "target", "whole", "open"))
    plan = stage(plan, "mixture_plan")
    straddles = (F.col("open") > 0) & (F.col("open") < F.col("step_size"))
    in_step = Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)

    def taken(steps: DataFrame, more: Column) -> DataFrame:
        found = sized.join(steps, F.col("source").eqNullSafe(F.col("_s")) & (F.col("step") == F.col("_step")))
        return found.select("doc_id", "size", "source_size", "target",
                            (F.col("whole") * F.col("size") + more).cast("long").alias("taken"))

    left = F.round(F.col("open")) - F.coalesce(F.sum("size").over(in_step), F.lit(0))
    return taken(plan.where(~straddles), F.when(F.col("open") > 0, F.col("size")).otherwise(0)).unionByName(
        taken(plan.where(straddles), F.greatest(F.lit(0), F.least(F.col("size"), left))))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, max_epochs: float = 2.0,
                    seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with the same columns.

    A fractional repeat keeps the text's first words with the white space between them;
    ``n_chars``, where there is such a column, then counts what is left. Rows without words
    are no part of the mix's size and stay once.
    """
    taken = mix_sources(docs, weights, share, max_epochs, seed).select(
        F.col("doc_id").alias("_id"), "size", "taken").dropDuplicates(["_id"])
    size, times = F.col("size"), F.col("taken")
    repeats = F.when(F.coalesce(size, F.lit(0)) == 0, F.array(F.lit(0).cast("long"))).otherwise(F.filter(
        F.transform(F.sequence(F.lit(0).cast("long"), F.floor(times / size)),
                    lambda k: F.least(size, times - k * size)), lambda words: words > 0))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs["doc_id"].alias("_doc_id"))
    copies = row.join(taken, F.col("_doc_id") == F.col("_id"), "left").select(
        "_row", "size", F.explode(repeats).alias("_words"))
    text = F.when(F.col("_words") >= F.coalesce(size, F.lit(0)), F.col("_row.text")).when(
        F.col("_words") == 0, F.col("_row.text")).otherwise(
        F.array_join(F.slice(F.split("_row.text", BEFORE_WORD, -1), 1, F.col("_words").cast("int")), ""))
    made = {"text": text}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.when(F.col("_words") < size, F.length(text)).otherwise(
            F.col("_row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return copies.select(*[made.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
