"""Back-off majority imputation of a categorical column, learned with Spark aggregations.

For each level of ``levels`` (most specific first, e.g. the same plate, then make and
class and axles, then class alone, then everything) the model keeps the most
frequent label per group with its share and support. A row takes the answer of
the most specific level whose group it belongs to. Training is one grouped count
per level (combined on the map side, so a huge group costs no more than a small
one) and a ``max_by`` per group; prediction is a left join per level, of tables
that hold one row per group.

A small group often has a majority by chance. A level can therefore be told to answer only
where the majority is clear, and to count each subject (a vehicle, say) once for each label
however many rows it has; other groups leave the answer to the next level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAR_LEAD = 2.0


@dataclass
class BackoffModel:
    levels: list[tuple[str, list[str], DataFrame]]
    label_col: str


def fit_backoff(train: DataFrame, label_col: str, levels: Sequence[tuple[str, Sequence[str]]],
                min_support: int = 1, clear: Sequence[str] = (), subject: Column | None = None) -> BackoffModel:
    """Most frequent ``label_col`` per group of each level (ties go to the greater label).

    A level without keys is the overall majority, a single row read back as constants. Levels named in
    ``clear`` count each ``subject`` once for each label (each row if there is none), and answer only for
    groups in which the label outnumbers all others together by ``CLEAR_LEAD`` standard deviations.
    """
    fitted = []
    for name, keys in levels:
        number = F.count_distinct(subject) if name in clear and subject is not None else F.count(F.lit(1))
        counts = train.groupBy(*keys, label_col).agg(number.alias("_n"))
        best = (counts.groupBy(*keys)
                .agg(F.max(F.struct(F.col("_n"), F.col(label_col))).alias("_best"),
                     F.sum("_n").alias("_support"))
                .where(F.col("_support") >= min_support)
                .where(F.lit(name not in clear) | (2 * F.col("_best._n") - F.col("_support") >= CLEAR_LEAD * F.sqrt("_support")))
                .select(*keys, F.col(f"_best.{label_col}").alias(f"_label_{name}"),
                        (F.col("_best._n") / F.col("_support")).alias(f"_share_{name}"),
                        F.col("_support").cast("long").alias(f"_support_{name}")))
        fitted.append((name, list(keys), best))
    return BackoffModel(fitted, label_col)


def predict_backoff(rows: DataFrame, model: BackoffModel, prediction_col: str = "proposed") -> DataFrame:
    """Attach ``proposed``, the ``level`` it came from, its ``share`` and ``support``."""
    out = rows
    for name, keys, table in model.levels:
        if keys:
            # A null key is unknown, not evidence: it matches no group.
            cond = [F.col(k) == F.col(f"_k_{name}_{i}") for i, k in enumerate(keys)]
            right = table.select(*[F.col(k).alias(f"_k_{name}_{i}") for i, k in enumerate(keys)],
                                 f"_label_{name}", f"_share_{name}", f"_support_{name}")
            out = out.join(right, cond, "left").drop(*[f"_k_{name}_{i}" for i in range(len(keys))])
        else:
            # The overall majority: one row, attached as constants.
            best = table.first()
            out = out.select("*", *[F.lit(best[c] if best else None).alias(c) for c in
                                    (f"_label_{name}", f"_share_{name}", f"_support_{name}")])
    names = [name for name, _, _ in model.levels]
    return out.select(
        *rows.columns,
        F.coalesce(*[F.col(f"_label_{n}") for n in names]).alias(prediction_col),
        F.coalesce(*[F.when(F.col(f"_label_{n}").isNotNull(), F.lit(n)) for n in names]).alias("level"),
        F.coalesce(*[F.col(f"_share_{n}") for n in names]).alias("share"),
        F.coalesce(*[F.col(f"_support_{n}") for n in names]).alias("support"),
    )
