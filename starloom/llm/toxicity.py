"""Toxicity by a classifier chain of linear models over words.

The categories are predicted in order. Each model sees the words of the text and the
probabilities of all earlier categories; in training these are out-of-fold predictions, so a
later model learns from earlier ones as they behave on texts they haven't seen.

Words and word beginnings that tell a category's texts from the rest are chosen by a
distributed count; the models are fitted on the driver on a bounded sample of labelled texts,
reduced to those few features.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ship_package
from starloom.sinks.staging import stage

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNING = 4  # letters of a word beginning, which also covers inflected forms
LEAST_Z = 4.0  # two-proportion z-score from which a feature is used
MAX_FEATURES = 4000
FOLDS = 3


def text_features(text: str | None) -> set[str]:
    """The text's words and their beginnings, in lower case."""
    words = set(LETTERS.findall((text or "").lower()))
    return words | {w[:BEGINNING] + "*" for w in words}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class SparseRows:
    """0/1 features by row and column number, beside dense columns."""

    def __init__(self, row: np.ndarray, column: np.ndarray, rows: int, columns: int, dense: np.ndarray) -> None:
        self.row, self.column, self.rows, self.columns, self.dense = row, column, rows, columns, dense

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.column], self.rows) + self.dense @ w[self.columns:]

    def transposed_times(self, r: np.ndarray) -> np.ndarray:
        return np.concatenate((np.bincount(self.column, r[self.row], self.columns), self.dense.T @ r))

    def take(self, chosen: np.ndarray) -> "SparseRows":
        place = np.cumsum(chosen) - 1
        kept = chosen[self.row]
        return SparseRows(place[self.row[kept]], self.column[kept], int(chosen.sum()), self.columns, self.dense[chosen])


def fit_logistic(x: SparseRows, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a ridge logistic regression by accelerated gradient descent."""
    w = np.zeros(x.columns + x.dense.shape[1])
    if len(y) == 0:
        return w
    v = np.ones(len(w)) / np.sqrt(len(w))
    for _ in range(12):  # the largest eigenvalue bounds the step
        v = x.transposed_times(x.times(v))
        top = np.linalg.norm(v)
        v = v / max(top, 1e-12)
    step = 1 / (0.3 * top / len(y) + penalty)
    ahead, t = w, 1.0
    for _ in range(steps):
        gradient = x.transposed_times(_sigmoid(x.times(ahead)) - y) / len(y) + penalty * ahead
        new, t_new = ahead - step * gradient, (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    return w


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which predicting the category gives the best F1; 0.5 without cases."""
    if not len(y) or not 0 < y.sum() < len(y):
        return 0.5
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    k = int(f1.argmax())
    return float((p[order[k]] + (p[order[k + 1]] if k + 1 < len(y) else 0)) / 2)


@dataclass
class ToxicityModel:
    categories: tuple[str, ...]
    features: dict[str, int]
    weights: list[np.ndarray]  # per category: features, earlier categories, constant
    thresholds: list[float]

    def predict(self, text: str | None) -> list[float]:
        """The probability of each category, each fed to the next."""
        at = [self.features[f] for f in text_features(text) & self.features.keys()]
        earlier: list[float] = []
        for w in self.weights:
            tail = w[len(self.features):]
            z = w[at].sum() + np.dot(tail[:-1], earlier) + tail[-1]
            earlier.append(float(_sigmoid(np.array(z))))
        return earlier


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
                   max_rows: int = 20_000) -> ToxicityModel:
    """Fit the chain to ``labels``: ``doc_id`` and one 0/1 column per category.

    About ``max_rows`` labelled documents at most are used, chosen by a hash of ``doc_id``. A
    null label leaves the document out of that category's model only. Without any labelled
    text every probability is one half and nothing is toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).where(
        F.coalesce(*categories).isNotNull())
    n = labelled.count()
    share = min(1.0, max_rows / max(n, 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity_sample")
    yes, no = [f"yes_{k}" for k in range(len(categories))], [f"no_{k}" for k in range(len(categories))]

    def count(batches):
        seen: dict[str, list[int]] = {}
        for batch in batches:
            given = [batch[c].to_pylist() for c in categories]
            for i, text in enumerate(batch["text"]):
                marks = [int(g[i] == v) for v in (1, 0) for g in given]
                for f in text_features(text.as_py()):
                    at = seen.get(f)
                    seen[f] = marks if at is None else [a + b for a, b in zip(at, marks, strict=True)]
        columns = list(zip(*seen.values(), strict=True)) or [()] * (2 * len(categories))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), *[pa.array(c, pa.int64()) for c in columns]], ["feature", *yes, *no])

    totals = sample.agg(*[F.count_if(F.col(c) == v) for v in (1, 0) for c in categories]).first()
    scores = []
    for k in range(len(categories)):
        a, b = totals[k], totals[k + len(categories)]
        if a and b:
            p = (F.col(yes[k]) + F.col(no[k])) / (a + b)
            scores.append(F.abs(F.col(yes[k]) / a - F.col(no[k]) / b)
                          / F.sqrt(F.greatest(p * (1 - p), F.lit(1e-9)) * (1 / a + 1 / b)))
    features: dict[str, int] = {}
    if scores:
        counted = sample.mapInArrow(count, "feature string, " + ", ".join(f"{c} long" for c in yes + no)).groupBy(
            "feature").agg(*[F.sum(c).alias(c) for c in yes + no])
        score = F.greatest(*scores, F.lit(0.0)) if len(scores) > 1 else scores[0]
        best = counted.select("feature", score.alias("z")).where(F.col("z") >= LEAST_Z).orderBy(
            F.desc("z"), "feature").limit(MAX_FEATURES).collect()
        features = {r.feature: i for i, r in enumerate(best)}

    def encode(batches):
        for batch in batches:
            found = [sorted(features[f] for f in text_features(t.as_py()) & features.keys()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int32())),
                                              *[batch[c] for c in categories]], ["doc_id", "features", *categories])

    table = sample.mapInArrow(encode, "doc_id long, features array<int>, " + ", ".join(
        f"{c} int" for c in categories)).orderBy("doc_id").toArrow()
    return fit_chain(table, categories, features)


def fit_chain(table: pa.Table, categories: tuple[str, ...], features: dict[str, int]) -> ToxicityModel:
    """Fit one model after the other on rows of ``features`` numbers and category columns."""
    found, rows = table["features"].combine_chunks(), len(table)
    row = np.repeat(np.arange(rows), pc.list_value_length(found).to_numpy(zero_copy_only=False))
    column = pc.list_flatten(found).to_numpy(zero_copy_only=False).astype(np.int64)
    fold = np.arange(rows) % FOLDS
    earlier, weights, thresholds = np.zeros((rows, 0)), [], []
    for category in categories:
        y = np.array([-1 if v is None else v for v in table[category].to_pylist()], float)
        known = y >= 0
        x = SparseRows(row, column, rows, len(features), np.column_stack((earlier, np.ones(rows))))
        unseen = np.full(rows, 0.5)
        for k in range(FOLDS):
            train = known & (fold != k)
            unseen[fold == k] = _sigmoid(x.times(fit_logistic(x.take(train), y[train])))[fold == k]
        weights.append(fit_logistic(x.take(known), y[known]))
        thresholds.append(best_threshold(unseen[known], y[known]) if known.any() else 1.0)
        earlier = np.column_stack((earlier, unseen))
    return ToxicityModel(categories, features, weights, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, verdict: str) -> DataFrame:
    """Per document: ``doc_id``, ``p_<category>`` for each category, and ``rejected``, whether
    category ``verdict`` reaches its threshold.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text has
    no words and is never rejected.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"p_{c}" for c in model.categories]
    at, threshold = model.categories.index(verdict), model.thresholds[model.categories.index(verdict)]

    def score(batches):
        predict = shared.value.predict
        for batch in batches:
            texts = batch["text"]
            found = [predict(t.as_py()) for t in texts]
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            rejected = [bool(t.as_py()) and p[at] >= threshold for t, p in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, pa.float64()) for c in columns], pa.array(rejected, pa.bool_())],
                ["doc_id", *names, "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, " + ", ".join(f"{n} double" for n in names) + ", rejected boolean")


def drop_toxic(docs: DataFrame, model: ToxicityModel, verdict: str) -> DataFrame:
    """``docs`` without the texts that the model rejects; rows and columns stay as they are."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, threshold = model.categories.index(verdict), model.thresholds[model.categories.index(verdict)]

    def keep(batches):
        predict = shared.value.predict
        for batch in batches:
            yield batch.filter(pa.array([not t.as_py() or predict(t.as_py())[at] < threshold
                                         for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
