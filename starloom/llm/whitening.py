"""Whitening of embeddings with distributed block matrices.

Entries become whole numbers, so that sums and centring are exact. Every distinct vector counts
once in the fit. Its centred rows are numbered and dealt into the blocks of a ``BlockMatrix``, which
is multiplied by its own transpose; only the resulting matrix, as wide as a vector, reaches the
driver, where its eigenvectors are found. Multiplying the centred rows of all vectors by the whitening
matrix then projects them, block by block. Every product splits the rows over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks.staging import StagedTable, stage_table

ROWS_PER_BLOCK, COLUMNS_PER_BLOCK = 4096, 1024
SCALE, SHIFT = 64, 1_000_000
WHITENED = ("vec_id {id}, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


@dataclass(frozen=True)
class Fit:
    """What the fit list holds: its size, the sums of each dimension, and the components."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray  # all, falling
    whitening: np.ndarray  # one column for each component that is kept


def whole_entries(embedding: Column) -> Column:
    """Each entry c as floor(64 c) + 1,000,000; null if the vector is null or has a null or
    non-finite entry."""
    sound = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(sound, F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _numbered(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[StagedTable, DataFrame]:
    """``df`` staged, with ``index`` from 0 without gaps. Only the number of rows of each written
    partition is summed; no row moves."""
    table = stage_table(df.withColumn("_at", F.monotonically_increasing_id()), name, metrics=metrics)
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    starts = table.frame.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rows = table.frame.join(F.broadcast(starts), part == F.col("_part")).withColumn("index", F.col("_start") + place)
    return table, rows.drop("_at", "_part", "_start")


def _scaled_deviations(x: Column, n: int, sums: list[int]) -> Column:
    """n x - S for each dimension, exact."""
    return F.zip_with(x, F.lit(sums), lambda a, s: a * F.lit(n).cast("long") - s.cast("long"))


def _centred_blocks(rows: DataFrame, count: int, n: int, sums: list[int]) -> BlockMatrix:
    centred = F.transform(_scaled_deviations(F.col("x"), n, sums), lambda d: d / F.lit(float(n)))
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, len(sums)).toBlockMatrix(ROWS_PER_BLOCK, COLUMNS_PER_BLOCK)


def _product(a: BlockMatrix, b: BlockMatrix) -> BlockMatrix:
    """a b, with the dimension that they share split over as many tasks as it has blocks."""
    splits = min(1000, -(-a.numCols() // a.colsPerBlock))
    java = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, a.rowsPerBlock, b.colsPerBlock)


def _covariance(rows: BlockMatrix, n: int) -> np.ndarray:
    return _product(rows.transpose(), rows).toLocalMatrix().toArray() / n


def _local_blocks(df: DataFrame, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix as a distributed one whose blocks fit those of the rows."""
    height, width = matrix.shape
    blocks = [((i, 0), Matrices.dense(min(COLUMNS_PER_BLOCK, height - at), width,
                                      matrix[at:at + COLUMNS_PER_BLOCK].ravel(order="F").tolist()))
              for i, at in enumerate(range(0, height, COLUMNS_PER_BLOCK))]
    return BlockMatrix(df.sparkSession.sparkContext.parallelize(blocks, 1), COLUMNS_PER_BLOCK, width, height, width)


def whitening_of(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues, falling, and the whitening matrix of the first ``components``. Directions
    without variance can't be scaled to one and are left out."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = np.flatnonzero(values > max(values[0], 0) * len(values) * np.finfo(float).eps)[:components]
    return values, vectors[:, kept] / np.sqrt(values[kept])


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``n`` is the number of distinct vectors fitted, ``deviation`` the exact sum of (n x - S)^2 over the
    vector's dimensions, ``whitened`` its coordinate, of variance 1 over the fitted vectors,
    ``explained`` the component's share of all variance, and ``identity_error`` how far the covariance
    of the fitted vectors' coordinates is from the identity at most.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are those of
    another length than most (the longer of two lengths that are as common). Repeated rows and null ids
    keep their rows. Directions without variance give no component; so one distinct vector, or none,
    gives no rows. Numbers beyond 64 bits fail the job instead of wrapping. Other columns are ignored.
    """
    spark = vectors.sparkSession
    x = vectors.select("vec_id", whole_entries(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    width = F.size("x")
    table, rows = _numbered(x, "whitening_rows", {"shortest": F.min(width), "longest": F.max(width)})
    schema = WHITENED.format(id=vectors.schema["vec_id"].dataType.simpleString())
    if not table.rows:
        return spark.createDataFrame([], schema)
    length = table.metrics["longest"]
    if table.metrics["shortest"] != length:
        length = table.frame.groupBy(width.alias("w")).count().orderBy(F.desc("count"), F.desc("w")).first()["w"]
        rows = rows.where(width == length)  # the gaps this leaves in the numbering are empty rows
    fit_table, fit_rows = _numbered(rows.select("x").distinct(), "whitening_fit",
                                    {str(i): F.sum(F.col("x")[i]) for i in range(length)})
    n, sums = fit_table.rows, [fit_table.metrics[str(i)] for i in range(length)]
    fit_blocks = _centred_blocks(fit_rows, n, n, sums)
    fit_blocks.persist(StorageLevel.MEMORY_AND_DISK)  # four products read them
    values, matrix = whitening_of(_covariance(fit_blocks, n), components)
    if not matrix.shape[1]:
        return spark.createDataFrame([], schema)
    whitener = _local_blocks(vectors, matrix)
    error = float(np.abs(_covariance(_product(fit_blocks, whitener), n) - np.eye(matrix.shape[1])).max())

    projected = _product(_centred_blocks(rows, table.rows, n, sums), whitener).toIndexedRowMatrix()
    coordinates = MLUtils.convertVectorColumnsToML(
        callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model), "vector").select(
        F.col("index").alias("_index"), vector_to_array("vector").alias("coordinates"))
    squares = F.aggregate(_scaled_deviations(F.col("x"), n, sums), F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.lit((values / values.sum()).tolist()[:matrix.shape[1]])
    return rows.select("vec_id", "index", squares.alias("deviation")).join(
        coordinates, F.col("index") == F.col("_index")).select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip("coordinates", explained.alias("explained")))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("col.coordinates").alias("whitened"), F.col("col.explained").alias("explained"),
        F.lit(error).alias("identity_error"))
