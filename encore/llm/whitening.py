"""Whitening of embeddings: rows projected on the strongest directions of all, each with variance 1.

The rows are centred and indexed into the blocks of an MLlib ``BlockMatrix``.  The matrix times itself gives the
scatter matrix, whose size is that of one vector squared; its eigenvectors are found locally.  A second
multiplication projects the rows.  Repeated vectors count once in the statistics.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.tables import sized, staged

BLOCK_ENTRIES = 1 << 18
BLOCKS_PER_TASK = 8
# Directions with less than this share of the variance hold rounding errors only.
LEAST_SHARE = 1e-12


def whitened(vectors: DataFrame, column: str = "embedding", components: int = 4, scale: int = 256, name: str = "white") -> DataFrame:
    """The rows of ``vectors`` that have a usable vector, with a struct ``name``, which replaces a column of that name:

    * ``values``: the vector on the first ``components`` principal directions, strongest first, over their deviations;
    * ``explained``: the share of the variance in each direction, the same in all rows;
    * ``deviation``: the squared distance from the mean, times the square of ``n``, exactly;
    * ``n``: the number of distinct vectors, which the mean and the variances are taken over;
    * ``identity_error``: how far the covariance of ``values`` over the distinct vectors is from the identity at most.

    Entries are taken as ``floor(scale * entry)``.  A vector is usable if it is not null or empty, has no null or non-finite
    entry, has the commonest length (the longer one of two equally common), and stays within 31 bits when scaled.
    Where vectors do not vary in so many directions, the values beyond are null; there are no more values than entries.
    """
    entry = lambda c: F.floor(c.cast("double") * scale).cast("long")
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double") * scale) < 2.0**31))
    rows = staged(vectors.where((F.size(column) > 0) & usable).select(
        F.struct("*").alias("row"), F.transform(column, entry).alias("x"), F.monotonically_increasing_id().alias("id")), "vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = _numbered(rows).where(F.size("x") == size)
    fit = staged(rows.groupBy("x").agg(F.min("at").alias("at")), "distinct_vectors")
    n, n_rows = fit.count(), rows.agg(F.max("at")).first()[0]
    if not n:
        shares, error, places = [], None, rows.select("at", F.array().cast("array<double>").alias("values"))
        sums = []
    else:
        sums = [r.s for r in fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()]
        matrix = lambda df: _blocks(df, np.array(sums, float) / n, n_rows + 1)
        shares, projection = _directions(_scatter(matrix(fit)) / n, components)
        kept = projection.shape[1]
        places = staged(_projected(matrix(rows), projection), "projections")
        error = _identity_error(places.join(fit.select("at"), "at", "left_semi"), kept)
        values = [F.col("values")[i] if i < kept else F.lit(None).cast("double") for i in range(len(shares))]
        places = places.select("at", F.array(*values).alias("values"))
    found = rows.join(places, "at").select("row", F.struct(
        "values", F.lit(shares).cast("array<double>").alias("explained"), _deviation(F.col("x"), sums, n).alias("deviation"),
        F.lit(n).cast("long").alias("n"), F.lit(error).cast("double").alias("identity_error")).alias("white"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in vectors.columns if c != name], F.col("white").alias(name))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows``, a staged table, with ``at``, numbers from 0 on without gaps, in place of ``id``, which is unique but has gaps.

    The writing tasks left ids in runs, one per task; each run moves up to the end of the one before.
    """
    runs = rows.groupBy(F.shiftright("id", 33).alias("run")).count().orderBy("run").toPandas()
    runs["before"] = runs["count"].cumsum() - runs["count"]
    first = rows.sparkSession.createDataFrame(runs[["run", "before"]], "run long, before long")
    within = F.col("id").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("run", F.shiftright("id", 33)).join(sized(first), "run").select("row", "x", (F.col("before") + within).alias("at"))


def _blocks(rows: DataFrame, mean: np.ndarray, n_rows: int) -> BlockMatrix:
    """The centred vectors as a distributed matrix; rows that are missing are zero."""
    centred = array_to_vector(F.zip_with("x", F.lit(mean.tolist()), lambda x, m: x - m))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select(F.col("at").alias("index"), centred.alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n_rows, len(mean)).toBlockMatrix(max(1, BLOCK_ENTRIES // len(mean)), len(mean))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix.

    The product is one block, so the blocks to multiply are split over tasks, which MLlib offers in its JVM interface only.
    """
    tasks = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _directions(covariance: np.ndarray, components: int) -> tuple[list[float], np.ndarray]:
    """The share of each of the strongest directions, and the matrix that projects on those with any variance."""
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    kept = variances > LEAST_SHARE * total
    shares = (np.maximum(variances, 0) / total).tolist() if total else [0.0] * len(variances)
    return shares, directions[:, kept] / np.sqrt(variances[kept])


def _projected(matrix: BlockMatrix, projection: np.ndarray) -> DataFrame:
    """``(at, values)``: the matrix's rows times ``projection``."""
    n, k = projection.shape
    if not k:
        rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        return rows.select(F.col("index").alias("at"), F.array().cast("array<double>").alias("values"))
    local = matrix._java_matrix_wrapper._sc.parallelize([((0, 0), Matrices.dense(n, k, projection.ravel("F").tolist()))], 1)
    product = matrix.multiply(BlockMatrix(local, n, k)).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("at"), vector_to_array("vector").alias("values"))


def _identity_error(places: DataFrame, k: int) -> float | None:
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    if not pairs:
        return None
    found = places.agg(*[F.covar_pop(F.col("values")[i], F.col("values")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def _deviation(x: Column, sums: list[int], n: int) -> Column:
    square = lambda c: (c * c).cast("decimal(38,0)")
    far = F.zip_with(x, F.lit(sums).cast("array<long>"), lambda a, s: square((a * n - s).cast("decimal(19,0)")))
    return F.aggregate(far, F.lit(0).cast("decimal(38,0)"), lambda total, c: (total + c).cast("decimal(38,0)"))
