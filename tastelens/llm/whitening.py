"""Whitening: vectors turned and scaled so that their components are uncorrelated, of variance 1.

Entries are first made whole numbers (``STEPS`` to the unit, from ``ORIGIN``), so that sums over
any number of rows are exact and do not depend on the order in which tasks finish. The centred
rows form a distributed matrix of blocks. Its transpose times itself gives the scatter, a small
matrix whose eigenvectors are found on the driver; the blocks times the scaled eigenvectors give
the whitened rows.

Rows whose vector is null, empty, or holds a null or non-finite entry are left out, and so are
vectors of another length than the most common one. Rows with equal ids count each on their own.
Directions without variance have no component, so equal vectors, a single one or none give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from .words import map_arrow

COMPONENTS = 32
STEPS, ORIGIN = 64, 1_000_000
#: Entries beyond this size are taken as this size, so that they remain whole numbers.
LARGEST = 2.0 ** 40
BLOCK_ROWS = 1024
#: Blocks of rows that one task multiplies when the scatter is summed up.
BLOCKS_A_TASK = 16
#: Eigenvalues below this share of the largest one are rounding errors of zero.
NO_VARIANCE = 1e-12


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(row_index, id, x) of the usable rows; ``x`` holds the entries as whole numbers."""
    entries = vectors.select(vectors[id_col].alias("id"),
                             vectors[vector_col].cast("array<double>").alias("x"))
    entries = entries.where(F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    lengths = entries.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    limited = F.transform("x", lambda c: F.floor(F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), c)) * STEPS) + ORIGIN)
    return number_rows(entries.where(F.size("x") == (usual["length"] if usual else -1))
                       .select("id", limited.alias("x")))


def column_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each entry of ``x``."""
    def run(batch: pa.RecordBatch):
        if len(batch):
            entries = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            sums = entries.reshape(len(batch), -1).sum(axis=0)
            yield {"place": np.arange(len(sums)), "total": sums, "n": np.full(len(sums), len(batch))}

    parts = map_arrow(rows.select("x"), "place long, total long, n long", run)
    found = parts.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    found = found.orderBy("place").collect()  # as many as a vector has entries
    return (found[0]["n"] if found else 0), [r["total"] for r in found]


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself.

    The result is one block. So that not all rows meet in the task that makes it, the rows are
    cut into many stretches, whose products are added up.
    """
    stretches = -(-matrix.numRowBlocks // (BLOCKS_A_TASK))
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, max(1, stretches))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, ``whitened`` and measures of the fit.

    ``whitened`` holds the vector's components, strongest first. ``explained`` holds the share of
    the variance of each. ``n`` is the number of vectors, ``deviation`` the exact sum over the
    entries of (n * entry - sum) ** 2, null beyond 64 bits, and ``identity_error`` the largest
    difference between the covariance of all whitened vectors and the identity matrix.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors, id_col, vector_col)
    n, sums = column_sums(rows)
    size = len(sums)
    totals = F.array(*[F.lit(s).cast("long") for s in sums]).cast("array<long>")
    apart = rows.withColumn("apart", F.zip_with("x", totals, lambda x, s: x * n - s))
    kept = values = None
    if n:
        centred = MLUtils.convertVectorColumnsFromML(apart.select(
            "row_index", array_to_vector(F.transform("apart", lambda a: a / n)).alias("vector")), "vector")
        matrix = IndexedRowMatrix(centred, n, size).toBlockMatrix(BLOCK_ROWS, size)
        values, directions = np.linalg.eigh(scatter(matrix) / n)
        values, directions = values[::-1], directions[:, ::-1]
        kept = min(components, int((values > max(values[0], 0) * NO_VARIANCE).sum()))
    if not kept:
        return rows.where("false").selectExpr(
            f"id AS `{id_col}`", "array(0D) AS whitened", "array(0D) AS explained",
            "0L AS n", "0L AS deviation", "0D AS identity_error")
    turn = DenseMatrix(size, kept, (directions[:, :kept] / np.sqrt(values[:kept])).ravel("F"))
    turned = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), turn)], 1),
                                         size, kept))
    error = float(np.abs(scatter(turned) / n - np.eye(kept)).max())
    whitened = spark.createDataFrame(
        turned.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())),
        "row_index long, whitened array<double>")
    deviation = F.aggregate("apart", F.lit(0).cast("long"),
                            lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    return (apart.select("row_index", "id", deviation.alias("deviation")).join(whitened, "row_index")
            .select(F.col("id").alias(id_col), "whitened",
                    F.array(*[F.lit(float(v / values.sum())) for v in values[:kept]]).alias("explained"),
                    F.lit(n).cast("long").alias("n"), "deviation",
                    F.lit(error).alias("identity_error")))
