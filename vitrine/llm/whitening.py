"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of equal variance, so that a few
dominant directions no longer decide every distance. Vectors are put on a fixed
grid of whole numbers first: sums over them are exact at any size and in any
order, and copies of a vector, however many, count once in the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import staged
from vitrine.operators.ordering import ordered_numbering

#: Grid steps per unit, and the shift that keeps grid values positive.
SCALE, SHIFT = 64, 1_000_000
#: Bytes of one dense block of rows, and rows of blocks that one task multiplies.
BLOCK_BYTES, BLOCKS_PER_TASK = 2 << 20, 8
#: Components with less than this share of the largest variance carry only rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitened:
    """``rows`` has the columns of the input plus n, deviation and whitened; the rest describes the fit.

    ``variances`` are those of the components, from the largest down,
    ``total_variance`` is that of all dimensions together.
    """

    rows: DataFrame
    variances: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vectors: DataFrame, vector_col: str) -> DataFrame:
    """(row, x): the usable rows with their vectors as whole numbers.

    Rows go if their vector is null or empty, has null or non-finite entries, or
    isn't of the most frequent length (the longer one of equally frequent).
    """
    v = F.col("v")
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("v"))
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where((F.size(v) > 0) & F.coalesce(finite, F.lit(False)))
    length = rows.groupBy(F.size(v).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size(v) == (length["d"] if length else 0)).select(
        "row", F.transform(v, lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def _product_of_columns(m: BlockMatrix) -> np.ndarray:
    """Transposed ``m`` times ``m``, a small square matrix.

    The rows of blocks are dealt to many tasks, each of which multiplies its
    own, and the products are added up. Without the number of splits, which only
    the method on the JVM's side takes, one task would get all blocks.
    """
    splits = -(-m.numRowBlocks // BLOCKS_PER_TASK)
    wrapped = m.transpose()._java_matrix_wrapper.call("multiply", m._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(wrapped, m.colsPerBlock, m.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 16) -> Whitened:
    """Whiten the usable vectors (see ``on_grid``) and keep the given number of components.

    The fit covers each distinct grid vector once: n of them. Every row gets n,
    ``deviation`` (exact sum of squares of n times its distance from the mean) and
    ``whitened``, its leading components. Directions without variance are left
    out, so there can be fewer components, and none if all vectors are equal or
    there are none. Extra columns stay; n, deviation and whitened are replaced.
    """
    spark = vectors.sparkSession
    rows = staged(on_grid(vectors.drop("n", "deviation", "whitened"), vector_col), "grid-vectors").withColumn(
        "h", F.xxhash64("x"))
    fit = staged(ordered_numbering(rows.select("h", "x").distinct(), [("h", True), ("x", True)], "i", start=0), "fit-list")
    n = fit.count()
    if not n:
        empty = rows.select("row.*", F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
                            F.array().cast("array<double>").alias("whitened"))
        return Whitened(empty, np.zeros(0), 0.0, 0.0)
    sums = [r["s"] for r in fit.select(F.posexplode("x").alias("k", "c")).groupBy("k").agg(F.sum("c").alias("s"))
            .orderBy("k").collect()]
    # n * x - S is exact; only its quotient by n is rounded.
    off = F.zip_with("x", F.array(*map(F.lit, sums)), lambda c, s: c * n - s)
    centred = fit.select("i", array_to_vector(F.transform(off, lambda c: c / n)).alias("v"))
    size = len(sums)
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "v"), n, size)
    blocks = indexed.toBlockMatrix(max(1, BLOCK_BYTES // (8 * size)), size)
    values, directions = np.linalg.eigh(_product_of_columns(blocks) / n)
    order = [k for k in np.argsort(-values) if values[k] > LEAST_VARIANCE * max(values.max(), LEAST_VARIANCE)][:components]
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, c: (
        total + c.cast("decimal(19,0)") * c.cast("decimal(19,0)")).cast("decimal(38,0)"))
    if not order:
        flat = rows.select("row.*", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"),
                           F.array().cast("array<double>").alias("whitened"))
        return Whitened(flat, np.zeros(0), float(values.clip(0).sum()), 0.0)
    whitening = directions[:, order] / np.sqrt(values[order])
    local = Matrices.dense(size, len(order), whitening.ravel(order="F"))
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), size, len(order)))
    error = np.abs(_product_of_columns(projected) / n - np.eye(len(order))).max()
    lines = spark.createDataFrame(projected.toIndexedRowMatrix().rows.map(
        lambda r: (r.index, r.vector.toArray().tolist())), "i long, whitened array<double>")
    found = staged(fit.join(lines, "i").select("h", "x", deviation.alias("deviation"), "whitened"), "whitened")
    out = rows.join(found, ["h", "x"]).select("row.*", F.lit(n).cast("long").alias("n"), "deviation", "whitened")
    return Whitened(out, values[order], float(values.sum()), float(error))
