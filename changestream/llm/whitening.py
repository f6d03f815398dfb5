"""Whitening of embeddings: rows are centred and projected on the principal components, each scaled to unit variance.

The centred rows become a distributed ``BlockMatrix``. Multiplying its transpose with it gives the scatter matrix, which
has one row and column per dimension and is decomposed on the Spark driver. Multiplying the block matrix with the
whitening matrix projects every row. The only other data that reach the driver are sums per dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.session import run_folder

COMPONENTS = 32
BLOCK_ROWS = 4_096
SPLITS = 64  # tasks that share the sum behind one block of a scatter matrix


def complete(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN entries."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def indexed(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, written to ``folder``, with ``index`` counting them from 0 without gaps."""
    spark = rows.sparkSession
    place = F.monotonically_increasing_id()
    nth = place.bitwiseAND(F.lit((1 << 33) - 1))
    rows.select("*", F.shiftright(place, 33).alias("_task"), nth.alias("_nth")).write.parquet(folder)
    written = spark.read.parquet(folder)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # over one small row per task
    before = written.groupBy("_task").agg(F.count("*").alias("rows"))
    before = before.select("_task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = written.join(before, "_task").withColumn("index", F.col("_before") + F.col("_nth"))
    return numbered.drop("_task", "_nth", "_before")


def column_sums(rows: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """The number of rows and the sum of each dimension; exact for whole numbers while sums stay below 2**53."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, 0.0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + np.stack(batch["vector"]).sum(axis=0, dtype=np.float64)
        if n:
            yield pd.DataFrame({"n": n, "dim": np.arange(len(total)), "total": total})

    parts = rows.select(F.col(vector).cast("array<double>").alias("vector")).mapInPandas(add, "n long, dim int, total double")
    sums = parts.groupBy("dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dim").toPandas()
    return (int(sums["n"][0]), sums["total"].to_numpy()) if len(sums) else (0, np.zeros(0))


def centred_blocks(rows: DataFrame, vector: str, mean: np.ndarray) -> BlockMatrix:
    """The rows less ``mean`` as blocks of all columns."""
    centre = F.lit(mean.tolist())
    centred = F.zip_with(F.col(vector).cast("array<double>"), centre, lambda x, m: x - m)
    table = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(table).toBlockMatrix(BLOCK_ROWS, len(mean))


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix itself.

    The product is one block. MLlib adds it up in one task unless told to split the rows, which only its JVM method takes.
    """
    left, right = (m._java_matrix_wrapper for m in (blocks.transpose(), blocks))
    product = BlockMatrix(left.call("multiply", right._java_model, SPLITS), blocks.colsPerBlock, blocks.colsPerBlock)
    return product.toLocalMatrix().toArray()


def whiten(
    vectors: DataFrame, *, id_col: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> tuple[DataFrame, np.ndarray, float]:
    """Projections (id, vector, whitened array), each component's share of the variance, and the error of the whitening.

    Components come by falling variance; those without any are left out, so there may be fewer than ``components``,
    and none for equal rows. The error is the largest absolute entry of the projections' covariance less the identity.
    Rows whose vector is null, empty or holds null, infinite or NaN entries are dropped. All others must have the same
    number of dimensions. Repeated rows count each time; null ids stay, and other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    usable = vectors.where(complete(F.col(vector))).select(F.col(id_col), F.col(vector))
    rows = indexed(usable, f"{folder}/rows")
    none = rows.select(id_col, vector, F.array().cast("array<double>").alias("whitened")), np.zeros(0), 0.0
    n, total = column_sums(rows, vector)
    if n == 0:
        return none
    blocks = centred_blocks(rows, vector, total / n)
    covariance = scatter(blocks) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = int(np.sum(variances[:components] > len(total) * np.finfo(float).eps * max(variances[0], 0)))
    if kept == 0:
        return none
    matrix = directions[:, :kept] / np.sqrt(variances[:kept])
    block = ((0, 0), DenseMatrix(*matrix.shape, matrix.ravel(order="F").tolist()))
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([block], 1), len(total), kept))
    plain = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    spark.createDataFrame(plain, "index long, whitened array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = scatter(centred_blocks(whitened, "whitened", np.zeros(kept))) / n - np.eye(kept)
    return rows.join(whitened, "index").drop("index"), variances[:kept] / np.trace(covariance), float(np.abs(error).max())


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component, for embeddings in steps of 1/64 counted from -1,000,000.

    ``deviation`` is the squared distance from the mean, times the squared number of rows, in whole steps.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(complete(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    whole = vectors.select("vec_id", steps.alias("steps"))
    n, total = column_sums(whole, "steps")
    projected, explained, error = whiten(whole, vector="steps")
    exact = lambda c: c.cast("decimal(19,0)")
    apart = F.zip_with("steps", F.lit([int(s) for s in total]), lambda x, s: exact(n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    return (
        projected.select("vec_id", deviation.cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).cast("int").alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(explained.tolist()).cast("array<double>"), F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
