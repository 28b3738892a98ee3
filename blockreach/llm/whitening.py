"""Whitening of vectors with distributed block matrices.

Rows are centred, given consecutive indexes and cut into blocks of a MLlib
``BlockMatrix``. Its transpose times itself is the scatter matrix, which is as
small as the vectors are wide, so its eigenvectors are found on the driver.
They make the whitening matrix, and a second block product projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.llm.tables import stored
from blockreach.session import read_table

_PLACE = (1 << 33) - 1  # monotonically_increasing_id: number of the partition, then 33 bits for the row


def finite(vector: F.Column) -> F.Column:
    """True for a vector that has components, all of them finite numbers."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def _product(left: BlockMatrix, right: BlockMatrix, block_rows: int) -> np.ndarray:
    """A product whose result is small and whose inner dimension is long, as a local matrix.

    The inner dimension is dealt over several tasks, an option that MLlib's
    Python class doesn't pass on.
    """
    splits = max(1, left.numCols() // (8 * block_rows))
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def _indexed(df: DataFrame) -> DataFrame:
    """``df`` with consecutive numbers ``index`` from 0, from its column ``place`` of increasing ids.

    Only the row count of each written partition passes through the driver.
    """
    part = F.shiftright("place", 33)
    counts = df.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = np.cumsum([0, *(r["count"] for r in counts)])
    offsets = df.sparkSession.createDataFrame([(r["part"], int(b)) for r, b in zip(counts, before)], "part long, before long")
    joined = df.withColumn("part", part).join(F.broadcast(offsets), "part")
    return joined.withColumn("index", F.col("before") + F.col("place").bitwiseAND(F.lit(_PLACE))).drop("part", "before", "place")


def whitened_vectors(vectors: DataFrame, components: int = 32, block_rows: int = 4096) -> tuple[DataFrame, dict]:
    """Vectors projected on their first principal components, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored. Returns a table (vec_id, embedding, whitened) and the fit:
    ``n``, ``sums`` of each dimension, ``explained`` share of the variance of each
    component, and ``identity_error``, the largest absolute entry of the result's
    covariance minus the identity.

    Vectors that are null, empty or hold null or non-finite components are left
    out, and so are those of another length than the most frequent one (the
    longest at a tie). Repeated rows count each. Components without variance
    are left out, so equal vectors give empty results.
    """
    sound = vectors.select("vec_id", "embedding").where(finite(F.col("embedding")))
    rows = stored(sound.withColumn("place", F.monotonically_increasing_id()), "whitening-rows")
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).collect()
    if len(lengths) > 1:
        rows = stored(rows.where(F.size("embedding") == lengths[0]["width"]).withColumn("place", F.monotonically_increasing_id()), "whitening-rows")
    n, width = (lengths[0]["count"], lengths[0]["width"]) if lengths else (0, 0)
    sums = [r["total"] for r in rows.select(F.posexplode("embedding").alias("d", "x")).groupBy("d").agg(F.sum("x").alias("total")).orderBy("d").collect()]
    fit = {"n": n, "sums": sums, "explained": [], "identity_error": 0.0}
    nothing = rows.select("vec_id", "embedding", F.array().cast("array<double>").alias("whitened"))
    if not n:
        return nothing, fit

    rows = _indexed(rows)
    mean = F.lit([s / n for s in sums])
    centred = F.zip_with(F.col("embedding").cast("array<double>"), mean, lambda x, m: x - m)
    matrix = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    blocks = IndexedRowMatrix(matrix, n, width).toBlockMatrix(block_rows, width)
    values, directions = np.linalg.eigh(_product(blocks.transpose(), blocks, block_rows) / n)
    order = np.argsort(-values)[:components]
    order = order[values[order] > values.max() * width * np.finfo(float).eps]
    if not len(order):
        return nothing, fit

    scale = directions[:, order] / np.sqrt(values[order])
    whitening = rows.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(*scale.shape, scale.ravel(order="F")))], 1)
    projected = blocks.multiply(BlockMatrix(whitening, width, len(order)))
    # Centred rows have centred projections, so their products are the covariance.
    covariance = _product(projected.transpose(), projected, block_rows) / n
    fit["explained"] = (values[order] / values.sum()).tolist()
    fit["identity_error"] = float(np.abs(covariance - np.eye(len(order))).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = found.select("index", vector_to_array("vector").alias("whitened"))
    return rows.join(found, "index").select("vec_id", "embedding", "whitened"), fit


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on a grid of 1/64, whitened: one row for each vector and component.

    ``deviation`` is the squared distance from the mean times the squared number of
    vectors, an exact whole number; null if it passes 64 bits. Grid values beyond
    2^40 count as 2^40.
    """
    table = read_table(spark, tables_dir, "embeddings").where(finite(F.col("embedding")))
    widest = F.lit(2.0**40)
    grid = F.transform("embedding", lambda c: F.floor(F.greatest(-widest, F.least(widest, 64 * c.cast("double")))) + 1_000_000)
    found, fit = whitened_vectors(table.select("vec_id", grid.alias("embedding")))
    away = F.zip_with("embedding", F.lit(fit["sums"]).cast("array<long>"), lambda x, s: (x.cast("decimal(19,0)") * fit["n"] - s).cast("decimal(38,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, a: F.try_add(total, F.try_multiply(a, a)).cast("decimal(38,0)"))
    found = found.select("vec_id", deviation.try_cast("long").alias("deviation"), "whitened")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit["n"]).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fit["explained"]).cast("array<double>"), "at").alias("explained"),
        F.lit(fit["identity_error"]).alias("identity_error"),
    )
