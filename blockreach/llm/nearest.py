"""Approximate nearest neighbours by low-dimensional stable projections in a kd-tree.

Vectors are projected to a few dimensions with a Gaussian matrix. Over the true
squared distance of two vectors, their projected one follows a chi-square law.
So once a query has ``k`` neighbours within distance d, a vector nearer than d
has a projection within d * sqrt(quantile) with the probability of that
quantile: neighbours are taken in order of projected distance and verified on
the full vectors, and the search stops at that radius.

Inner products become distances by one more component that brings every vector
to the length of the longest.

A kd-tree over a bounded sample deals all vectors into cells, one task each; a
query first searches its own cell, which gives it a radius, then all cells
within it. Each cell is a kd-tree of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockreach.llm.tables import stored
from blockreach.llm.vectors import matrix, usable
from blockreach.session import read_table, ship_package

_LEAF = 512
_QUERIES = 4096  # searched at once, which bounds the matrices


def chi_square_quantile(p: float, dimensions: int) -> float:
    """Quantile of the chi-square law with an even number of dimensions, by bisection of its closed form."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def split_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Splitting dimension and value of each inner node, the children of node i at 2i + 1 and 2i + 2."""
    dims, values = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
    groups = {0: points}
    for node in range(len(dims)):
        own = groups.pop(node)
        if len(own):
            dims[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
            values[node] = np.median(own[:, dims[node]])
        low = own[:, dims[node]] < values[node]
        groups[2 * node + 1], groups[2 * node + 2] = own[low], own[~low]
    return dims, values


def cells_of(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    dims, values = tree
    node = np.zeros(len(points), np.int64)
    while len(node) and node[0] < len(dims):
        node = 2 * node + 1 + (points[np.arange(len(points)), dims[node]] >= values[node])
    return node - len(dims)


def cell_boxes(tree: tuple[np.ndarray, np.ndarray], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corner of each cell."""
    dims, values = tree
    low, high = np.full((2 * len(dims) + 1, dimensions), -np.inf), np.full((2 * len(dims) + 1, dimensions), np.inf)
    for node, (d, v) in enumerate(zip(dims, values)):
        for child in (2 * node + 1, 2 * node + 2):
            low[child], high[child] = low[node], high[node]
        high[2 * node + 1, d] = low[2 * node + 2, d] = v
    return low[len(dims) :], high[len(dims) :]


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(0, np.maximum(low - points, points - high)) ** 2).sum(axis=-1)


class Projection:
    """Projects vectors, brought to one length, to ``dimensions`` dimensions."""

    def __init__(self, width: int, longest: float, dimensions: int, seed: int) -> None:
        self.longest = longest
        self.normal = np.random.Generator(np.random.PCG64(seed)).standard_normal((width + 1, dimensions))

    def rows(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(axis=1)))
        return x @ self.normal[:-1] + rest[:, None] * self.normal[-1]

    def queries(self, x: np.ndarray) -> np.ndarray:
        return x @ self.normal[:-1]

    def distances(self, x: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Squared distances of queries that go with inner products."""
        return np.maximum(0, (x**2).sum(axis=1) + self.longest**2 - 2 * products)


class Cell:
    """The vectors of one cell as a kd-tree of small leaves."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, projection: Projection) -> None:
        points = projection.rows(x)
        depth = max(0, math.ceil(math.log2(max(1, len(ids) / _LEAF))))
        leaf = cells_of(points, split_tree(points, depth))
        order = np.argsort(leaf, kind="stable")
        self.ids, self.x, self.points, self.projection = ids[order], x[order], points[order], projection
        self.starts = np.flatnonzero(np.concatenate(([True], np.diff(leaf[order]) > 0)))
        self.ends = np.append(self.starts[1:], len(ids))
        self.low = np.minimum.reduceat(self.points, self.starts)
        self.high = np.maximum.reduceat(self.points, self.starts)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, worst: np.ndarray, quantile: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all queries at once, (number of the query, id, product) of the ``k`` best found.

        ``worst`` holds products that k others are known to reach. In each round a
        query visits the nearest leaf it hasn't seen; queries at one leaf share a
        matrix product, and the radius of all tightens before the next round.
        """
        at, worst = self.projection.queries(queries), worst.copy()
        gaps = np.stack([_gaps(at, low, high) for low, high in zip(self.low, self.high)], axis=1)
        order = np.argsort(gaps, axis=1, kind="stable")
        slack = 1e-9 * self.projection.longest * np.linalg.norm(queries, axis=1)
        asked, rows, products = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for step in range(len(self.starts)):
            leaf = order[:, step]
            limit = np.where(worst == -np.inf, np.inf, self.projection.distances(queries, np.where(worst == -np.inf, 0, worst)) * quantile)
            active = gaps[np.arange(len(at)), leaf] <= limit
            if not active.any():
                break
            found = [(asked, rows, products)]
            for one in np.unique(leaf[active]).tolist():
                q, part = np.flatnonzero(active & (leaf == one)), slice(self.starts[one], self.ends[one])
                points, x = self.points[part], self.x[part]
                apart = (at[q] ** 2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * at[q] @ points.T
                near = (apart <= limit[q][:, None] * (1 + 1e-9)) & (self.ids[part] != own[q][:, None])
                score = np.where(near, queries[q] @ x.T, -np.inf)
                least = worst[q]
                if len(x) > k:
                    least = np.maximum(least, np.partition(score, -k, axis=1)[:, -k])
                i, j = np.nonzero(near & (score >= (least - slack[q])[:, None]))
                found.append((q[i], j + part.start, (x[j] * queries[q[i]]).sum(axis=1)))
            asked, rows, products = (np.concatenate(column) for column in zip(*found))
            best = np.lexsort((self.ids[rows], -products, asked))
            asked, rows, products = asked[best], rows[best], products[best]
            rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
            worst[asked[rank == k - 1]] = np.maximum(worst[asked[rank == k - 1]], products[rank == k - 1])
            asked, rows, products = asked[rank < k], rows[rank < k], products[rank < k]
        return asked, self.ids[rows], products


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*df.schema, T.StructField(name, kind)])


def _projected(projection: Projection):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(projection.rows(matrix(batch.column(0)))), pa.list_(pa.float64()))], ["point"])

    return run


def _dealt(tree: tuple, projection: Projection):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cells_of(projection.rows(matrix(batch.column(1))), tree)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], ["vec_id", "embedding", "cell"])

    return run


def _reached(tree: tuple, projection: Projection, quantile: float):
    """The cells within each query's radius; without a radius, its own cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = cell_boxes(tree, projection.normal.shape[1])
        for batch in batches:
            x = matrix(batch.column(1))
            known = [w if w is not None and w > -np.inf else 0 for w in batch.column(2).to_pylist()]
            reach, cells = projection.distances(x, np.array(known)) * quantile, []
            for point, worst, radius in zip(projection.queries(x), batch.column(2).to_pylist(), reach):
                radius = 0 if worst is None else np.inf if worst == -np.inf else radius
                cells.append(np.flatnonzero(_gaps(point, low, high) <= radius)[: None if worst is not None else 1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], ["vec_id", "embedding", "worst", "cells"])

    return run


def _searched(projection: Projection, k: int, quantile: float):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if rows.num_rows and queries.num_rows:
            cell = Cell(rows.column("vec_id").to_numpy(), matrix(rows.column("embedding")), projection)
            own, worst = queries.column("vec_id").to_numpy(), queries.column("worst").fill_null(-np.inf).to_numpy()
            x, parts = matrix(queries.column("embedding")), []
            for start in range(0, len(own), _QUERIES):
                part = slice(start, start + _QUERIES)
                asked, ids, products = cell.search(own[part], x[part], k, worst[part], quantile)
                parts.append((own[part][asked], ids, products))
            found = [np.concatenate(column) for column in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, dimensions: int = 8, confidence: float = 0.97, cell_rows: int = 8192, sample_rows: int = 50_000, seed: int = 11
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query.

    Both tables need ``vec_id`` and ``embedding``, all of one dimension; other
    columns are ignored. Returns query_id, rank from 1, vec_id and score, the
    inner product in double precision; ties go to the smaller vec_id. A row is no
    neighbour of a query with its own vec_id. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do rows without a vec_id.

    Each true neighbour is missed with a probability of at most 1 - ``confidence``.
    The cells' boundaries are fitted on about ``sample_rows`` rows; every row is
    indexed. A cell with many equal vectors is searched in parts.
    """
    ship_package(vectors.sparkSession)
    sound = lambda df: df.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = stored(sound(vectors), "neighbour-rows")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, width, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding")), F.max(length)).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], empty)
    projection, quantile = Projection(width, longest, dimensions, seed), chi_square_quantile(confidence, dimensions)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(int(min(1, sample_rows / n) * 1_000_000) + 1)
    sample = rows.where(share).select("embedding").mapInArrow(_projected(projection), "point array<double>").toArrow()
    tree = split_tree(matrix(sample.column(0)), max(0, math.ceil(math.log2(n / cell_rows))))

    dealt = rows.mapInArrow(_dealt(tree, projection), _with(rows, "cell", T.LongType()))
    parts = stored(dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (4 * cell_rows)).alias("parts")), "neighbour-cells")
    dealt = stored(dealt.join(parts, "cell").select("vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part")), "neighbour-index")

    def search(asked: DataFrame, every_part: bool) -> DataFrame:
        reached = asked.mapInArrow(_reached(tree, projection, quantile), _with(asked, "cells", T.ArrayType(T.LongType())))
        reached = reached.select("vec_id", "embedding", "worst", F.explode("cells").alias("cell")).join(parts, "cell")
        reached = reached.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)) if every_part else F.lit(0).cast("long"))
        return dealt.groupBy("cell", "part").cogroup(reached.groupBy("cell", "part")).applyInArrow(
            _searched(projection, k, quantile), "query_id long, vec_id long, score double")

    asked = sound(queries).withColumn("worst", F.lit(None).cast("double"))
    near = stored(search(asked, False), "neighbour-first")
    first = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("found"))
    asked = stored(asked.join(first, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", F.coalesce("found", F.lit(float("-inf"))).alias("worst")), "neighbour-queries")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = search(asked, True).union(near).dropDuplicates(["query_id", "vec_id"])
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every row whose vec_id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
