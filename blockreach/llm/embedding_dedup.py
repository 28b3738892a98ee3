"""Near-duplicate embeddings by tile products of int8 vectors with proven error bounds.

Vectors are dealt into blocks, and each pair of blocks is one task, a tile. In
a tile, vectors are scaled to unit length and rounded to int8. For each vector
the length of its rounding error is known, which bounds the error of every
product; only where the rounded product plus its bound reaches the threshold is
the cosine computed again in double precision. So no link is lost to rounding.

A tile returns the number of links of each vector and the few links that join
its groups, never all pairs, so a group that holds a third of all vectors costs
no more than other vectors. The number of tiles grows with the square of the
number of vectors: all pairs are compared, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.llm.tables import components, joining_links, stored
from blockreach.llm.vectors import matrix, usable
from blockreach.session import read_table, ship_package

_PART = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows rounded to int8, each row's scale, and the length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - rounded * scale[:, None], axis=1) + 1e-12
    # int8 values held as floats: products of so few bits are exact, and floats have the fast matrix product.
    exact = np.float32 if unit.shape[1] * 127**2 < 1 << 24 else np.float64
    return rounded.astype(exact), scale, error


def linked_pairs(a: np.ndarray, b: np.ndarray, qa: tuple, qb: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of unit rows whose cosine is at least ``threshold``."""
    (ra, sa, ea), (rb, sb, eb) = qa, qb
    near = (ra @ rb.T) * sa[:, None] * sb[None, :]
    near += ea[:, None] + ((1 + ea)[:, None] * eb[None, :])
    i, j = np.nonzero(near >= threshold)
    if not len(i):
        return i, j
    rows, cols = np.unique(i), np.unique(j)
    full = a[rows] @ b[cols].T
    exact = full[np.searchsorted(rows, i), np.searchsorted(cols, j)] >= threshold
    return i[exact], j[exact]


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ids, blocks = table.column("row").to_numpy(), table.column("block").to_numpy()
        unit = matrix(table.column("embedding"))
        unit /= np.abs(unit).max(axis=1)[:, None]
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        # A block with itself: each pair once. Two blocks: only pairs across.
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        same, split = low == high, 0 if low == high else int(np.searchsorted(blocks, high))
        parts = [slice(k, min(k + _PART, end)) for start, end in ((0, split), (split, len(ids))) for k in range(start, end, _PART)]
        short = {p.start: quantised(unit[p]) for p in parts}
        counts, group, links = np.zeros(len(ids), np.int64), list(range(len(ids))), []

        def root(x: int) -> int:
            while group[x] != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        for p in parts:
            for q in parts:
                if (q.start < p.start) if same else not (p.start < split <= q.start):
                    continue
                i, j = linked_pairs(unit[p], unit[q], short[p.start], short[q.start], threshold)
                if p is q:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                counts += np.bincount(i + p.start, minlength=len(ids)) + np.bincount(j + q.start, minlength=len(ids))
                nodes, at = np.unique(np.concatenate((i + p.start, j + q.start)), return_inverse=True)
                square = np.zeros((len(nodes), len(nodes)), bool)
                square[at[: len(i)], at[len(i) :]] = square[at[len(i) :], at[: len(i)]] = True
                for x, y in joining_links(square):
                    x, y = root(int(nodes[x])), root(int(nodes[y]))
                    if x != y:
                        group[max(x, y)] = min(x, y)
                        links.append((x, y))
        found = np.flatnonzero(counts)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({
            "a": np.concatenate((ids[found], ids[pairs[:, 0]])),
            "b": np.concatenate((ids[found], ids[pairs[:, 1]])),
            "links": np.concatenate((counts[found], np.zeros(len(pairs), np.int64))),
        })

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, block: int = 16384) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more, directly or through others.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id of the group), kept (vec_id is
    component_id). Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different dimensions.
    """
    ship_package(vectors.sparkSession)
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding"), "vectors")
    sound = rows.where(usable(F.col("embedding"))).select("row", "embedding", F.size("embedding").alias("dimension"))
    n = sound.count()
    # Small tables still get enough tiles to share out.
    blocks = max(-(-n // block), min(6, -(-n // _PART)), 1)
    own = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    tiles = sound.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "row", "block", "embedding", "dimension", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = stored(tiles.groupBy("dimension", "low", "high").applyInArrow(_tile(threshold), "a long, b long, links long"), "vector-links")
    groups = components(found.where("a <> b").select("a", "b"), "vector-groups")
    counts = found.where("a = b").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("n_links"))
    result = rows.select("row", "vec_id").join(counts, "row", "left").join(groups, F.col("row") == F.col("node"), "left").withColumn("group", F.coalesce("component", "row"))
    least = result.where("component is not null").groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return result.join(least, "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
