"""Areas that regions of two layers share.

Two outlines are cut into horizontal strips at every vertex and crossing. No edges
cross within a strip, so the shared width changes evenly there, and its width at
half height times the height is the exact area.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.operators import spatial as S
from blockreach.session import ship_package


def shared_area(a: np.ndarray, b: np.ndarray) -> float:
    """Area that two regions share, each given as the edges (x1, y1, x2, y2) of its rings, by the even-odd rule."""
    edges = np.concatenate((a, b))
    edges = edges - np.tile(edges[:, :2].min(axis=0), 2)  # small numbers keep more digits
    of_a = np.arange(len(edges)) < len(a)
    x, y = edges[:, 0], edges[:, 1]
    dx, dy = edges[:, 2] - x, edges[:, 3] - y
    levels = [y]
    for k in range(len(edges)):
        with np.errstate(divide="ignore", invalid="ignore"):
            slope = dx[k] * dy - dy[k] * dx
            own = ((x - x[k]) * dy - (y - y[k]) * dx) / slope
            other = ((x - x[k]) * dy[k] - (y - y[k]) * dx[k]) / slope
        levels.append(y[k] + dy[k] * own[(own > 0) & (own < 1) & (other > 0) & (other < 1)])
    levels = np.unique(np.concatenate(levels))
    area = 0.0
    for low, high in zip(levels, levels[1:]):
        middle = (low + high) / 2
        cut = np.flatnonzero((y < middle) != (y + dy < middle))
        at = x[cut] + dx[cut] * (middle - y[cut]) / dy[cut]
        order = np.argsort(at)
        in_a, in_b = (np.cumsum(side[cut][order]) % 2 == 1 for side in (of_a, ~of_a))
        area += (high - low) * np.diff(at[order])[(in_a & in_b)[:-1]].sum()
    return float(area)


def _areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("l_segs", "r_segs"):
            lists = batch.column(batch.schema.get_field_index(name))
            edges, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sides.append((np.stack([c.to_numpy() for c in edges.flatten()], axis=1), starts))
        (a, a_at), (b, b_at) = sides
        area = [shared_area(a[a_at[i] : a_at[i + 1]], b[b_at[i] : b_at[i + 1]]) for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(area, pa.float64())], ["objectid", "origin_objectid", "overlap_m2"])


def greatest_overlaps(left: DataFrame, right: DataFrame, least: float = 0.01) -> DataFrame:
    """For each polygon of ``left``, the polygon of ``right`` that shares the most area with it, the least objectid on a tie.

    Returns (objectid, origin_objectid, overlap_m2). Polygons that share less than
    ``least`` square metres with all others are left out, so touching ones are.
    """
    ship_package(left.sparkSession)
    polygon = F.col("geometry")["kind"] == "polygon"
    near = S.candidate_pairs(*(S.shape_columns(df.where(polygon), p, ["objectid"]) for df, p in ((left, "l_"), (right, "r_"))), 0.0)
    areas = near.select("l_objectid", "r_objectid", "l_segs", "r_segs").mapInArrow(_areas, "objectid long, origin_objectid long, overlap_m2 double")
    best = F.max_by(F.struct("origin_objectid", "overlap_m2"), F.struct("overlap_m2", -F.col("origin_objectid"))).alias("best")
    return areas.where(F.col("overlap_m2") >= least).groupBy("objectid").agg(best).select("objectid", "best.*")
