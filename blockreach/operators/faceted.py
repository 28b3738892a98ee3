"""Points in a faceted buffer, tested without building the buffer.

Older tables were counted with buffers whose round corners are made of chords,
16 to a quarter circle, which fall short of the true circle.  Such a buffer is the
outline's inside, a rectangle outside each edge, and at each convex corner a fan of
triangles.  A point is tested against these directly, for a whole Arrow batch of
candidate pairs at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockreach.operators import cell_pairs
from blockreach.operators import spatial as S
from blockreach.operators.distance_kernel import _crosses, _pt_seg_d2
from blockreach.session import ship_package

_CHORD = math.radians(90 / 16)
_PAIRS = 10_000  # pairs tested at once
# A chord spans at most one and a half of these angles, so no fan is less deep than this share of the radius.
_LEAST_DEPTH = math.cos(0.75 * _CHORD)


def in_faceted_buffer(px: np.ndarray, py: np.ndarray, starts: np.ndarray, x: np.ndarray, y: np.ndarray, radius: float) -> np.ndarray:
    """Whether each point lies in the buffer of its ring.

    Rings lie end to end in ``x`` and ``y``, ring i from ``starts[i]`` to ``starts[i + 1]``,
    without a repeated vertex; each has at least two vertices.
    """
    sizes = np.diff(starts)
    pair = np.repeat(np.arange(len(sizes)), sizes)
    following = np.arange(len(x)) + 1
    following[starts[1:] - 1] = starts[:-1]
    before = np.empty_like(following)
    before[following] = np.arange(len(x))
    nx, ny = x[following], y[following]
    # Relative to the ring's first vertex, so that the area keeps its digits.
    ox, oy = x[starts[:-1]][pair], y[starts[:-1]][pair]
    area = np.add.reduceat((x - ox) * (ny - oy) - (nx - ox) * (y - oy), starts[:-1])
    turn = np.where(area < 0, -1.0, 1.0)[pair]  # 1 where the ring runs counterclockwise
    length = np.hypot(nx - x, ny - y)
    ux, uy = (nx - x) / length, (ny - y) / length
    outx, outy = turn * uy, -turn * ux
    rx, ry = px[pair] - x, py[pair] - y

    along, away = rx * ux + ry * uy, rx * outx + ry * outy
    hit = (along >= 0) & (along <= length) & (away >= 0) & (away <= radius)

    bend = turn * (ux[before] * uy - uy[before] * ux)
    angle = np.arctan2(np.abs(bend), ux[before] * ux + uy[before] * uy)
    convex = (bend > 0) | (angle > 3.14159)  # a spike turns back on itself
    step = angle / np.maximum(1, np.floor(angle / _CHORD + 0.5))
    from_x, from_y = outx[before], outy[before]
    at = np.arctan2(turn * (from_x * ry - from_y * rx), from_x * rx + from_y * ry)
    within = convex & (at >= 0) & (at <= angle)
    to_chord = np.mod(at, np.where(step > 0, step, 1)) - step / 2
    hit |= within & (np.hypot(rx, ry) * np.cos(to_chord) <= radius * np.cos(step / 2))
    inside = np.add.reduceat(_crosses(px[pair], py[pair], x, y, nx, ny).astype(np.int64), starts[:-1]) % 2 == 1
    return inside | np.logical_or.reduceat(hit, starts[:-1])


def _deep_in_hole(px: float, py: float, ring: list[dict], radius: float) -> bool:
    x, y = (np.array([v[a] for v in ring]) for a in "xy")
    edges = x, y, np.roll(x, -1), np.roll(y, -1)
    return bool(_crosses(px, py, *edges).sum() % 2 == 1 and _pt_seg_d2(px, py, *edges).min() > radius * radius)


def _tested(names: list[str], radius: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = batch.column("l_outline")
            starts = rings.offsets.to_numpy().astype(np.int64)
            hit = rings.is_null().to_numpy(zero_copy_only=False)  # settled before
            px, py = (batch.column(c).to_numpy() for c in ("r_xmin", "r_ymin"))
            if len(rings.values):  # polygons that are a single vertex
                first = np.minimum(starts[:-1], len(rings.values) - 1)
                x, y = (rings.values.field(a).to_numpy()[first] for a in "xy")
                hit = hit | (np.diff(starts) == 1) & (np.hypot(px - x, py - y) <= radius)
            open_ = np.flatnonzero(~hit & (np.diff(starts) > 1))
            if len(open_):
                taken = rings.take(pa.array(open_))
                points = taken.flatten()
                found = in_faceted_buffer(px[open_], py[open_], taken.offsets.to_numpy().astype(np.int64), points.field("x").to_numpy(), points.field("y").to_numpy(), radius)
                hit = hit.copy()
                hit[open_] = found
                holes = batch.column("l_holes")
                for i in np.flatnonzero(hit & (holes.value_lengths().fill_null(0).to_numpy() > 0)).tolist():
                    p = batch.column("r_xmin")[i].as_py(), batch.column("r_ymin")[i].as_py()
                    hit[i] = not any(_deep_in_hole(*p, ring, radius) for ring in holes[i].as_py())
            yield batch.select(names).filter(pa.array(hit))

    return run


def _outlined(pairs: Iterator[cell_pairs.Pairs], names: list[str], radius: float) -> Iterator[pa.RecordBatch]:
    """Pairs with the outline of the left shape, null where its whole box is in reach."""
    columns = [*names, "r_xmin", "r_ymin", "l_holes"]
    for rows, left, right in pairs:
        for start in range(0, len(left), _PAIRS):
            l, r = left[start:start + _PAIRS], right[start:start + _PAIRS]
            settled = cell_pairs.box_in_reach(rows, l, r, radius * _LEAST_DEPTH)
            outline = rows.column("l_outline").take(pa.array(l, mask=settled))
            yield pa.RecordBatch.from_arrays([*cell_pairs.taken(rows, columns, l, r), outline], names=[*columns, "l_outline"])


def _outline(ring: Column) -> Column:
    """A ring without repeated vertices in a row, the closing one included."""
    near = lambda v, i: F.get(ring, F.when(i == 0, F.size(ring) - 1).otherwise(i - 1))
    closed = F.when(F.element_at(ring, 1) == F.element_at(ring, -1), F.slice(ring, F.lit(1), F.greatest(F.lit(1), F.size(ring) - 1))).otherwise(ring)
    return F.filter(closed, lambda v, i: (i == 0) | (v != near(v, i)))


def points_in_faceted_buffers(shapes: DataFrame, points: DataFrame, keep: list[str], point_keep: list[str], radius: float) -> DataFrame:
    """Pairs (``l_`` and ``r_`` key columns) of a shape and a point in its faceted buffer.

    A polygon's first ring is its outline; further rings are holes, which take
    away only points more than ``radius`` from their edge.  Lines and points have
    true distances.
    """
    ship_package(shapes.sparkSession)
    is_area = F.col("geometry.kind") == "polygon"
    right = S.shape_columns(points, "r_", point_keep)
    left = S.shape_columns(shapes.where(is_area), "l_", [*keep, "geometry"]).drop("l_segs", "l_probes")
    parts = F.col("l_geometry.parts")
    # Only a hole wider than the radius on every side has points that far inside.
    wide = F.least(F.col("l_xmax") - F.col("l_xmin"), F.col("l_ymax") - F.col("l_ymin")) > 2 * radius
    holes = F.when(wide, F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))))
    left = left.withColumns({"l_outline": _outline(F.element_at(parts, 1)), "l_holes": holes}).drop("l_geometry")
    names = [*(f"l_{c}" for c in keep), *(f"r_{c}" for c in point_keep)]
    schema = T.StructType([(left if c.startswith("l_") else right).schema[c] for c in names])
    found = S.tested_pairs(left, right, radius, lambda pairs: _tested(names, radius)(_outlined(pairs, names, radius)), schema)
    others = shapes.where(~is_area)
    return found if others.isEmpty() else found.union(S.within_distance(S.shape_columns(others, "l_", keep), right, radius).select(*names))
