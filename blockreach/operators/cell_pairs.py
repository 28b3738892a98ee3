"""Pairs of near shapes, put together and measured cell by cell.

A join would copy both outlines into every pair before the pair can be measured.
Here the shapes of both sides arrive sorted by grid cell, each once for each cell that
it covers; the pairs of a batch are only row numbers until their distance is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blockreach.operators.distance_kernel import pair_d2

_BOX_PAIRS = 1 << 20  # pairs whose boxes are compared at once
_SEGMENTS = 1 << 19  # segments of the pairs that are measured at once

Pairs = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def _numbers(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows.column(name).to_numpy(zero_copy_only=False)


def _slices(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of neighbours whose weights add up to about ``most``, at least one each."""
    total = np.cumsum(weights)
    start = 0
    while start < len(total):
        end = max(start + 1, int(np.searchsorted(total, total[start] - weights[start] + most, side="right")))
        yield slice(start, end)
        start = end


def _boxes(rows: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """xmin, ymin, xmax, ymax of the left and of the right shapes."""
    return tuple([_numbers(rows, f"{p}{side}") for side in ("xmin", "ymin", "xmax", "ymax")] for p in ("l_", "r_"))


def _gap2(l_box: list[np.ndarray], r_box: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the boxes of pairs."""
    gaps = (np.maximum(np.maximum(l_box[axis][left] - r_box[axis + 2][right], r_box[axis][right] - l_box[axis + 2][left]), 0.0) for axis in (0, 1))
    return sum(gap * gap for gap in gaps)


def candidates(batches: Iterator[pa.RecordBatch], keys: list[str], radius: float, cell: float) -> Iterator[Pairs]:
    """Rows and the numbers of left and right rows among them whose boxes lie within ``radius``.

    Rows come sorted by ``keys`` and then ``is_left``, so a cell's right shapes are known
    when its left ones come; those of the last cell are kept for the next batch.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        place = np.stack([_numbers(rows, k) for k in keys])
        first = np.flatnonzero(np.concatenate([[True], (place[:, 1:] != place[:, :-1]).any(axis=0)]))
        is_left = _numbers(rows, "is_left").astype(bool)
        rights = np.add.reduceat((~is_left).astype(np.int64), first)
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, rows.num_rows)))
        held = rows.slice(int(first[-1]), int(rights[-1])) if rights[-1] else None

        lefts = np.flatnonzero(is_left & (rights[group] > 0))
        width = np.power(8.0, _numbers(rows, "level")) * cell
        at = dict(zip(keys, place))
        l_box, r_box = _boxes(rows)
        for part in _slices(rights[group[lefts]], _BOX_PAIRS):
            some = lefts[part]
            n = rights[group[some]]
            left = np.repeat(some, n)
            right = np.arange(len(left)) + np.repeat(first[group[some]] - (np.cumsum(n) - n), n)
            near = _gap2(l_box, r_box, left, right) <= radius * radius
            left, right = left[near], right[near]
            near = np.ones(len(left), dtype=bool)
            for axis, name in enumerate(("cx", "cy")):
                near &= np.floor(np.maximum(l_box[axis][left], r_box[axis][right] - radius) / width[left]) == at[name][left]
            if near.any():
                yield rows, left[near], right[near]


def box_in_reach(rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Is every point of the left box within ``radius`` of the right shape's first probe?"""
    probes = rows.column("r_probes")
    first = probes.offsets.to_numpy()[right]
    far2 = 0.0
    for axis in "xy":
        p = probes.values.field(axis).to_numpy(zero_copy_only=False)[first]
        far = np.maximum(p - _numbers(rows, f"l_{axis}min")[left], _numbers(rows, f"l_{axis}max")[left] - p)
        far2 = far2 + far * far
    return far2 <= radius * radius


def taken(rows: pa.RecordBatch, names: list[str], left: np.ndarray, right: np.ndarray) -> list[pa.Array]:
    """Columns of pairs: ``l_`` columns from the left rows, others from the right ones."""
    at = {True: pa.array(left), False: pa.array(right)}
    return [rows.column(n).take(at[n.startswith("l_")]) for n in names]


_MEASURED = [f"{p}{c}" for p in ("l_", "r_") for c in ("segs", "probes", "area", "xmin", "ymin", "xmax", "ymax")]


def _measured_d2(rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, bound: float | None = None) -> np.ndarray:
    """Squared distances of pairs, as ``pair_d2`` has them, for some pairs at a time."""
    d2 = np.empty(len(left))
    sizes = [np.diff(rows.column(f"{p}segs").offsets.to_numpy()) for p in ("l_", "r_")]
    for part in _slices(sizes[0][left] + sizes[1][right], _SEGMENTS):
        shapes = pa.RecordBatch.from_arrays(taken(rows, _MEASURED, left[part], right[part]), names=_MEASURED)
        d2[part] = pair_d2(shapes, bound)
    return d2


def within(pairs: Iterator[Pairs], names: list[str], radius: float, with_distance: bool) -> Iterator[pa.RecordBatch]:
    """``names`` of the pairs at most ``radius`` apart, with their exact ``distance`` if asked for."""
    most = radius * radius
    for rows, left, right in pairs:
        d2 = np.zeros(len(left))
        open_ = np.arange(len(left)) if with_distance else np.flatnonzero(~box_in_reach(rows, left, right, radius))
        d2[open_] = _measured_d2(rows, left[open_], right[open_], None if with_distance else most)
        near = d2 <= most
        columns = taken(rows, names, left[near], right[near])
        if with_distance:
            columns.append(pa.array(np.sqrt(d2[near])))
        yield pa.RecordBatch.from_arrays(columns, names=[*names, "distance"] if with_distance else names)


def _first_vertices(rows: pa.RecordBatch, name: str, at: np.ndarray) -> list[np.ndarray]:
    first = rows.column(name).offsets.to_numpy()[at]
    return [rows.column(name).values.field(axis).to_numpy(zero_copy_only=False)[first] for axis in "xy"]


def counted(pairs: Iterator[Pairs], names: list[str], radii: list[float], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """``names`` of left shapes and, as ``columns``, how many right shapes are at most each of the rising ``radii`` apart.

    A pair is no nearer than its boxes and no farther apart than two of its vertices, so
    it is only measured if one of the radii lies between.
    """
    bounds = np.square(np.asarray(radii, dtype=np.float64))
    for rows, left, right in pairs:
        (lx, ly), (rx, ry) = _first_vertices(rows, "l_probes", left), _first_vertices(rows, "r_probes", right)
        radius = np.searchsorted(bounds, (lx - rx) ** 2 + (ly - ry) ** 2)  # the first that reaches
        open_ = np.flatnonzero(np.searchsorted(bounds, _gap2(*_boxes(rows), left, right)) < radius)
        radius[open_] = np.searchsorted(bounds, _measured_d2(rows, left[open_], right[open_]))
        # The pairs of a left shape stand together.
        first = np.flatnonzero(np.concatenate([[True], left[1:] != left[:-1]]))
        shape = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(left))))
        wide = len(bounds) + 1
        counts = np.bincount(shape * wide + radius, minlength=len(first) * wide).reshape(-1, wide).cumsum(axis=1)
        kept = taken(rows, names, left[first], right[first])
        yield pa.RecordBatch.from_arrays([*kept, *(pa.array(counts[:, k]) for k in range(len(bounds)))], names=[*names, *columns])
