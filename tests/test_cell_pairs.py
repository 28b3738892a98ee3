import random

import numpy as np
import pytest

import brute_geometry as BG
from blockreach.functions.geometry import GEOMETRY_TYPE
from blockreach.operators import cell_pairs, distance_kernel
from blockreach.operators import spatial as S


def _shapes(spark, rows, prefix):
    made = [(i, {"kind": kind, "parts": [[{"x": float(x), "y": float(y)} for x, y in part] for part in parts]}) for i, (kind, parts) in enumerate(rows)]
    return S.shape_columns(spark.createDataFrame(made, f"id long, geometry {GEOMETRY_TYPE.simpleString()}"), prefix, ["id"])


def _square(x, y, side):
    return "polygon", [[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]


@pytest.mark.parametrize("crowd", [3, 4_000])
def test_cells_may_span_batches_and_be_split(spark, crowd):
    rng = random.Random(4)
    at = lambda: (rng.uniform(0, 3000), rng.uniform(0, 3000))
    left = [_square(*at(), rng.choice([20, 100, 9_000])) for _ in range(40)]
    right = [("point", [[at()]]) if i % 2 else _square(*at(), 60) for i in range(50)]
    wanted = {(i, k): d for i, a in enumerate(left) for k, b in enumerate(right) if (d := BG.distance(a, b)) <= 800}
    shapes = _shapes(spark, left, "l_"), _shapes(spark, right, "r_")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = S.tested_pairs(*shapes, 800.0, lambda pairs: cell_pairs.within(pairs, ["l_id", "r_id"], 800.0, True), "l_id long, r_id long, distance double", crowd=crowd).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(wanted)
    assert {(r.l_id, r.r_id): r.distance for r in found} == pytest.approx(wanted, abs=1e-6)


def test_outlines_are_not_copied_into_pairs(spark):
    near = S.within_distance(_shapes(spark, [_square(0, 0, 50)], "l_"), _shapes(spark, [("point", [[(90, 0)]])], "r_"), 800.0)
    assert "Join" not in near._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("crowd", [3, 4_000])
def test_counts_at_several_radii_match_distances(spark, crowd):
    rng = random.Random(6)
    at = lambda: (rng.uniform(0, 3000), rng.uniform(0, 3000))
    left = [_square(*at(), rng.choice([20, 100, 9_000])) for _ in range(40)] + [_square(90_000, 0, 20)]
    right = [("point", [[at()]]) if i % 2 else ("line", [[at(), at()]]) for i in range(60)]
    radii = [0, 200, 800]
    wanted = {(i, r): sum(BG.distance(a, b) <= r for b in right) for i, a in enumerate(left) for r in radii}
    shapes = _shapes(spark, left, "l_"), _shapes(spark, right, "r_")
    rows = S.tested_pairs(*shapes, 800.0, lambda pairs: cell_pairs.counted(pairs, ["l_id"], radii, ["a", "b", "c"]), "l_id long, a long, b long, c long", crowd=crowd).collect()
    found = dict.fromkeys(wanted, 0)
    for row in rows:
        for r, n in zip(radii, row[1:]):
            found[row.l_id, r] += n
    assert found == wanted


def test_counts_leave_the_join_without_pairs(spark):
    stops = [("point", [[(x, y)]]) for x in range(10, 310, 10) for y in range(10, 310, 10)]
    counts = S.counts_within(_shapes(spark, [_square(100, 100, 50)], "l_"), _shapes(spark, stops, "r_"), [500, 0])
    assert [tuple(r) for r in counts.collect()] == [(0, 36, 900)]


def test_boundaries_of_unlike_lengths_are_measured_together():
    rng = np.random.default_rng(2)
    sizes = [rng.integers(1, 30, 200) for _ in range(2)]
    starts = [np.concatenate([[0], np.cumsum(n)]) for n in sizes]
    a, b = ([rng.uniform(0, 100, off[-1]) + shift for _ in range(4)] for off, shift in zip(starts, (0, 150)))
    together = distance_kernel._apart_d2(starts[0], a, starts[1], b, np.arange(200))
    for i in range(200):
        one, other = ([x[off[i]:off[i + 1]] for x in side] for off, side in zip(starts, (a, b)))
        assert together[i] == pytest.approx(distance_kernel._detailed_d2(one, other, False))
