"""Nearest places, faceted buffers, site planning and medians against brute force."""

import math
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

import brute_geometry as BG
from blockreach.functions.geometry import GEOMETRY_TYPE
from blockreach.operators import spatial as S
from blockreach.operators.coverage import greedy_sites
from blockreach.operators.faceted import points_in_faceted_buffers
from blockreach.operators.medians import group_medians
from blockreach.operators.nearest_places import nearest_shapes


def layer(spark, rows, key="objectid long"):
    """Rows of (key, layer, kind, parts) as a layer."""
    shaped = [(k, name, {"kind": kind, "parts": [[{"x": float(x), "y": float(y)} for x, y in part] for part in parts]}) for k, name, kind, parts in rows]
    return spark.createDataFrame(shaped, f"{key}, layer string, geometry {GEOMETRY_TYPE.simpleString()}")


def square(x, y, side):
    return [[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]


def test_nearest_places_match_brute_force(spark):
    rng = random.Random(1)
    spot = lambda: (rng.gauss(0, 300), rng.gauss(0, 300)) if rng.random() < 0.7 else (rng.uniform(-40_000, 90_000), rng.uniform(0, 50_000))
    places = [(i, "stop", "point", [[spot()]]) for i in range(120)]
    places += [(200 + i, "stop", "point", [[(5.0, 5.0)]]) for i in range(6)]  # ties
    places += [(300 + i, "park", "polygon", square(*spot(), rng.choice([20, 400, 9_000]))) for i in range(30)]
    places += [(400, "park", "line", [[(-30_000, 40_000), (60_000, 45_000)]]), (500, "rare", "point", [[(0, 0)]]), (501, "rare", "point", [[(9, 9)]])]
    asked = [(f"p{i}", "", "point", [[spot()]]) for i in range(150)] + [("tie", "", "point", [[(5.0, 5.0)]]), ("far", "", "point", [[(900_000, -900_000)]])]
    points = S.shape_columns(layer(spark, asked, "id string"), "l_", ["id"])
    found = defaultdict(list)
    for r in nearest_shapes(points, S.shape_columns(layer(spark, places), "r_", ["layer", "objectid"]), 3, "id").orderBy("rank").collect():
        found[r["id"], r["layer"]].append((r["objectid"], r["distance"]))
    for key, _, _, point in asked:
        for name in ("stop", "park", "rare"):
            want = sorted((BG.distance(("point", point), (kind, parts)), i) for i, own, kind, parts in places if own == name)[:3]
            assert [i for i, _ in found[key, name]] == [i for _, i in want], (key, name)
            assert all(abs(a - b) < 1e-5 for (_, a), (b, _) in zip(found[key, name], want))


def test_no_places_or_points(spark):
    none, one = layer(spark, []), layer(spark, [(1, "stop", "point", [[(0, 0)]])])
    for points, places in ((none, one), (one, none), (none, none)):
        left, right = S.shape_columns(points, "l_", ["objectid"]), S.shape_columns(places, "r_", ["layer", "objectid"])
        assert nearest_shapes(left.withColumnRenamed("l_objectid", "l_id"), right, 3, "id").count() == 0


def test_faceted_buffers_match_jts(spark):
    jts = spark._jvm.org.locationtech.jts
    reader, factory = jts.io.WKTReader(), jts.geom.GeometryFactory()
    rng = random.Random(2)
    shapes, buffers = [], {}
    for i in range(12):
        corners = sorted(rng.uniform(0, 2 * math.pi) for _ in range(rng.choice([3, 4, 6, 40])))
        ring = [(5000 * i + 90 * math.cos(a), 60 * math.sin(a)) for a in (corners if i % 2 else corners[::-1])]
        ring = [ring[0], *ring, ring[0]]  # a repeated vertex
        shapes.append((i, "", "polygon", [ring]))
        buffers[i] = reader.read(f"POLYGON(({', '.join(f'{x!r} {y!r}' for x, y in ring)}))").buffer(800.0, 16)
    points = []
    for i, _, _, parts in shapes:
        for _ in range(60):
            angle, near = rng.uniform(0, 2 * math.pi), rng.choice(parts[0])
            away = rng.choice([rng.uniform(0, 900), rng.uniform(798.5, 800.1)])
            points.append((len(points), "", "point", [[(near[0] + away * math.cos(angle), near[1] + away * math.sin(angle))]]))
    found = {(r["l_objectid"], r["r_objectid"]) for r in points_in_faceted_buffers(layer(spark, shapes), layer(spark, points), ["objectid"], ["objectid"], 800.0).collect()}
    band = 0
    for k, _, _, [[(x, y)]] in points:
        i = k // 60
        point = factory.createPoint(jts.geom.Coordinate(x, y))
        if buffers[i].getBoundary().distance(point) > 0.001:
            assert ((i, k) in found) == buffers[i].covers(point)
            band += 798.9 < BG.distance(("polygon", shapes[i][3]), ("point", [[(x, y)]])) <= 800 and (i, k) not in found
    assert band > 3  # points that a round buffer would hold


def test_faceted_buffers_of_holes_lines_and_spots(spark):
    shapes = [(1, "", "polygon", square(0, 0, 5000) + square(100, 100, 4800)), (2, "", "line", [[(0, 20_000), (900, 20_000)]]), (3, "", "polygon", [[(9e4, 9e4)] * 4])]
    points = [(1, "", "point", [[(2500, 2500)]]), (2, "", "point", [[(800, 2500)]]), (3, "", "point", [[(450, 20_700)]]), (4, "", "point", [[(9e4, 90_700)]]), (5, "", "point", [[(9e4, 90_900)]])]
    found = points_in_faceted_buffers(layer(spark, shapes), layer(spark, points), ["objectid"], ["objectid"], 800.0)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2), (2, 3), (3, 4)]


def test_faceted_buffers_do_not_copy_outlines_into_pairs(spark):
    found = points_in_faceted_buffers(layer(spark, [(1, "", "polygon", square(0, 0, 50))]), layer(spark, [(1, "", "point", [[(90, 20)]])]), ["objectid"], ["objectid"], 800.0)
    assert [tuple(r) for r in found.collect()] == [(1, 1)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("recount", [2, 1000])
def test_greedy_sites_match_a_plain_run(spark, recount):
    rng = random.Random(3)
    reach = {site: {rng.randrange(60) for _ in range(rng.randrange(9))} for site in range(50)}
    pairs = spark.createDataFrame([(s, t) for s, targets in reach.items() for t in targets], "site long, target long")
    want, served = [], set()
    for _ in range(30):
        gain, site = max((len(targets - served), -site) for site, targets in reach.items())
        if not gain:
            break
        want.append((-site, gain))
        served |= reach[-site]
    rounds = 8 if recount == 2 else 30
    assert greedy_sites(pairs, rounds, recount) == want[:rounds]
    assert greedy_sites(pairs.limit(0), 5) == []


def test_medians_of_groups(spark):
    rng = random.Random(4)
    values = {
        ("a", 1): [rng.gauss(0, 1) for _ in range(1001)], ("a", None): [rng.lognormvariate(0, 20) for _ in range(500)], (None, 2): [7.0] * 40,
        ("b", 1): [1.0, 2.0], ("b", 2): [-1e308, 1e308, 1.5e308], ("c", 1): [5.0], ("c", 2): [0.0] * 10 + [1e300] * 10, ("c", 3): [1.0, float(np.nextafter(1, 2))] * 3,
    }
    rows = [(*group, v) for group, own in values.items() for v in own] + [("a", 1, None), ("none", 1, None)]
    found = {(r["g"], r["h"]): (r["rows"], r["median"]) for r in group_medians(spark.createDataFrame(rows, "g string, h int, price double"), ["g", "h"], "price", parts=8).collect()}
    assert found == {group: (len(own), pytest.approx(median(own), rel=1e-15)) for group, own in values.items()}


def geometry(row):
    return row.geometry.kind, [[(v.x, v.y) for v in part] for part in row.geometry.parts]
