"""Origins of new blocks, school places and the monthly market against plain calculations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest

from blockreach.functions.geometry import GEOMETRY_TYPE
from blockreach.operators.listings import history, market_by_month
from blockreach.operators.overlap import shared_area
from blockreach.plans import service_jobs


def layer(spark, rows):
    shaped = [(i, code, {"kind": "polygon", "parts": [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]}) for i, code, rings in rows]
    return spark.createDataFrame(shaped, f"objectid long, mancodigo string, geometry {GEOMETRY_TYPE.simpleString()}")


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def edges(*rings):
    return np.array([(*p, *q) for ring in rings for p, q in zip(ring, ring[1:])], float)


def test_shared_areas_match_jts(spark):
    jts = spark._jvm.org.locationtech.jts
    reader = jts.io.WKTReader()
    rng = random.Random(4)

    def star():
        angles = sorted(rng.uniform(0, 6.283) for _ in range(9))
        x, y = 1e6 + rng.uniform(0, 60), 1e6 + rng.uniform(0, 60)
        points = [(x + r * np.cos(a), y + r * np.sin(a)) for a, r in ((a, rng.uniform(20, 60)) for a in angles)]
        return [*points, points[0]]

    compared = 0
    for _ in range(60):
        a, b = star(), star()
        shapes = [reader.read("POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in [(float(x), float(y)) for x, y in ring]) + "))") for ring in (a, b)]
        if all(s.isValid() for s in shapes):
            compared += 1
            assert shared_area(edges(a), edges(b)) == pytest.approx(shapes[0].intersection(shapes[1]).getArea(), abs=1e-3)
    assert compared > 20


def test_holes_and_touching_share_nothing():
    outer, hole = square(0, 0, 10), square(2, 2, 4)
    assert shared_area(edges(outer, hole), edges(square(3, 3, 2))) == 0
    assert shared_area(edges(outer, hole), edges(square(0, 0, 10))) == pytest.approx(84)
    assert shared_area(edges(outer), edges(square(10, 0, 5))) == 0


def test_origin_is_the_greatest_overlap(spark):
    old = layer(spark, [(5, "A", [square(0, 0, 10)]), (4, "B", [square(10, 0, 10)]), (3, None, [square(100, 0, 10)])])
    new = layer(spark, [(1, "x", [square(2, 0, 10)]), (2, "x", [square(5, 0, 10)]), (3, None, [square(101, 1, 2)]), (4, "far", [square(500, 0, 5)]), (6, "touching", [square(20, 0, 5)])])
    previous = spark.createDataFrame([("A", "n", "3"), ("A", "n", None), ("B", "m", "1")], "mancodigo string, barrio string, estrato string")
    found = {r.objectid: tuple(r)[2:] for r in service_jobs.origins(new, old, previous).collect()}
    assert found == {1: (5, "A", 80.0, "n", None), 2: (4, "B", 50.0, "m", "1"), 3: (3, None, 4.0, None, None), 4: (None, None, 0.0, None, None), 6: (None, None, 0.0, None, None)}


def test_school_places_are_shared(spark):
    blocks = layer(spark, [(1, "A", [square(0, 0, 10)]), (2, "A", [square(500, 0, 10)]), (3, None, [square(5000, 0, 10)])])
    at = lambda x: {"kind": "point", "parts": [[{"x": float(x), "y": 0.0}]]}
    schools = spark.createDataFrame([("s", 1, 100, at(0)), ("s", 2, 30, at(-700)), ("s", 3, None, at(0)), ("s", 4, 0, at(0)), ("s", 5, 70, at(90_000))],
                                    f"layer string, objectid long, cupos long, geometry {GEOMETRY_TYPE.simpleString()}")
    assert {tuple(r) for r in service_jobs.places_per_block(blocks, schools).collect()} == {(1, "A", 2, 80.0), (2, "A", 1, 50.0), (3, None, 0, 0.0)}


def test_market_by_month_matches_a_plain_calculation(spark):
    rng = random.Random(9)
    start = datetime(2025, 11, 20)
    rows = [(f"l{rng.randrange(60)}", start + timedelta(hours=rng.randrange(24 * 150)), rng.choice(["active", " ACTIVE", "sold", "draft", None]), "t", rng.choice([None, *range(100, 130)])) for _ in range(300)]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    found = {r.month: tuple(r)[1:] for r in market_by_month(history(spark.createDataFrame(rows * 2, "listing_id string, updated_at timestamp, status string, title string, price_cop long"))).collect()}
    month = lambda t: t.date().replace(day=1)
    state = lambda r: (r[2] or "").strip().lower()
    versions = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[1]):
        versions[r[0]].append(r)
    want = {}
    for m in {month(r[1]) for r in rows}:
        prices, n, events = [], 0, defaultdict(int)
        for own in versions.values():
            upto = [r for r in own if month(r[1]) <= m]
            if upto and state(upto[-1]) == "active":
                n += 1
                prices += [upto[-1][4]] if upto[-1][4] is not None else []
            last = None
            for i, r in enumerate(own):
                if month(r[1]) == m:
                    events[state(r)] += i == 0 or state(own[i - 1]) != state(r)
                    events["cut"] += None not in (r[4], last) and r[4] < last
                last = r[4] if r[4] is not None else last
        want[m] = (n, median(prices) if prices else None, events["active"], events["sold"], events["cut"])
    assert found == want
