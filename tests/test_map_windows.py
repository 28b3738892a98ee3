"""Map windows and refreshes after changes against brute force."""

import random

import pytest

import brute_geometry as BG
from blockreach.functions.geometry import GEOMETRY_TYPE, bbox_columns
from blockreach.plans import proximity, refresh_jobs
from pyspark.sql import functions as F


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def shapes(rng, n):
    """Invented features of every kind, spread over 20 km."""
    out = []
    for i in range(n):
        x, y = rng.uniform(0, 20_000), rng.uniform(0, 20_000)
        kind = rng.choice(["point", "line", "polygon", "polygon"])
        parts = {"point": [[(x, y)]], "line": [[(x, y), (x + rng.uniform(-900, 900), y + 700)]], "polygon": [square(x, y, rng.choice([30, 300]))]}[kind]
        out.append((i, kind, parts))
    return out


def table(spark, rows, layer=None):
    shaped = [(i, layer, {"kind": kind, "parts": [[{"x": float(x), "y": float(y)} for x, y in part] for part in parts]}) for i, kind, parts in rows]
    df = spark.createDataFrame(shaped, f"objectid long, layer string, geometry {GEOMETRY_TYPE.simpleString()}")
    return df.withColumns(bbox_columns(F.col("geometry")))


@pytest.fixture(scope="module")
def features():
    frame = [square(-5000, -5000, 30_000), square(9000, 9000, 2000)]  # everything lies in it, but for its hole
    return shapes(random.Random(2), 1500) + [(9001, "polygon", frame), (9002, "point", [[(10_000, 10_000)]])]


@pytest.mark.parametrize("seed", [1, 2])
def test_refresh_of_changed_blocks_equals_a_full_one(spark, seed):
    rng = random.Random(seed)
    blocks = table(spark, [(i, "polygon", [square(rng.uniform(0, 20_000), rng.uniform(0, 20_000), 80)]) for i in range(300)])
    blocks = blocks.drop("layer").withColumn("mancodigo", F.when(F.col("objectid") % 9 > 0, (F.col("objectid") % 250).cast("string")))  # shared and null codes
    old = {name: shapes(rng, 200) for name in ("sitp", "parques")}
    new = {name: [(i, kind, [[(x + 300 * (i % 7 == 1), y) for x, y in part] for part in parts]) for i, kind, parts in rows if i % 7] for name, rows in old.items()}
    new["sitp"] += [(1000 + i, kind, parts) for i, kind, parts in shapes(rng, 30)]
    before, after = (table(spark, state["sitp"], "sitp").union(table(spark, state["parques"], "parques")) for state in (old, new))
    stored = proximity.indicators_exact(blocks, before)
    full = {r.mancodigo: tuple(r)[1:] for r in proximity.indicators_exact(blocks, after).collect()}
    counts = {r.mancodigo: r for r in stored.collect()}
    found = refresh_jobs.refresh_after_changes(stored, blocks, before, after).collect()
    assert {r.mancodigo: tuple(r)[1:5] for r in found} == full and len(found) == len(full)
    assert any(r.sitp_change for r in found)
    for r in found:
        assert (r.sitp_change, r.parques_change) == (r.sitp_count - counts[r.mancodigo].sitp_count, r.parques_count - counts[r.mancodigo].parques_count)
