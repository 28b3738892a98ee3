import math
import random

import pytest
from pyspark.sql import functions as F

import brute_geometry as BG
from blockreach.functions.geometry import GEOMETRY_TYPE
from blockreach.operators import spatial as S
from blockreach.plans import landing_jobs, proximity, proximity_jobs
from conftest import data_dir


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def geom(kind, parts):
    return {"kind": kind, "parts": [[{"x": float(x), "y": float(y)} for x, y in p] for p in parts]}


def blocks_df(spark, rows):
    schema = f"objectid bigint, mancodigo string, geometry {GEOMETRY_TYPE.simpleString()}"
    return spark.createDataFrame(rows, schema)


def features_df(spark, rows):
    schema = f"layer string, objectid bigint, geometry {GEOMETRY_TYPE.simpleString()}"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def hand_blocks(spark):
    return blocks_df(spark, [
        (1, "A", geom("polygon", [square(0, 0, 100, 100)])),
        (2, "B", geom("polygon", [square(1000, 0, 1100, 100)])),
        (3, "C", geom("polygon", [square(10000, 10000, 10100, 10100)])),
    ])


HAND_FEATURES = [
    (10, geom("point", [[(50, 50)]]), {"A"}),
    (11, geom("point", [[(50, 50)]]), {"A"}),
    (12, geom("point", [[(900, 50)]]), {"A", "B"}),
    (13, geom("point", [[(901, 50)]]), {"B"}),
    (14, geom("point", [[(-480, -640)]]), {"A"}),
    (15, geom("point", [[(-600, -600)]]), set()),
    (16, geom("line", [[(-2000, 500), (2000, 500)]]), {"A", "B"}),
    (17, geom("polygon", [square(-5000, -5000, 5000, 5000)]), {"A", "B"}),
    (18, geom("polygon", [square(-5000, -5000, 5000, 5000), square(-2000, -2000, 2000, 2000)]), set()),
    (19, geom("polygon", [square(20000, 20000, 20100, 20100), square(200, 0, 300, 100)]), {"A", "B"}),
]


@pytest.mark.parametrize("with_distance", [True, False])
def test_hand_cases(spark, hand_blocks, with_distance):
    feats = features_df(spark, [("f", fid, g) for fid, g, _ in HAND_FEATURES])
    got = proximity.pairs(hand_blocks, feats, 800.0, with_distance=with_distance).collect()
    by_feature = {}
    for r in got:
        by_feature.setdefault(r.feature_objectid, set()).add(r.mancodigo)
    for fid, _, expected in HAND_FEATURES:
        assert by_feature.get(fid, set()) == expected, fid
    counts = {}
    for r in got:
        if r.feature_objectid <= 15:
            counts[r.mancodigo] = counts.get(r.mancodigo, 0) + 1
    assert (counts.get("A", 0), counts.get("B", 0), counts.get("C", 0)) == (4, 2, 0)


def test_hand_distances(spark, hand_blocks):
    feats = features_df(spark, [("f", fid, g) for fid, g, _ in HAND_FEATURES])
    got = {(r.mancodigo, r.feature_objectid): r.distance
           for r in proximity.pairs(hand_blocks, feats, 800.0, with_distance=True).collect()}
    assert got[("A", 12)] == pytest.approx(800.0)
    assert got[("B", 12)] == pytest.approx(100.0)
    assert got[("A", 14)] == pytest.approx(800.0)
    assert got[("A", 10)] == 0.0
    assert got[("A", 17)] == 0.0
    assert got[("B", 19)] == pytest.approx(700.0)


def test_radius_zero_is_intersection(spark, hand_blocks):
    feats = features_df(spark, [
        ("parques", 1, geom("polygon", [square(100, 0, 200, 100)])),  # touches A along x=100
        ("parques", 2, geom("polygon", [square(100.5, 0, 200, 100)])),  # half a metre away
        ("parques", 3, geom("line", [[(-10, 50), (1200, 50)]])),  # crosses A and B
        ("parques", 4, geom("polygon", [square(20, 20, 30, 30)])),  # inside A
    ])
    got = {(r.mancodigo, r.feature_objectid) for r in proximity.pairs(hand_blocks, feats, 0.0).collect()}
    assert got == {("A", 1), ("A", 3), ("B", 3), ("A", 4)}


def _layer_rows(df):
    return [(r.objectid, r.mancodigo if "mancodigo" in df.columns else r.layer,
             (r.geometry.kind, [[(v.x, v.y) for v in p] for p in r.geometry.parts])) for r in df.collect()]


@pytest.fixture(scope="module")
def small_layers(spark):
    d = data_dir("sf0.001")
    blocks = landing_jobs.blocks(spark, d)
    amenities = landing_jobs.amenities(spark, d)
    return d, blocks, amenities


def test_within_distance_matches_brute_force(spark, small_layers):
    d, blocks, amenities = small_layers
    b = [(r.objectid, (r.geometry.kind, [[(v.x, v.y) for v in p] for p in r.geometry.parts]))
         for r in blocks.collect()]
    a = [((r.layer, r.objectid), (r.geometry.kind, [[(v.x, v.y) for v in p] for p in r.geometry.parts]))
         for r in amenities.collect()]
    expected, unsure = {}, set()
    for bid, bg in b:
        for fid, fg in a:
            dist = BG.distance(bg, fg)
            if 799.999 < dist <= 800.001:
                unsure.add((bid, fid))
            elif dist <= 800:
                expected[(bid, fid)] = dist
    got = {(r.block_objectid, (r.layer, r.feature_objectid)): r.distance
           for r in proximity_jobs.within_distance_join(spark, d).collect()}
    assert set(got) - unsure == set(expected)
    for key, dist in expected.items():
        assert got[key] == pytest.approx(dist, abs=0.002)
    counted = proximity.pairs(blocks, amenities, 800.0).collect()
    assert {(r.block_objectid, (r.layer, r.feature_objectid)) for r in counted} - unsure == set(expected)


def test_distances_agree_with_jts(spark, small_layers):
    d, blocks, amenities = small_layers
    jvm = spark._jvm
    geoms = {}
    for r in blocks.collect():
        geoms[("b", r.objectid)] = (r.geometry.kind, [[(v.x, v.y) for v in p] for p in r.geometry.parts])
    for r in amenities.collect():
        geoms[(r.layer, r.objectid)] = (r.geometry.kind, [[(v.x, v.y) for v in p] for p in r.geometry.parts])
    pairs = proximity_jobs.within_distance_join(spark, d).where(F.col("layer") == "parques")
    rows = pairs.orderBy("block_objectid", "feature_objectid").limit(300).collect()
    assert rows
    for r in rows:
        gb = BG.jts_geometry(jvm, *geoms[("b", r.block_objectid)])
        gf = BG.jts_geometry(jvm, *geoms[(r.layer, r.feature_objectid)])
        assert math.isclose(gb.distance(gf), r.distance, abs_tol=0.002)


def test_counts_are_consistent(spark, small_layers):
    d, blocks, amenities = small_layers
    pair_rows = proximity.pairs(blocks, amenities, 800.0)
    per_block = proximity.counts_per_block(blocks, pair_rows).collect()
    assert len(per_block) == blocks.count()
    total = sum(r.sitp_count + r.parques_count for r in per_block)
    assert total == pair_rows.count()
    true_counts = {(r.mancodigo, r.layer): r["count"] for r in proximity.counts_per_code(blocks, pair_rows).collect()}
    floor_counts = {(r.mancodigo, r.layer): r["count"]
                    for r in proximity.counts_per_code(blocks, pair_rows, floor_one=True).collect()}
    rows_per_code = {}
    empty_per_code = {}
    for r in per_block:
        if r.mancodigo is None:
            continue
        rows_per_code[r.mancodigo] = rows_per_code.get(r.mancodigo, 0) + 1
        for layer in ("sitp", "parques"):
            if r[f"{layer}_count"] == 0:
                empty_per_code[(r.mancodigo, layer)] = empty_per_code.get((r.mancodigo, layer), 0) + 1
    for key, c in floor_counts.items():
        assert c >= rows_per_code[key[0]]
        assert c - true_counts[key] == empty_per_code.get(key, 0)


def test_radius_sweep_is_monotone(spark, small_layers):
    d, _, _ = small_layers
    rows = proximity_jobs.radius_sweep_counts(spark, d).collect()
    per_block = {}
    for r in rows:
        per_block.setdefault(r.objectid, {})[r.radius_m] = r["count"]
    for counts in per_block.values():
        series = [counts[k] for k in sorted(counts)]
        assert series == sorted(series)
    multi = {r.objectid: r.sitp_count for r in proximity_jobs.multi_layer_counts(spark, d).collect()}
    assert all(per_block[o][800] == c for o, c in multi.items())


def test_radius_sweep_matches_brute_force(spark, small_layers):
    d, blocks, amenities = small_layers
    shape = lambda r: (r.geometry.kind, [[(v.x, v.y) for v in p] for p in r.geometry.parts])
    stops = [shape(r) for r in amenities.where("layer = 'sitp'").collect()]
    counts = {(r.objectid, r.radius_m): r["count"] for r in proximity_jobs.radius_sweep_counts(spark, d).collect()}
    for r in blocks.orderBy("objectid").limit(40).collect():
        away = [BG.distance(shape(r), stop) for stop in stops]
        for radius in (200, 400, 800, 1600):
            sure, most = (sum(x <= radius + slack for x in away) for slack in (-0.001, 0.001))
            assert sure <= counts[r.objectid, radius] <= most


def test_reach_of_amenities_tells_codes_apart(spark, small_layers):
    d, _, amenities = small_layers
    reached = {(r.layer, r.objectid): [] for r in amenities.select("layer", "objectid").collect()}
    for r in proximity_jobs.within_distance_join(spark, d).collect():
        reached[r.layer, r.feature_objectid].append(r.mancodigo)
    wanted = {k: (len(codes), len({*codes} - {None})) for k, codes in reached.items()}
    assert {(r.layer, r.objectid): (r.blocks, r.codes) for r in proximity_jobs.blocks_per_amenity(spark, d).collect()} == wanted
    assert any(blocks > codes for blocks, codes in wanted.values())


def test_join_has_no_cartesian_product(spark, small_layers):
    _, blocks, amenities = small_layers
    plan = proximity.pairs(blocks, amenities, 800.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("crowd", [3, 20_000])
def test_boxes_of_any_size_meet_exactly_once(spark, crowd):
    rng = random.Random(5)

    def boxes(n):
        for i in range(n):
            x, y, side = rng.uniform(0, 20_000), rng.uniform(0, 20_000), rng.choice([0, 0, 0, 150, 9_000, 10_000_000])
            yield i, x - side, y, x, y + side / 3

    def shapes(rows, prefix):
        frame = spark.createDataFrame(rows, "objectid long, xmin double, ymin double, xmax double, ymax double")
        return frame.toDF(*[prefix + c for c in frame.columns])

    left, right = list(boxes(60)), list(boxes(80))

    def gap(a, b, low, high):
        return max(a[low] - b[high], b[low] - a[high], 0)

    wanted = sorted((a[0], b[0]) for a in left for b in right if gap(a, b, 1, 3) ** 2 + gap(a, b, 2, 4) ** 2 <= 800**2)
    found = S.candidate_pairs(shapes(left, "l_"), shapes(right, "r_"), 800.0, crowd=crowd)
    assert sorted((r.l_objectid, r.r_objectid) for r in found.collect()) == wanted


def test_a_stray_vertex_covers_few_cells(spark):
    box = spark.createDataFrame([(-7_000_000.0, -400_000.0, 1_000_000.0, 1_000_000.0)], "r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    sized = S._with_level(box, "r_", 800.0, 800.0)
    assert S._with_cells(sized.withColumn("level", sized["own_level"]), "r_", 800.0, 800.0).count() <= 25
