import os

import pytest
from pyspark.sql import functions as F

from blockreach.functions import geometry as G
from blockreach.functions.projection import BOGOTA_TM, projection_for
from blockreach.plans import ingest, landing_jobs
from conftest import data_dir

DECODE_CASES = [
    ('{"x": -74.1, "y": 4.65, "z": 2600}', "point", [[(-74.1, 4.65)]], None),
    ('{"paths": [[[0,0],[1,1]], [[2,2],[3,3]]]}', "line", [[(0, 0), (1, 1)], [(2, 2), (3, 3)]], None),
    ('{"rings": [[[0,0],[0,1],[1,1],[0,0]]]}', "polygon", [[(0, 0), (0, 1), (1, 1), (0, 0)]], None),
    ('{"x": 1, "y": 2, "rings": [[[0,0],[0,1],[1,1],[0,0]]]}', "point", [[(1, 2)]], None),
    (None, None, None, "missing"),
    ("null", None, None, "unparseable"),
    ("[1, 2]", None, None, "unparseable"),
    ("not json at all", None, None, "unparseable"),
    ("{}", None, None, "unsupported"),
    ('{"x": 1}', None, None, "unsupported"),
    ('{"points": [[1,2]]}', None, None, "unsupported"),
    ('{"x": null, "y": null}', None, None, "bad_coordinates"),
    ('{"x": "NaN", "y": "NaN"}', None, None, "bad_coordinates"),
    ('{"x": "1.5", "y": 2}', None, None, "bad_coordinates"),
    ('{"rings": []}', None, None, "empty"),
    ('{"rings": [[]]}', None, None, "empty"),
    ('{"paths": [[[0,0],["a",1]]]}', None, None, "bad_coordinates"),
    ('{"rings": [[[0,0],[1]]]}', None, None, "bad_coordinates"),
    ('{"rings": [[[0,0,5],[1,0,5],[1,1,5]]], "spatialReference": {"wkid": 4326}}', "polygon",
     [[(0, 0), (1, 0), (1, 1)]], None),
    ('{"rings": [[[0,0,"a"],[1,-2.5e-1,{"m": 1}],[1,1,true]]]}', "polygon", [[(0, 0), (1, -0.25), (1, 1)]], None),
    ('{"paths": [[[0,0,[7]],[1,1]]]}', "line", [[(0, 0), (1, 1)]], None),
    ('{"rings": [[["a",0],[1,1]], []]}', None, None, "empty"),
    ('{"rings": [null, []]}', None, None, "empty"),
    ('{"rings": [[[0,0],["1",1]]]}', None, None, "bad_coordinates"),
    ('{"rings": 5}', None, None, "bad_coordinates"),
    ('{"x":1,"y":2} junk', None, None, "unparseable"),
    ('{"x":1,"y":2} ] junk', None, None, "unparseable"),
    ('{"x":1,"y":2}, {"x":1,"y":2}', None, None, "unparseable"),
    (' {"x":1,"y":2} \n', "point", [[(1, 2)]], None),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(DECODE_CASES)], "i int, g string")
    geom, reason = G.esri_decode(F.col("g"))
    rows = {r.i: r for r in df.select("i", geom.alias("geom"), reason.alias("reason")).collect()}
    for i, (_, kind, parts, why) in enumerate(DECODE_CASES):
        r = rows[i]
        assert r.reason == why, DECODE_CASES[i][0]
        if kind is None:
            assert r.geom is None
        else:
            assert r.geom.kind == kind
            assert [[(v.x, v.y) for v in p] for p in r.geom.parts] == [
                [(float(x), float(y)) for x, y in p] for p in parts
            ]


PROJECTION_POINTS = [
    (-74.077507916667, 4.596200416667, 1000000.000, 1000000.000),
    (-74.1, 4.65, 997504.379, 1005949.278),
    (-74.2, 4.47, 986405.433, 986045.738),
    (-74.0, 4.82, 1008597.835, 1024748.640),
]


def test_projection_points_python_and_spark(spark):
    df = spark.createDataFrame([(lon, lat) for lon, lat, _, _ in PROJECTION_POINTS], "lon double, lat double")
    x, y = BOGOTA_TM.forward_columns(F.col("lon"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    for (lon, lat, ex, ey), r in zip(PROJECTION_POINTS, got):
        px, py = BOGOTA_TM.forward(lon, lat)
        assert abs(px - ex) < 0.001 and abs(py - ey) < 0.001
        assert abs(r.x - ex) < 0.001 and abs(r.y - ey) < 0.001


def test_unknown_systems_are_refused():
    with pytest.raises(ValueError):
        projection_for(4326, 9999)
    fn = projection_for(3116, 3116)
    assert fn(1, 2) == (1, 2)


def test_rejects_partition_landed_features(spark):
    d = data_dir("sf0.01")
    landed = landing_jobs.landed(spark, d)
    n_landed = landed.count()
    n_rejects = ingest.rejects(landed).count()
    n_blocks = ingest.blocks_layer(landed).count()
    n_amen = ingest.amenity_layers(landed).count()
    assert n_rejects + n_blocks + n_amen == n_landed
    summary = ingest.reject_summary(landed).collect()
    assert sum(r.features for r in summary) == n_rejects
    assert all(0 < r.share <= 1 for r in summary)


def test_layers_decode_each_geometry_once(spark):
    landed = landing_jobs.landed(spark, data_dir("sf0.001"))
    for rows in (ingest.blocks_layer(landed), ingest.amenity_layers(landed), ingest.vertices(landed)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert not [line for line in plan if "Filter" in line and "from_json" in line]


def test_vertices_match_layers(spark):
    d = data_dir("sf0.001")
    verts = ingest.vertices(landing_jobs.landed(spark, d))
    blocks = landing_jobs.blocks(spark, d)
    n_block_vertices = blocks.select(F.size(F.flatten("geometry.parts")).alias("n")).agg(F.sum("n")).first()[0]
    assert verts.where(F.col("layer") == "manzanas").count() == n_block_vertices
