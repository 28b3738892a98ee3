import json
from datetime import datetime, timedelta

import pytest

from blockreach.functions.geometry import GEOMETRY_TYPE
from blockreach.operators.listings import history
from blockreach.plans import indicator_jobs, service_jobs
from blockreach.sources import service_replies

START = datetime(2026, 1, 1)


def feature(objectid, name, geometry={"x": -74.1, "y": 4.6}, **more):
    return {"attributes": {"OBJECTID": objectid, "NOMBRE": name, **more}, "geometry": geometry}


def page(*features):
    return json.dumps({"features": features})


@pytest.fixture(scope="module")
def replies(spark):
    """Invented replies: run 1 recovers from an error, run 2 stops on one."""
    error = json.dumps({"error": {"code": 504}})
    rows = [  # run, count request, offset, body
        (1, True, 0, '{"count": 4}'),
        (1, False, 0, page(feature(1, "old"), feature(2, 7, CUPOS=30))),
        (1, False, 2, "<html>504</html>"),
        (1, False, 2, page(feature(3, "c", None, CUPOS="30"), feature(1, "new"), feature(1, "newest"))),
        (2, True, 0, '{"count": 2}'),
        (2, False, 0, page(feature(9, "lost"))),
        (2, False, 1, error),
    ]
    full = [(i, run, "schools", "https://maps.example.test/1", "1=1", "*", 4326, count, at, None if count else 2, START + timedelta(minutes=i), body)
            for i, (run, count, at, body) in enumerate(rows)]
    return spark.createDataFrame(full, "reply_id long, run_id long, layer string, service_url string, where_clause string, out_fields string, out_sr int, "
                                       "count_only boolean, result_offset long, result_record_count int, received_at timestamp, body string")


def test_runs_are_recorded_with_count_and_last_error(replies):
    runs = {r.run_id: r for r in service_replies.download_runs(replies).collect()}
    assert (runs[1].reported_count, runs[1].error_body, runs[1].batch_size, runs[1].started_at) == (4, None, 2, START)
    assert runs[2].reported_count == 2 and "504" in runs[2].error_body


def test_a_page_followed_by_other_text_is_a_failure(replies):
    # A made-up broken reply.
    broken = replies.where("reply_id = 0 or reply_id = 1").selectExpr("* except (body)", "if(count_only, body, concat(body, ' x')) as body")
    assert service_replies.download_runs(broken).first().error_body.endswith(" x")
    assert service_replies.delivered_features(broken).count() == 0


def test_replies_become_a_layer(spark, replies, tmp_path):
    replies.write.parquet(str(tmp_path / "service_replies.parquet"))
    landed = service_jobs.live_feature_service_scan(spark, str(tmp_path))
    assert {r.objectid: json.loads(r.attributes)["NOMBRE"] for r in landed.collect()} == {1: "newest", 2: 7, 3: "c"}
    layer = service_jobs.ingest_service_layers(spark, str(tmp_path)).collect()
    # A name that is a number is no name, and feature 3 has no geometry.
    assert sorted((r.objectid, r.nombre, r.cupos) for r in layer) == [(1, "newest", None), (2, None, 30)]


def test_refresh_keeps_every_other_column(spark):
    point = lambda x: ("point", [[(float(x), 0.0)]])
    blocks = spark.createDataFrame([(1, "A", point(0)), (2, "A", point(5000)), (3, "B", point(0)), (4, None, point(0))], f"objectid long, mancodigo string, geometry {GEOMETRY_TYPE.simpleString()}")
    schools = spark.createDataFrame([("schools", i, point(x)) for i, x in enumerate((0, 800, 801))], f"layer string, objectid long, geometry {GEOMETRY_TYPE.simpleString()}")
    previous = spark.createDataFrame([("A", "7", "x", "9"), ("C", "1", "y", "9")], "mancodigo string, sitp_count string, extra string, schools_count string")
    rows = service_jobs.refreshed_for_layers(blocks, schools, previous, ["schools"])
    assert rows.columns == ["mancodigo", "sitp_count", "extra", "schools_count", "schools_score"]
    # Code A: two near its first block, none near its second, which counts 1.
    assert sorted(map(tuple, rows.collect()), key=str) == [("A", "7", "x", 3, 5), ("A", "7", "x", 3, 5), ("B", None, None, 2, 3), (None, None, None, 0, 2)]


def test_access_by_stratum_and_neighbourhood(spark):
    indicators = spark.createDataFrame([("A", 0, 2), ("B", 3, 0), ("C", 4, 4)], "mancodigo string, sitp_count long, parques_count long")
    previous = spark.createDataFrame([("A", "1", "n"), ("A", "1", None), ("B", "1", "n"), ("C", "9", "n")], "mancodigo string, estrato string, barrio string")
    found = {(r.level, r.name): tuple(r)[2:] for r in indicator_jobs.access_equity(indicators, previous).collect()}
    assert found == {
        ("city", None): (3, 1, 1, 3.0, 2.0),
        ("estrato", "1"): (2, 1, 1, 1.5, 1.0), ("estrato", None): (1, 0, 0, 4.0, 4.0),
        ("barrio", "n"): (2, 0, 1, 3.5, 2.0), ("barrio", None): (1, 1, 0, 0.0, 2.0),
    }


def test_listing_history_has_no_gaps(spark):
    day = lambda n: START + timedelta(days=n)
    changes = [("a", day(3), "sold", "t", 90), ("a", day(1), "draft", "t", 100), ("a", day(2), "active", "t", None), ("a", day(1), "draft", "t", 100)]
    rows = history(spark.createDataFrame(changes, "listing_id string, updated_at timestamp, status string, title string, price_cop long"))
    assert [(r.version, r.valid_from, r.valid_to, r.price_change) for r in rows.orderBy("version").collect()] == [
        (1, day(1), day(2), None), (2, day(2), day(3), None), (3, day(3), None, -10)]
