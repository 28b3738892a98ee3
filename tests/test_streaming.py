import datetime as dt
import os

from pyspark.sql import functions as F

from blockreach.operators import listings as L
from blockreach.sources import feature_pages
from blockreach.streaming import jobs as SJ
from blockreach.streaming import tables

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2026, 2, day, hour, tzinfo=UTC)


RUN_SCHEMA = ("run_id bigint, layer string, service_url string, where_clause string, out_fields string, "
              "batch_size int, out_sr int, reported_count bigint, started_at timestamp, error_body string")
AMENITY_SCHEMA = ("objectid bigint, layer string, run_id bigint, page_offset bigint, fetched_at timestamp, "
                  "attributes string, geometry string")


def _write_pages(spark, folder, pages, schema):
    """Each page becomes its own file so the stream sees several micro-batches."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(pages):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"page={i}"))
    return folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_landing_stream_keeps_newest_copy_across_batches(spark, tmp_path):
    runs = spark.createDataFrame([(1, "sitp", "u", "w", "*", 2000, 4326, 3, ts(1), None),
                                  (2, "sitp", "u", "w", "*", 2000, 4326, None, ts(1), "{}")], RUN_SCHEMA)
    near = '{"x": -74.1, "y": 4.65}'
    far = '{"x": -74.0, "y": 4.8}'
    pages = [
        [(1, "sitp", 1, 0, ts(2, 5), "{}", far), (2, "sitp", 1, 0, ts(2), "{}", near)],
        [(1, "sitp", 1, 2, ts(2, 1), "{}", near),  # arrives later but is older: must not win
         (3, "sitp", 1, 2, ts(2), "{}", near)],
        [(2, "sitp", 1, 0, ts(2), "{}", near), (9, "sitp", 2, 0, ts(3), "{}", near)],  # repeat; failed run
    ]
    folder = _write_pages(spark, str(tmp_path / "pages"), pages, AMENITY_SCHEMA)
    root = str(tmp_path / "landing")
    out = SJ.land_feature_stream(spark, runs, None, _stream(spark, folder, AMENITY_SCHEMA), root)
    got = {r.objectid: r for r in out.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].geometry == far
    assert len(tables.committed_versions(spark, os.path.join(root, "landed"))) >= 2
    batch = feature_pages.land_features(
        runs, None, spark.read.option("recursiveFileLookup", "true").parquet(folder))
    assert sorted(out.collect()) == sorted(batch.select(*out.columns).collect())
    again = SJ.land_feature_stream(spark, runs, None, _stream(spark, folder, AMENITY_SCHEMA), root)
    assert sorted(again.collect()) == sorted(out.collect())


LISTING_SCHEMA = (
    "listing_id string, updated_at timestamp, ingested_at timestamp, status string, title string, "
    "description string, price_cop bigint, area_m2 double, bedrooms int, lon double, lat double, cover_path string"
)


def test_listing_upserts_ignore_arrival_order(spark, tmp_path):
    def row(lid, up, ing, title):
        return (lid, ts(up), ts(ing), "active", title, None, 1, None, None, None, None, None)

    pages = [
        [row("a", 5, 5, "newest"), row("b", 1, 1, "b1")],
        [row("a", 3, 6, "late older"), row("b", 2, 6, "b2")],
        [row("a", 3, 6, "late older"), row("c", 1, 7, "c1")],
    ]
    folder = _write_pages(spark, str(tmp_path / "changes"), pages, LISTING_SCHEMA)
    out = SJ.upsert_listing_stream(spark, _stream(spark, folder, LISTING_SCHEMA), str(tmp_path / "cur"))
    got = {r.listing_id: r for r in out.collect()}
    assert got["a"].title == "newest" and got["a"].versions == 2
    assert got["b"].title == "b2" and got["c"].versions == 1
    batch = L.current_listings(spark.read.option("recursiveFileLookup", "true").parquet(folder))
    assert sorted(out.collect()) == sorted(batch.select(*out.columns).collect())
    assert out.where(F.col("title") == "late older").count() == 0
