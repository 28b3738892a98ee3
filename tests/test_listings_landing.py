import datetime as dt
import json

from pyspark.sql import functions as F

from blockreach.functions.urls import public_url
from blockreach.operators import listings as L
from blockreach.plans import listing_jobs
from blockreach.sources import feature_pages
from conftest import data_dir

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


LISTING_SCHEMA = (
    "listing_id string, updated_at timestamp, ingested_at timestamp, status string, title string, "
    "description string, price_cop bigint, area_m2 double, bedrooms int, lon double, lat double, cover_path string"
)

# Made-up change feed: a late older change, an exact repeat, odd statuses and paths.
CHANGES = [
    ("a", ts(1), ts(1, 1), "draft", "t", None, 100, 50.0, 2, -74.1, 4.6, "a/c.jpg"),
    ("a", ts(3), ts(3, 1), "active", "t2", "d", 120, 50.0, 2, -74.1, 4.6, "a/c 2.JPG"),
    ("a", ts(2), ts(5), " ACTIVE", "late", None, 90, None, None, None, None, None),
    ("a", ts(2), ts(5), " ACTIVE", "late", None, 90, None, None, None, None, None),
    ("b", ts(4), ts(4, 2), "sold", "b", None, None, None, None, 0.0, 0.0, ""),
]


def test_current_listing_is_newest_change(spark):
    df = spark.createDataFrame(CHANGES, LISTING_SCHEMA)
    cur = {r.listing_id: r for r in L.current_listings(df).collect()}
    assert cur["a"].title == "t2" and cur["a"].versions == 3
    assert cur["b"].versions == 1 and cur["b"].cover_path == ""
    twice = L.current_listings(df.unionByName(df))
    assert sorted(twice.collect()) == sorted(L.current_listings(df).collect())


def test_late_changes(spark):
    same_hour = [
        ("c", ts(6, 0), dt.datetime(2026, 1, 6, 5, 30, tzinfo=UTC), "draft", "new", None, 1, None, None, None, None, None),
        ("c", ts(5, 0), dt.datetime(2026, 1, 6, 5, 45, tzinfo=UTC), "draft", "old", None, 1, None, None, None, None, None),
    ]
    df = spark.createDataFrame(CHANGES + same_hour, LISTING_SCHEMA)
    late = sorted(L.late_changes(df).collect())
    assert [(r.listing_id, r.updated_at.day) for r in late] == [("a", 2), ("c", 5)]
    assert late[1].newest_before == ts(6).replace(tzinfo=None)
    r = late[0]
    naive = (ts(2).replace(tzinfo=None), ts(3).replace(tzinfo=None))
    assert (r.listing_id, r.updated_at, r.newest_before) == ("a", *naive)
    assert r.delay_seconds == 3 * 86400


def test_public_urls(spark):
    df = spark.createDataFrame([(None,), ("",), ("a b.jpg",), ("Ñ/x.JPG",)], "p string")
    got = [r.u for r in df.select(public_url(F.col("p"), "https://example.test/").alias("u")).collect()]
    prefix = "https://example.test/storage/v1/object/public/listing-images/"
    assert got == [None, None, prefix + "a b.jpg", prefix + "Ñ/x.JPG"]


def test_details_nest_images_in_order(spark):
    cur = L.current_listings(spark.createDataFrame(CHANGES, LISTING_SCHEMA))
    images = spark.createDataFrame([
        (1, "a", 1, "p1.jpg", ts(1)),
        (2, "a", 0, "z.jpg", ts(1)),
        (3, "a", 0, "b.jpg", ts(1)),
        (4, "a", None, "n.jpg", ts(1)),
        (5, "a", 0, None, ts(1)),
        (6, "zzz", 0, "orphan.jpg", ts(1)),
    ], "image_id bigint, listing_id string, position int, path string, uploaded_at timestamp")
    rows = {r.listing_id: r for r in L.listing_details(cur, images).collect()}
    assert set(rows) == {"a", "b"}
    assert [i.image_id for i in rows["a"].images] == [3, 2, 5, 1, 4]
    assert rows["a"].images[2].url is None
    assert rows["b"].images == []
    assert rows["a"].listing.cover_url.endswith("/listing-images/a/c 2.JPG")
    assert rows["b"].listing.cover_url is None


def test_listing_jobs_on_landed_tables(spark):
    d = data_dir("sf0.01")
    details = listing_jobs.listing_detail(spark, d)
    orphans = listing_jobs.orphan_listing_images(spark, d)
    n_images = listing_jobs.images(spark, d).count()
    nested = details.select(F.size("images").alias("n")).agg(F.sum("n")).first()[0]
    assert nested + orphans.count() == n_images
    docs = listing_jobs.export_listing_details(spark, d).collect()
    assert len(docs) == listing_jobs.current(spark, d).count()
    doc = json.loads(docs[0].document)
    assert set(doc) == {"listing", "images"} and "cover_url" in doc["listing"]
    feed = listing_jobs.listing_feed(spark, d).collect()
    assert len(feed) == 20 and [r.listing_id for r in feed] == sorted(r.listing_id for r in feed)


RUN_SCHEMA = ("run_id bigint, layer string, service_url string, where_clause string, out_fields string, "
              "batch_size int, out_sr int, reported_count bigint, started_at timestamp, error_body string")
BLOCK_SCHEMA = "objectid bigint, run_id bigint, page_offset bigint, fetched_at timestamp, mancodigo string, geometry string"


def _runs(spark):
    return spark.createDataFrame([
        (1, "manzanas", "u", "w", "MANCODIGO", 2, 4326, 5, ts(1), None),
        (2, "manzanas", "u", "w", "MANCODIGO", 2, 4326, None, ts(2), '{"error": "made-up failure"}'),
    ], RUN_SCHEMA)


def _blocks(spark):
    g = '{"x": -74.1, "y": 4.6}'
    return spark.createDataFrame([
        (1, 1, 0, ts(1), "001", g),
        (2, 1, 0, ts(1), "002", g),
        (2, 1, 2, ts(1, 5), "002", '{"x": -74.2, "y": 4.6}'),  # repeated on a later page
        (3, 1, 2, ts(1), "003", g),
        (3, 1, 2, ts(1), "003", g),  # exact repeat
        (4, 2, 0, ts(2), "004", g),  # from the failed run
    ], BLOCK_SCHEMA)


def test_landing_keeps_newest_copy(spark):
    landed = {r.objectid: r for r in feature_pages.land_features(_runs(spark), _blocks(spark), None).collect()}
    assert set(landed) == {1, 2, 3}
    assert landed[2].page_offset == 2 and "-74.2" in landed[2].geometry
    again = feature_pages.merge_landed(feature_pages.land_features(_runs(spark), _blocks(spark), None),
                                       feature_pages.land_features(_runs(spark), _blocks(spark), None))
    assert again.count() == 3


def test_audit_and_refetch(spark):
    audit = {r.run_id: r for r in feature_pages.audit_runs(_runs(spark), _blocks(spark), None).collect()}
    assert (audit[1].landed_rows, audit[1].distinct_ids, audit[1].repeated_rows) == (5, 3, 2)
    assert audit[1].missing == 2 and audit[1].status == "short"
    assert audit[2].status == "error" and audit[2].missing is None
    pages = {(r.run_id, r.page_offset): r for r in feature_pages.pages_to_refetch(_runs(spark), _blocks(spark), None).collect()}
    # Page 2 holds ids 2 (a repeat from page 0) and 3, so it is complete.
    assert set(pages) == {(1, 4), (2, None)}
    assert (pages[(1, 4)].expected, pages[(1, 4)].landed) == (1, 0)
