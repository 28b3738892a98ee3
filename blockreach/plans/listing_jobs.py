"""Jobs over the property-listing change feed and its images."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach import config, session
from blockreach.functions import geometry as G
from blockreach.functions.projection import BOGOTA_TM
from blockreach.functions.urls import public_url
from blockreach.operators import listings as L
from blockreach.operators import ranking
from blockreach.operators import spatial as S
from blockreach.operators.medians import group_medians
from blockreach.operators.nearest_places import nearest_shapes
from blockreach.plans import proximity
from blockreach.plans.landing_jobs import amenities, blocks
from blockreach.sources.views import scan_view

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(spark, tables_dir, "listings")


def images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(spark, tables_dir, "listing_images")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.current_listings(changes(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed as a stored history with validity periods and price changes."""
    return session.written(L.history(changes(spark, tables_dir)), "listing_history")


def upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the current listing table and store it."""
    path = os.path.join(session.new_run_dir(spark, "current_listings"), "listings")
    current(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def late_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_changes(changes(spark, tables_dir))


def orphan_listing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose listing never appears in the feed, written to quarantine."""
    known = changes(spark, tables_dir).select("listing_id")
    orphans = images(spark, tables_dir).join(known, "listing_id", "left_anti").select(
        "image_id", "listing_id", "position", "path", "uploaded_at"
    )
    path = os.path.join(session.new_run_dir(spark, "orphan_images"), "images")
    orphans.write.parquet(path)
    return spark.read.parquet(path)


def image_public_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = images(spark, tables_dir)
    return df.select("image_id", "listing_id", "position", "path", public_url(F.col("path")).alias("url"))


def feed(current_rows: DataFrame, limit: int = config.FEED_LIMIT_DEFAULT) -> DataFrame:
    """Up to ``limit`` current listings by id, each with its cover URL."""
    ranking.check_range("limit", limit, 1)
    cols = [c for c in L.LISTING_COLUMNS if c != "ingested_at"]
    top = current_rows.orderBy(F.col("listing_id").asc()).limit(limit)
    return L.with_cover_url(top.select(*cols))


def listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(current(spark, tables_dir), 20)


def listing_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a client asks of the view of current listings: id, title, price and cover of the first twenty."""
    current(spark, tables_dir).createOrReplaceTempView("listings_feed")
    return scan_view(spark, "listings_feed", ["listing_id", "title", "price_cop", "cover_path"], 20, "listing_id")


def listing_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail replies for every id seen in the feed or the images."""
    cur = current(spark, tables_dir)
    requested = changes(spark, tables_dir).select("listing_id").unionByName(
        images(spark, tables_dir).select("listing_id")
    ).distinct()
    cur = cur.join(requested, "listing_id", "left_semi")
    return L.listing_details(cur, images(spark, tables_dir))


def export_listing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per current listing, written as JSON lines."""
    details = L.listing_details(current(spark, tables_dir), images(spark, tables_dir))
    doc = F.to_json(
        F.struct("listing", "images"),
        {"ignoreNullFields": "false", "timestampFormat": _TS_FORMAT, "timeZone": "UTC"},
    )
    out = details.select("listing_id", doc.alias("document"))
    path = os.path.join(session.new_run_dir(spark, "listing_details"), "documents")
    out.write.json(path)
    return spark.read.schema("listing_id string, document string").json(path)


# ------------------------------------------------------------ spatial

def listing_points(current_rows: DataFrame) -> DataFrame:
    """Current listings with a usable location as metric points."""
    x, y = BOGOTA_TM.forward_columns(F.col("lon"), F.col("lat"))
    point = F.struct(
        F.lit("point").alias("kind"),
        F.array(F.array(F.struct(x.alias("x"), y.alias("y")))).alias("parts"),
    )
    return current_rows.where(L.usable_location()).select(
        "listing_id", G.with_srid(point, config.METRIC_SRID)
    )


def listing_amenity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops and parks within 800 m of each current listing; null without a location."""
    cur = current(spark, tables_dir)
    pts = S.shape_columns(listing_points(cur), "l_", ["listing_id"])
    feats = proximity.amenity_shapes(amenities(spark, tables_dir))
    pair_rows = S.within_distance(pts, feats, config.RADIUS_M)
    counts = pair_rows.groupBy(F.col("l_listing_id").alias("listing_id")).agg(
        F.sum(F.when(F.col("r_layer") == config.STOP_LAYER, 1).otherwise(0)).alias("sitp_count"),
        F.sum(F.when(F.col("r_layer") == config.PARK_LAYER, 1).otherwise(0)).alias("parques_count"),
    )
    located = cur.select("listing_id", L.usable_location().alias("_ok"))
    out = located.join(counts, "listing_id", "left")
    return out.select(
        "listing_id",
        *[F.when(F.col("_ok"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
          for c in ("sitp_count", "parques_count")],
    )


def listing_nearby_places(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest stops and the ``k`` nearest parks of each current listing, however far, for its detail page."""
    places = session.written(amenities(spark, tables_dir), "amenities")
    points = S.shape_columns(listing_points(current(spark, tables_dir)), "l_", ["listing_id"])
    near = nearest_shapes(points, proximity.amenity_shapes(places), k, "listing_id")
    named = near.join(places.select("layer", "objectid", "nombre"), ["layer", "objectid"])
    return named.select("listing_id", "layer", "rank", F.col("objectid").alias("feature_objectid"), "nombre", "distance")


def listing_blocks(block_rows: DataFrame, cur: DataFrame) -> DataFrame:
    """(listing_id, block_objectid, mancodigo) for every block holding a listing."""
    pts = S.shape_columns(listing_points(cur), "r_", ["listing_id"])
    hits = S.within_distance(proximity.block_shapes(block_rows), pts, 0.0)
    return hits.select(
        F.col("r_listing_id").alias("listing_id"),
        F.col("l_objectid").alias("block_objectid"),
        F.col("l_mancodigo").alias("mancodigo"),
    )


def _block_scores(spark, tables_dir, cur) -> DataFrame:
    b = blocks(spark, tables_dir)
    scores = proximity.indicators_exact(b, amenities(spark, tables_dir))
    hits = listing_blocks(b, cur).join(
        scores.select("mancodigo", "sitp_score", "parques_score"), "mancodigo", "left"
    )
    placed = hits.select("listing_id").distinct()
    unplaced = cur.select("listing_id").join(placed, "listing_id", "left_anti").select(
        "listing_id", F.lit(None).cast("bigint").alias("block_objectid"),
        F.lit(None).cast("string").alias("mancodigo"),
        F.lit(None).cast("int").alias("sitp_score"), F.lit(None).cast("int").alias("parques_score"),
    )
    return hits.select("listing_id", "block_objectid", "mancodigo", "sitp_score", "parques_score").unionByName(unplaced)


def listing_block_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current listing's containing block(s) with that code's exact scores."""
    return _block_scores(spark, tables_dir, current(spark, tables_dir))


def _active() -> F.Column:
    return L.plain_status() == "active"


def listing_market_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.market_by_month(L.history(changes(spark, tables_dir)))


def listing_price_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price per square metre of active listings for each pair of stop and park scores of their blocks.

    A listing in several blocks counts once in each different pair.
    """
    cur = current(spark, tables_dir)
    area = F.col("area_m2")
    priced = cur.where(_active() & F.col("price_cop").isNotNull() & (area > 0) & (area < float("inf")))
    priced = priced.select("listing_id", (F.col("price_cop") / area).alias("price_m2"))
    scores = ["sitp_score", "parques_score"]
    placed = _block_scores(spark, tables_dir, cur).dropna(subset=scores).select("listing_id", *scores).distinct()
    found = group_medians(placed.join(priced, "listing_id"), scores, "price_m2")
    return found.select(*scores, F.col("rows").alias("listings"), F.col("median").alias("median_price_m2"))


def top_listings_by_block(spark: SparkSession, tables_dir: str, n: int = 20,
                          w_sitp: float = 1.0, w_parques: float = 1.0) -> DataFrame:
    """Active listings ranked by their best block's weighted score."""
    cur = current(spark, tables_dir)
    scored = _block_scores(spark, tables_dir, cur).where(
        F.col("sitp_score").isNotNull() & F.col("parques_score").isNotNull()
    )
    total = ranking.weighted_total({"sitp_score": w_sitp, "parques_score": w_parques})
    best = scored.groupBy("listing_id").agg(F.max(total).alias("total_score"))
    active = cur.where(_active()).select("listing_id", "price_cop")
    cand = best.join(active, "listing_id")
    order = [F.col("total_score").desc(), F.col("price_cop").asc_nulls_last(), F.col("listing_id").asc()]
    return ranking.top_n(cand, order, n).select("rank", "listing_id", "total_score", "price_cop")
