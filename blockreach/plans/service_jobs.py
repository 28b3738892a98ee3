"""From a map service's replies to finished layers, and an indicator table over any layers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach import config, session
from blockreach.operators import scoring
from blockreach.operators.overlap import greatest_overlaps
from blockreach.plans import indicator_jobs, ingest, proximity, refresh_jobs
from blockreach.plans.landing_jobs import blocks
from blockreach.sources import feature_pages, indicator_csv, layers, service_replies


def land_replies(replies: DataFrame) -> DataFrame:
    """Every feature of each layer, from a map service's count and page replies.

    Beside the features it writes ``fetch_runs``, one record for each download run,
    and ``run_audit``, which tells runs that delivered fewer features than counted.
    """
    spark = replies.sparkSession
    run_dir = session.new_run_dir(spark, "service_scan")
    service_replies.download_runs(replies).write.parquet(os.path.join(run_dir, "fetch_runs"))
    runs = spark.read.parquet(os.path.join(run_dir, "fetch_runs"))
    delivered = session.written(service_replies.delivered_features(replies), "delivered_features")
    feature_pages.audit_runs(runs, None, delivered).write.parquet(os.path.join(run_dir, "run_audit"))
    service_replies.landed_features(delivered, runs).write.parquet(os.path.join(run_dir, "features"))
    return spark.read.parquet(os.path.join(run_dir, "features")).select(*feature_pages.LANDED_COLUMNS)


def live_feature_service_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_replies(session.read_table(spark, tables_dir, "service_replies"))


def _text_member(name: str) -> Column:
    """A member of ``attributes`` if it is a text."""
    member = F.try_variant_get(F.try_parse_json("attributes"), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def service_layers(landed: DataFrame) -> DataFrame:
    """Landed features with usable geometry in EPSG:3116 and typed attributes."""
    rows = ingest.usable(landed)
    names = {"mancodigo": "MANCODIGO", "nombre": "NOMBRE", "sector": "SECTOR"}
    rows = rows.withColumns({column: _text_member(name) for column, name in names.items()})
    rows = rows.withColumn("cupos", F.from_json("attributes", "CUPOS long")["CUPOS"])
    return ingest.project(rows).select("layer", "objectid", *names, "cupos", "geometry", *ingest.BOX)


def ingest_service_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the service, quarantine unusable geometry and save one layer for each service layer."""
    landed = live_feature_service_scan(spark, tables_dir)
    run_dir = session.new_run_dir(spark, "service_layers")
    ingest.rejects(landed).write.parquet(os.path.join(run_dir, "rejects"))
    rows = session.written(service_layers(landed), "service_layer_rows")
    out = rows
    for i, (name,) in enumerate(rows.select("layer").distinct().orderBy("layer").collect()):
        path = layers.write_layer(rows.where(F.col("layer") == name), os.path.join(run_dir, name), config.METRIC_SRID)
        part = layers.read_layer(spark, path)
        out = out.unionByName(part) if i else part
    return out


def refreshed_for_layers(block_rows: DataFrame, features: DataFrame, previous: DataFrame, names: list[str],
                         radius: float = config.RADIUS_M) -> DataFrame:
    """Block codes with a count and a 1-5 score for each named layer, and all other columns of ``previous``.

    Counts follow the floor-of-one rule, summed over blocks that share a code; a
    null code has 0. Where a code has several previous rows, the greatest is carried.
    """
    new = {f"{name}_count": f"{name}_score" for name in names}
    near = proximity.pairs(block_rows, features.where(F.col("layer").isin(names)), radius)
    counts = refresh_jobs.floor_counts_on_rows(block_rows.select("objectid", "mancodigo"), near, names)
    kept = [c for c in previous.columns if c not in {"mancodigo", *new, *new.values()}]
    carried = previous.groupBy("mancodigo").agg(F.max(F.struct(*kept)).alias("carried")) if kept else previous.select("mancodigo").distinct()
    rows = counts.join(carried, "mancodigo", "left").select("mancodigo", *(F.col("carried")[c].alias(c) for c in kept), *new)
    scored = scoring.with_quintile_scores(session.written(rows, "layer_counts"), new)
    return scored.select("mancodigo", *kept, *(c for pair in new.items() for c in pair))


def refresh_any_layers(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("colegios", "ciclorrutas")) -> DataFrame:
    """Refresh the indicator table with schools and bicycle lanes, written as a new CSV snapshot."""
    features = ingest_service_layers(spark, tables_dir)
    table = refreshed_for_layers(blocks(spark, tables_dir), features, indicator_jobs.snapshot(spark, tables_dir), list(names))
    path = os.path.join(session.new_run_dir(spark, "refresh_any_layers"), "snapshot")
    indicator_csv.write_csv(table, path)
    return indicator_csv.read_csv_text(spark, path).select(*(F.col(c).cast(kind) for c, kind in table.dtypes))


def places_per_block(block_rows: DataFrame, schools: DataFrame, radius: float = config.RADIUS_M) -> DataFrame:
    """Each block's share of the places (``cupos``) of the schools in reach; a school deals its places equally to all blocks it reaches."""
    open_schools = schools.where(F.col("cupos") > 0)
    near = proximity.pairs(block_rows, open_schools, radius).select("block_objectid", F.col("feature_objectid").alias("school"))
    near = session.written(near, "schools-in-reach")
    shares = near.groupBy("school").agg(F.count(F.lit(1)).alias("reached")).join(open_schools.select(F.col("objectid").alias("school"), "cupos"), "school")
    got = near.join(shares.select("school", (F.col("cupos") / F.col("reached")).alias("share")), "school").groupBy(F.col("block_objectid").alias("objectid")).agg(
        F.count(F.lit(1)).alias("schools"), F.sum("share").alias("places"))
    return block_rows.select("objectid", "mancodigo").join(got, "objectid", "left").fillna(0, ["schools", "places"])


def school_places_per_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School places within walking distance of each block: few places matter more than few schools."""
    schools = ingest_service_layers(spark, tables_dir).where(F.col("layer") == "colegios")
    return places_per_block(blocks(spark, tables_dir), schools)


def origins(new_blocks: DataFrame, old_blocks: DataFrame, previous: DataFrame) -> DataFrame:
    """The old block that each new one overlaps most, with the neighbourhood and stratum on which that block's rows in ``previous`` agree."""
    found = greatest_overlaps(new_blocks, old_blocks)
    codes = old_blocks.select(F.col("objectid").alias("origin_objectid"), F.col("mancodigo").alias("origin_mancodigo"))
    places = previous.groupBy(F.col("mancodigo").alias("origin_mancodigo")).agg(*map(indicator_jobs.agreed, ("barrio", "estrato")))
    rows = new_blocks.select("objectid", "mancodigo").join(found.join(codes, "origin_objectid"), "objectid", "left").join(places, "origin_mancodigo", "left")
    return rows.select("objectid", "mancodigo", "origin_objectid", "origin_mancodigo", F.coalesce("overlap_m2", F.lit(0.0)).alias("overlap_m2"), "barrio", "estrato")


def new_block_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each newly split-off block was cut from, so that it inherits what is known of that place."""
    new = ingest_service_layers(spark, tables_dir).where(F.col("layer") == "manzanas_nuevas")
    return origins(new, blocks(spark, tables_dir), indicator_jobs.snapshot(spark, tables_dir))
