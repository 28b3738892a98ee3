"""Jobs over the landed feature pages: landing, audits, decoding, layers.

Every job takes a Spark session and the folder holding the landed tables
(``fetch_runs``, ``block_features``, ``amenity_features`` as Parquet) and
returns a DataFrame.  Jobs whose product is a table write it to a fresh run
folder under the session's shared work folder and return what was written,
read back, so the result is exactly the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach import config, session
from blockreach.plans import ingest
from blockreach.sources import feature_pages, layers


def raw_tables(spark: SparkSession, tables_dir: str):
    runs = session.read_table(spark, tables_dir, "fetch_runs")
    blocks = session.read_table(spark, tables_dir, "block_features")
    amenities = session.read_table(spark, tables_dir, "amenity_features")
    return runs, blocks, amenities


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current copy of every delivered feature of every layer (lazy)."""
    runs, blocks, amenities = raw_tables(spark, tables_dir)
    return feature_pages.land_features(runs, blocks, amenities)


def block_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block layer in EPSG:3116 (lazy, not written), for jobs that read it once."""
    runs, block_rows, _ = raw_tables(spark, tables_dir)
    return ingest.blocks_layer(feature_pages.land_features(runs, block_rows, None))


def blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block layer, written once, for jobs that read it more than once."""
    return session.written(block_layer(spark, tables_dir), "blocks")


def amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop and park layers in EPSG:3116 (lazy, not written)."""
    runs, _, amenity_rows = raw_tables(spark, tables_dir)
    return ingest.amenity_layers(feature_pages.land_features(runs, None, amenity_rows))


# ------------------------------------------------------------ landing jobs

def scan_feature_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every feature once, write the landed table and the run audit."""
    runs, block_rows, amenity_rows = raw_tables(spark, tables_dir)
    run_dir = session.new_run_dir(spark, "landed_features")
    audit = feature_pages.audit_runs(runs, block_rows, amenity_rows)
    audit.write.parquet(os.path.join(run_dir, "run_audit"))
    feature_pages.land_features(runs, block_rows, amenity_rows).write.partitionBy("layer").parquet(
        os.path.join(run_dir, "features")
    )
    out = spark.read.parquet(os.path.join(run_dir, "features"))
    return out.select(*feature_pages.LANDED_COLUMNS)


def fetch_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, block_rows, amenity_rows = raw_tables(spark, tables_dir)
    return feature_pages.audit_runs(runs, block_rows, amenity_rows)


def pages_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, block_rows, amenity_rows = raw_tables(spark, tables_dir)
    return feature_pages.pages_to_refetch(runs, block_rows, amenity_rows)


def approx_layer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and sketch-based distinct counts per layer, one pass each."""
    _, block_rows, amenity_rows = raw_tables(spark, tables_dir)
    blocks_part = block_rows.agg(
        F.lit(config.BLOCK_LAYER).alias("layer"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("objectid", 0.01).alias("distinct_features"),
        F.approx_count_distinct(config.BLOCK_KEY, 0.01).alias("distinct_codes"),
    )
    amenity_part = amenity_rows.groupBy("layer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("objectid", 0.01).alias("distinct_features"),
        F.lit(None).cast("bigint").alias("distinct_codes"),
    )
    return blocks_part.unionByName(amenity_part).select(
        "layer", F.col("rows").cast("bigint"), F.col("distinct_features").cast("bigint"),
        F.col("distinct_codes").cast("bigint"),
    )


# ------------------------------------------------------------ geometry jobs

def decode_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ingest.decode(landed(spark, tables_dir))
    return out.select("layer", "objectid", F.col("geometry_decoded").alias("geometry"))


def geometry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable features with their reason, written to a quarantine table."""
    out = ingest.rejects(landed(spark, tables_dir))
    path = os.path.join(session.new_run_dir(spark, "geometry_rejects"), "rejects")
    out.write.parquet(path)
    return spark.read.parquet(path)


def geometry_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reject_summary(landed(spark, tables_dir))


def reproject_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.vertices(landed(spark, tables_dir))


def ingest_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the runs, build the block layer and save it with its SRID."""
    runs, block_rows, amenity_rows = raw_tables(spark, tables_dir)
    if config.BLOCK_KEY not in block_rows.columns:
        raise ValueError(f"block features have no {config.BLOCK_KEY!r} column")
    run_dir = session.new_run_dir(spark, "block_layer")
    feature_pages.audit_runs(runs, block_rows, amenity_rows).write.parquet(os.path.join(run_dir, "run_audit"))
    path = layers.write_layer(block_layer(spark, tables_dir), os.path.join(run_dir, "layer"), config.METRIC_SRID)
    return layers.read_layer(spark, path)


def ingest_amenity_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save one metric layer per amenity; return both."""
    run_dir = session.new_run_dir(spark, "amenity_layers")
    all_layers = amenities(spark, tables_dir)
    out = None
    for name in config.AMENITY_LAYERS:
        path = layers.write_layer(
            all_layers.where(F.col("layer") == name), os.path.join(run_dir, name), config.METRIC_SRID
        )
        part = layers.read_layer(spark, path, key=None)
        out = part if out is None else out.unionByName(part)
    return out


def scan_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the block layer, then read it back with its checks."""
    run_dir = session.new_run_dir(spark, "scan_layer")
    path = layers.write_layer(block_layer(spark, tables_dir), os.path.join(run_dir, "layer"), config.METRIC_SRID)
    return layers.read_layer(spark, path, key=config.BLOCK_KEY)
