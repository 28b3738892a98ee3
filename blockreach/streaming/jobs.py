"""Structured Streaming jobs: landing pages, counts and listing upserts.

Each job reads its input tables as file streams, keeps its progress in a
checkpoint folder and writes to tables under the session's shared work
folder.  The jobs run with ``availableNow`` triggers: they process whatever
has arrived, in as many micro-batches as the source yields, and stop; run
again later, they pick up from the checkpoint.  Upserts go through
``foreachBatch`` into versioned tables (see ``streaming.tables``), which makes
replays after a failure harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach import config, session
from blockreach.functions.urls import public_url
from blockreach.operators import listings as L
from blockreach.plans import ingest, proximity
from blockreach.plans.landing_jobs import blocks
from blockreach.sources import feature_pages
from blockreach.streaming import tables


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream; the schema comes from the table itself."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    # A file stream needs a folder or a pattern; a single file becomes a
    # one-file pattern in its folder.
    source = path if os.path.isdir(path) else os.path.join(tables_dir, f"[{name[0]}]{name[1:]}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream_df: DataFrame, checkpoint: str, batch_fn=None, sink: str | None = None) -> None:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink).outputMode("append")
    writer.start().awaitTermination()


# ------------------------------------------------------------ landing

def land_feature_stream(spark: SparkSession, fetch_runs: DataFrame, block_stream: DataFrame | None,
                        amenity_stream: DataFrame | None, root: str) -> DataFrame:
    """Upsert streamed feature rows into the landed table under ``root``."""
    rows = feature_pages.feature_rows(block_stream, amenity_stream).join(
        feature_pages.failed_runs(fetch_runs), "run_id", "left_anti"
    )
    target = os.path.join(root, "landed")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        new = feature_pages.newest_copy(batch)
        prev = tables.latest_before(spark, target, batch_id)
        merged = new if prev is None else feature_pages.merge_landed(prev, new)
        tables.commit(spark, target, batch_id, merged)

    _run(rows, os.path.join(root, "checkpoint"), upsert)
    return tables.latest(spark, target).select(*feature_pages.LANDED_COLUMNS)


def stream_feature_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = session.read_table(spark, tables_dir, "fetch_runs")
    root = session.new_run_dir(spark, "stream_feature_landing")
    return land_feature_stream(
        spark, runs, stream_table(spark, tables_dir, "block_features"),
        stream_table(spark, tables_dir, "amenity_features"), root,
    )


# ------------------------------------------------------------ counts

def _signed_counts(block_shapes: DataFrame, landed_rows: DataFrame, sign: int) -> DataFrame:
    feats = ingest.amenity_layers(landed_rows)
    pair_rows = proximity.pairs(block_shapes, feats, config.RADIUS_M)
    return pair_rows.where(F.col("mancodigo").isNotNull()).groupBy("mancodigo", "layer").agg(
        (F.count(F.lit(1)) * F.lit(sign)).alias("count")
    )


def stream_counts(spark: SparkSession, fetch_runs: DataFrame, block_layer: DataFrame,
                  amenity_stream: DataFrame, root: str) -> DataFrame:
    """Per-code stop and park counts kept current as amenity pages stream in.

    Each micro-batch lands its features, then applies a delta: pairs of the
    new current copies count +1 and pairs of the copies they replace count
    -1, so only changed features are joined, never the whole layer.
    """
    session.ensure_checkpoint_dir(spark)
    block_rows = block_layer.checkpoint()
    codes = block_rows.where(F.col("mancodigo").isNotNull()).select("mancodigo").distinct()
    zero = codes.select(
        "mancodigo",
        F.explode(F.array(*[F.lit(l) for l in config.AMENITY_LAYERS])).alias("layer"),
        F.lit(0).cast("bigint").alias("count"),
    )
    landed_root = os.path.join(root, "landed")
    counts_root = os.path.join(root, "counts")
    rows = feature_pages.feature_rows(None, amenity_stream).join(
        feature_pages.failed_runs(fetch_runs), "run_id", "left_anti"
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = feature_pages.newest_copy(batch)
        prev = tables.latest_before(spark, landed_root, batch_id)
        merged = new if prev is None else feature_pages.merge_landed(prev, new)
        keys = new.select("layer", "objectid")
        current = merged.join(keys, ["layer", "objectid"], "left_semi")
        delta = _signed_counts(block_rows, current, 1)
        if prev is not None:
            replaced = prev.join(keys, ["layer", "objectid"], "left_semi")
            delta = delta.unionByName(_signed_counts(block_rows, replaced, -1))
        before = tables.latest_before(spark, counts_root, batch_id)
        base = zero if before is None else before
        updated = base.unionByName(delta).groupBy("mancodigo", "layer").agg(
            F.sum("count").cast("bigint").alias("count")
        )
        tables.commit(spark, landed_root, batch_id, merged)
        tables.commit(spark, counts_root, batch_id, updated)

    _run(rows, os.path.join(root, "checkpoint"), apply)
    out = tables.latest(spark, counts_root)
    return zero.select("mancodigo", "layer", "count") if out is None else out


def stream_block_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = session.read_table(spark, tables_dir, "fetch_runs")
    root = session.new_run_dir(spark, "stream_block_counts")
    return stream_counts(spark, runs, blocks(spark, tables_dir),
                         stream_table(spark, tables_dir, "amenity_features"), root)


# ------------------------------------------------------------ listings

def upsert_listing_stream(spark: SparkSession, change_stream: DataFrame, root: str) -> DataFrame:
    """Merge streamed listing changes into the current listing table."""
    rest = [c for c in L.LISTING_COLUMNS if c not in ("listing_id", "updated_at")]
    target = os.path.join(root, "current")

    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy("listing_id").agg(
            F.max(F.struct("updated_at", *rest)).alias("_cur"),
            F.array_distinct(F.flatten(F.collect_list("version_times"))).alias("version_times"),
        ).select("listing_id", "_cur.updated_at", *[F.col(f"_cur.{c}").alias(c) for c in rest],
                 "version_times")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        new = reduce(batch.withColumn("version_times", F.array("updated_at")))
        prev = tables.latest_before(spark, target, batch_id)
        merged = new if prev is None else reduce(prev.unionByName(new))
        tables.commit(spark, target, batch_id, merged)

    _run(change_stream, os.path.join(root, "checkpoint"), upsert)
    out = tables.latest(spark, target)
    return out.select(*L.LISTING_COLUMNS, F.size("version_times").cast("bigint").alias("versions"))


def stream_listing_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_run_dir(spark, "stream_listing_upserts")
    return upsert_listing_stream(spark, stream_table(spark, tables_dir, "listings"), root)


def stream_listing_cover_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every arriving change with its cover URL to an enriched table."""
    root = session.new_run_dir(spark, "stream_listing_cover_urls")
    changes = stream_table(spark, tables_dir, "listings")
    enriched = changes.select(
        "listing_id", "updated_at", "ingested_at", "cover_path",
        public_url(F.col("cover_path")).alias("cover_url"),
    )
    sink = os.path.join(root, "enriched")
    _run(enriched, os.path.join(root, "checkpoint"), sink=sink)
    return spark.read.parquet(sink)
