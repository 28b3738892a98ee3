"""Landed feature-service pages: one copy per feature, and run audits.

A download run asks the feature service for the count of a filter, then pages
through it by offset.  Paging without a sort order loses and repeats
features, pages arrive late, and a run can stop on an error body.  The saved
pages land here:

* :func:`land_features` keeps one copy per (layer, objectid): the newest
  delivery by ``fetched_at``, then ``page_offset``, then ``run_id``.  Rows of
  runs that stopped on an error are ignored.  It is a grouped ``max`` of a
  struct, so repeated copies collapse map-side before the shuffle.
* :func:`audit_runs` compares each run's reported count with what landed.
* :func:`pages_to_refetch` lists the pages a restart must fetch again, and
  :func:`merge_landed` folds re-fetched pages into a landed table without
  landing any feature twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach import config

LANDED_COLUMNS = (
    "layer", "objectid", "run_id", "page_offset", "fetched_at",
    "mancodigo", "attributes", "geometry",
)


def feature_rows(block_features: DataFrame | None, amenity_features: DataFrame | None) -> DataFrame:
    """Every delivered row of every layer in one shape."""
    parts = []
    if block_features is not None:
        if config.BLOCK_KEY not in block_features.columns:
            raise ValueError(f"block features have no {config.BLOCK_KEY!r} column")
        parts.append(
            block_features.select(
                F.lit(config.BLOCK_LAYER).alias("layer"),
                "objectid", "run_id", "page_offset", "fetched_at",
                F.col(config.BLOCK_KEY).alias("mancodigo"),
                F.lit(None).cast("string").alias("attributes"),
                "geometry",
            )
        )
    if amenity_features is not None:
        parts.append(
            amenity_features.select(
                "layer", "objectid", "run_id", "page_offset", "fetched_at",
                F.lit(None).cast("string").alias("mancodigo"),
                "attributes", "geometry",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failed_runs(fetch_runs: DataFrame) -> DataFrame:
    return fetch_runs.where(F.col("error_body").isNotNull()).select("run_id")


def newest_copy(rows: DataFrame) -> DataFrame:
    """One row per (layer, objectid): latest fetched_at, page_offset, run_id."""
    order = ["fetched_at", "page_offset", "run_id"]
    rest = [c for c in rows.columns if c not in ("layer", "objectid", *order)]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy("layer", "objectid").agg(best).select(
        "layer", "objectid", *[F.col(f"_best.{c}").alias(c) for c in order + rest]
    ).select(*LANDED_COLUMNS)


def land_features(fetch_runs: DataFrame, block_features: DataFrame | None = None,
                  amenity_features: DataFrame | None = None) -> DataFrame:
    """The landed feature table: one current copy of every delivered feature."""
    rows = feature_rows(block_features, amenity_features)
    rows = rows.join(failed_runs(fetch_runs), "run_id", "left_anti")
    return newest_copy(rows)


def merge_landed(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold newly landed rows into a landed table; reruns change nothing."""
    return newest_copy(existing.select(*LANDED_COLUMNS).unionByName(new_rows.select(*LANDED_COLUMNS)))


def audit_runs(fetch_runs: DataFrame, block_features: DataFrame | None,
               amenity_features: DataFrame | None) -> DataFrame:
    """Per run: landed rows, distinct ids, shortfall and a status."""
    rows = feature_rows(block_features, amenity_features).select("run_id", "objectid")
    per_id = rows.groupBy("run_id", "objectid").agg(F.count(F.lit(1)).alias("_copies"))
    per_run = per_id.groupBy("run_id").agg(
        F.sum("_copies").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_ids")
    )
    out = fetch_runs.select("run_id", "layer", "reported_count", "error_body").join(
        per_run, "run_id", "left"
    )
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint")
    missing = F.col("reported_count") - distinct
    status = (
        F.when(F.col("error_body").isNotNull(), F.lit("error"))
        .when(F.col("reported_count").isNull(), F.lit("no_count"))
        .when(missing > 0, F.lit("short"))
        .when(missing < 0, F.lit("over"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "run_id", "layer", "reported_count",
        landed.alias("landed_rows"), distinct.alias("distinct_ids"),
        (landed - distinct).alias("repeated_rows"),
        missing.alias("missing"), status.alias("status"), "error_body",
    )


def pages_to_refetch(fetch_runs: DataFrame, block_features: DataFrame | None,
                     amenity_features: DataFrame | None) -> DataFrame:
    """Pages to fetch again: incomplete pages of good runs, whole failed runs."""
    good = fetch_runs.where(F.col("error_body").isNull() & F.col("reported_count").isNotNull())
    expected = good.select(
        "run_id", "layer", "reported_count", "batch_size",
        F.explode(
            F.sequence(
                F.lit(0).cast("bigint"),
                F.col("reported_count") - 1,
                F.col("batch_size").cast("bigint"),
            )
        ).alias("page_offset"),
    ).where(F.col("reported_count") > 0).select(
        "run_id", "layer", "page_offset",
        F.least(F.col("batch_size").cast("bigint"), F.col("reported_count") - F.col("page_offset")).alias("expected"),
    )
    rows = feature_rows(block_features, amenity_features).select("run_id", "page_offset", "objectid")
    landed = (
        rows.groupBy("run_id", "page_offset", "objectid").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("run_id", "page_offset").agg(F.count(F.lit(1)).alias("landed"))
    )
    short = (
        expected.join(landed, ["run_id", "page_offset"], "left")
        .select("run_id", "layer", "page_offset", "expected",
                F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"))
        .where(F.col("landed") < F.col("expected"))
    )
    whole = fetch_runs.where(
        F.col("error_body").isNotNull() | F.col("reported_count").isNull()
    ).select(
        "run_id", "layer",
        F.lit(None).cast("bigint").alias("page_offset"),
        F.lit(None).cast("bigint").alias("expected"),
        F.lit(None).cast("bigint").alias("landed"),
    )
    return short.unionByName(whole)
