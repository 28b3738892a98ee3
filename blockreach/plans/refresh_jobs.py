"""Refreshing the indicator table from current blocks and amenities.

A refresh carries the previous table's attributes onto the current blocks,
recounts stops and parks near every block, rescores the counts over the new
table and writes a new snapshot folder.  It never writes where it reads, and
the same inputs always give the same rows, so a rerun after a stop is safe.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach import config, session
from blockreach.functions.geometry import with_srid
from blockreach.operators import scoring
from blockreach.operators import spatial as S
from blockreach.plans import indicator_jobs, proximity
from blockreach.plans.landing_jobs import amenities, block_layer, blocks
from blockreach.sources import indicator_csv, layers

CARRIED = config.CARRIED_COLUMNS


def one_row_per_code(previous: DataFrame) -> DataFrame:
    """The previous table reduced to one row per code, without the columns that a refresh computes.

    When copies disagree, the greatest (barrio, estrato, note) wins, then the
    greatest of any further columns in their order, so the choice is the same on
    every run.
    """
    computed = {"mancodigo", "objectid", *config.INDICATOR_COLUMNS} - {*CARRIED}
    present = [c for c in CARRIED if c in previous.columns] + [c for c in previous.columns if c not in computed and c not in CARRIED]
    best = F.max(F.struct(*present)).alias("_best")
    return previous.groupBy("mancodigo").agg(best).select(
        "mancodigo", *[F.col(f"_best.{c}").alias(c) for c in present]
    )


def align(block_rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Current block rows with the previous attributes of their code, if any."""
    carried = one_row_per_code(previous)
    out = block_rows.join(carried, "mancodigo", "left")
    for c in CARRIED:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def floor_counts_on_rows(block_rows: DataFrame, pair_rows: DataFrame,
                         layers_=config.AMENITY_LAYERS) -> DataFrame:
    """Per block row, the floor-of-one count summed over its code (null code 0)."""
    per_code = proximity.code_counts_wide(block_rows, pair_rows, floor_one=True, layers=layers_)
    out = block_rows.join(per_code, "mancodigo", "left")
    return out.withColumns({
        f"{l}_count": F.coalesce(F.col(f"{l}_count"), F.lit(0)).cast("bigint") for l in layers_
    })


def refreshed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current blocks with new counts and scores and all other columns of the previous table."""
    b = blocks(spark, tables_dir)
    pair_rows = proximity.pairs(b, amenities(spark, tables_dir), config.RADIUS_M)
    rows = floor_counts_on_rows(b.select("objectid", "mancodigo"), pair_rows)
    rows = align(rows, indicator_jobs.snapshot(spark, tables_dir))
    session.ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    scored = scoring.with_quintile_scores(
        rows, {"sitp_count": "sitp_score", "parques_count": "parques_score"}
    )
    further = [c for c in rows.columns if c not in config.INDICATOR_COLUMNS and c != "objectid"]
    return scored.select(*config.INDICATOR_COLUMNS, *further)


def refresh_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount, rescore and write a new snapshot; report conflicting old copies."""
    run_dir = session.new_run_dir(spark, "refresh_indicators")
    indicator_jobs.validate_snapshot_keys(spark, tables_dir).where("conflict").write.parquet(
        os.path.join(run_dir, "conflicting_codes")
    )
    table = refreshed_table(spark, tables_dir)
    path = os.path.join(run_dir, "snapshot")
    indicator_csv.write_csv(table, path)
    back = indicator_csv.typed(indicator_csv.read_csv_text(spark, path))
    return back.select(*config.INDICATOR_COLUMNS)


def align_to_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = block_layer(spark, tables_dir).select("objectid", "mancodigo")
    out = align(b, indicator_jobs.snapshot(spark, tables_dir))
    return out.select("objectid", "mancodigo", *CARRIED)


def duplicate_block_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = block_layer(spark, tables_dir)
    dup = b.where(F.col("mancodigo").isNotNull()).groupBy("mancodigo").agg(
        F.count(F.lit(1)).alias("block_rows")
    ).where(F.col("block_rows") >= 2)
    snap = indicator_jobs.snapshot(spark, tables_dir).groupBy("mancodigo").agg(
        F.count(F.lit(1)).alias("snapshot_rows")
    )
    return dup.join(snap, "mancodigo", "left").select(
        "mancodigo", F.col("block_rows").cast("bigint"),
        F.coalesce(F.col("snapshot_rows"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
    )


def indicator_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: added, removed, ambiguous, changed or same versus the old table."""
    vals = ("sitp_count", "sitp_score", "parques_count", "parques_score")
    new = refreshed_table(spark, tables_dir).where(F.col("mancodigo").isNotNull())
    new = new.groupBy("mancodigo").agg(F.max(F.struct(*vals)).alias("_n")).select(
        "mancodigo", *[F.col(f"_n.{v}").alias(f"new_{v}") for v in vals], F.lit(True).alias("_in_new")
    )
    old_rows = indicator_jobs.scan_indicator_csv(spark, tables_dir)
    old = old_rows.groupBy("mancodigo").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.struct(*vals)).alias("_o")
    ).select(
        "mancodigo", "_copies",
        *[F.when(F.col("_copies") == 1, F.col(f"_o.{v}")).alias(f"old_{v}") for v in vals],
    )
    both = new.join(old, "mancodigo", "full")
    differs = None
    for v in vals:
        d = ~F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
        differs = d if differs is None else differs | d
    state = (
        F.when(F.col("_copies").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.col("_copies") >= 2, F.lit("ambiguous"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        "mancodigo", state.alias("state"),
        *[F.col(f"{side}_{v}").cast("bigint" if v.endswith("count") else "int").alias(f"{side}_{v}")
          for v in vals for side in ("old", "new")],
    )


def count_on_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops near each block under the floor-of-one rule, as a layer and a CSV."""
    b = blocks(spark, tables_dir)
    stops = amenities(spark, tables_dir).where(F.col("layer") == config.STOP_LAYER)
    pair_rows = proximity.pairs(b, stops, config.RADIUS_M)
    counted = floor_counts_on_rows(b.select("objectid", "mancodigo"), pair_rows, (config.STOP_LAYER,))
    out = b.select("objectid", "geometry").join(counted, "objectid").select(
        "objectid", "mancodigo", with_srid(F.col("geometry"), config.METRIC_SRID), "sitp_count"
    )
    run_dir = session.new_run_dir(spark, "count_on_blocks")
    path = layers.write_layer(out, os.path.join(run_dir, "layer"), config.METRIC_SRID)
    saved = layers.read_layer(spark, path)
    indicator_csv.write_csv(saved.select(out.columns), os.path.join(run_dir, "csv"))
    return saved.select("objectid", "mancodigo", "geometry", "sitp_count")


def moved_features(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What distinguishes two states of amenity layers: features gone from their place, and features new at theirs."""
    where = ["layer", "objectid", "geometry"]
    before, after = before.select(where), after.select(where)
    return before.join(after, where, "left_anti"), after.join(before, where, "left_anti")


def refresh_changed(indicators: DataFrame, block_rows: DataFrame, gone: DataFrame, new: DataFrame,
                    radius: float = config.RADIUS_M) -> DataFrame:
    """``indicators`` brought up to date after features went and came; counts come from the blocks in reach of those alone.

    ``indicators`` holds mancodigo, sitp_count and parques_count for ``block_rows``
    as they are, from true counts. Each pair of a block and a changed feature adds or takes
    one. Adds ``<layer>_change``; all codes are scored anew, as ranks depend on all of them.
    """
    changed = gone.withColumn("by", F.lit(-1)).unionByName(new.withColumn("by", F.lit(1)))
    coded = block_rows.where(F.col("mancodigo").isNotNull())
    pairs = S.within_distance(proximity.block_shapes(coded), S.shape_columns(changed, "r_", ["layer", "objectid", "by"]), radius)
    names = {name: f"{name}_change" for name in config.AMENITY_LAYERS}
    changes = pairs.groupBy(F.col("l_mancodigo").alias("mancodigo")).agg(
        *(F.sum(F.when(F.col("r_layer") == name, F.col("r_by")).otherwise(0)).alias(change) for name, change in names.items()))
    old = indicators.select("mancodigo", *(f"{name}_count" for name in names))
    rows = old.join(changes, "mancodigo", "left").withColumns({change: F.coalesce(change, F.lit(0)) for change in names.values()})
    rows = session.written(rows.withColumns({f"{name}_count": F.col(f"{name}_count") + F.col(change) for name, change in names.items()}), "changed-counts")
    scored = scoring.with_quintile_scores(rows, {f"{name}_count": f"{name}_score" for name in names})
    return scored.select("mancodigo", *(f"{name}_{what}" for name in names for what in ("count", "score")), *names.values())


def refresh_after_changes(indicators: DataFrame, block_rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """A new indicator snapshot for the amenity layers ``after``, from the ``indicators`` that held for ``before``."""
    spark = indicators.sparkSession
    table = refresh_changed(indicators, block_rows, *moved_features(before, after))
    path = os.path.join(session.new_run_dir(spark, "refresh_after_changes"), "snapshot")
    indicator_csv.write_csv(table, path)
    return indicator_csv.read_csv_text(spark, path).select(*(F.col(c).cast(kind) for c, kind in table.dtypes))
