"""Counting amenities near blocks and scoring the counts.

The pair join (``operators.spatial``) is the only expensive step.  Counts are
built with the union-then-aggregate pattern: every block contributes a zero
row and every pair a one, and a single hash aggregation (with map-side
partial sums) yields per-block or per-code counts including the zeros.  That
replaces a left join of counts onto blocks and its second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach import config
from blockreach.session import ensure_checkpoint_dir
from blockreach.operators import ranking, scoring
from blockreach.operators import spatial as S


def block_shapes(blocks: DataFrame) -> DataFrame:
    return S.shape_columns(blocks, "l_", ["objectid", "mancodigo"])


def amenity_shapes(amenities: DataFrame) -> DataFrame:
    return S.shape_columns(amenities, "r_", ["layer", "objectid"])


def pairs(blocks: DataFrame, amenities: DataFrame, radius: float = config.RADIUS_M,
          with_distance: bool = False, cell: float | None = None) -> DataFrame:
    """Block and amenity pairs within ``radius`` metres (exact planar distance)."""
    out = S.within_distance(block_shapes(blocks), amenity_shapes(amenities), radius,
                            with_distance=with_distance, cell=cell)
    cols = [
        F.col("l_objectid").alias("block_objectid"),
        F.col("l_mancodigo").alias("mancodigo"),
        F.col("r_layer").alias("layer"),
        F.col("r_objectid").alias("feature_objectid"),
    ]
    if with_distance:
        cols.append("distance")
    return out.select(*cols)


def counts_per_block(blocks: DataFrame, pair_rows: DataFrame,
                     layers=config.AMENITY_LAYERS) -> DataFrame:
    """objectid, mancodigo and ``<layer>_count`` for every block row (0 if none)."""
    zero = blocks.select("objectid", "mancodigo", *[F.lit(0).alias(f"{l}_count") for l in layers])
    ones = pair_rows.select(
        F.col("block_objectid").alias("objectid"), "mancodigo",
        *[F.when(F.col("layer") == l, 1).otherwise(0).alias(f"{l}_count") for l in layers],
    )
    return zero.unionByName(ones).groupBy("objectid", "mancodigo").agg(
        *[F.sum(f"{l}_count").cast("bigint").alias(f"{l}_count") for l in layers]
    )


def _coded_counts_per_block(blocks: DataFrame, pair_rows: DataFrame, layers) -> DataFrame:
    """Per-block counts for block rows with a code; rows without one give nothing."""
    coded = F.col("mancodigo").isNotNull()
    return counts_per_block(blocks.where(coded), pair_rows.where(coded), layers)


def counts_per_code(blocks: DataFrame, pair_rows: DataFrame, floor_one: bool = False,
                    layers=config.AMENITY_LAYERS) -> DataFrame:
    """mancodigo, layer, count over non-null codes; repeated codes add up.

    With ``floor_one`` each block row without a pair adds 1, as a left outer
    spatial join followed by a row count does.
    """
    per_block = _coded_counts_per_block(blocks, pair_rows, layers)
    stacked = per_block.select(
        "mancodigo",
        F.explode(F.array(*[
            F.struct(F.lit(l).alias("layer"), F.col(f"{l}_count").alias("m")) for l in layers
        ])).alias("_c"),
    ).select("mancodigo", "_c.layer", "_c.m")
    m = F.greatest(F.col("m"), F.lit(1)) if floor_one else F.col("m")
    return stacked.groupBy("mancodigo", "layer").agg(F.sum(m).cast("bigint").alias("count"))


def code_counts_wide(blocks: DataFrame, pair_rows: DataFrame, floor_one: bool = False,
                     layers=config.AMENITY_LAYERS) -> DataFrame:
    """mancodigo and ``<layer>_count`` per non-null code."""
    per_block = _coded_counts_per_block(blocks, pair_rows, layers)
    agg = []
    for l in layers:
        m = F.col(f"{l}_count")
        agg.append(F.sum(F.greatest(m, F.lit(1)) if floor_one else m).cast("bigint").alias(f"{l}_count"))
    return per_block.groupBy("mancodigo").agg(*agg)


def indicators_exact(blocks: DataFrame, amenities: DataFrame, radius: float = config.RADIUS_M) -> DataFrame:
    """One row per non-null code with true counts and 1-5 scores over all codes."""
    counts = code_counts_wide(blocks, pairs(blocks, amenities, radius))
    # Materialise the counts once: scoring reads them three times, and the
    # spatial join behind them must not run again per read.
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    scored = scoring.with_quintile_scores(
        counts, {"sitp_count": "sitp_score", "parques_count": "parques_score"}
    )
    return scored.select("mancodigo", "sitp_count", "sitp_score", "parques_count", "parques_score")


def top_codes(indicators: DataFrame, n: int = 10, w_sitp: float = 1.0, w_parques: float = 1.0) -> DataFrame:
    """The ``n`` best codes by weighted score total, ties by code."""
    total = ranking.weighted_total({"sitp_score": w_sitp, "parques_score": w_parques})
    ranked = indicators.withColumn("total_score", total)
    order = [F.col("total_score").desc_nulls_last(), F.col("mancodigo").asc_nulls_last()]
    return ranking.top_n(ranked, order, n).select(
        "rank", "mancodigo", "sitp_count", "sitp_score", "parques_count", "parques_score", "total_score",
    )
