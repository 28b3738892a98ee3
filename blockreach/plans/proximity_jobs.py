"""Jobs that join blocks to stops and parks by distance.

Inputs are the landed tables; blocks and amenities are decoded and projected
on the fly (a narrow stage), then joined with the grid-partitioned spatial
join.  Counts are exact planar distances unless a job states the floor-of-one
rule that the older indicator table used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach import config
from blockreach.session import ensure_checkpoint_dir, written
from blockreach.functions import geometry as G
from blockreach.operators import scoring
from blockreach.operators import spatial as S
from blockreach.operators.coverage import greedy_sites
from blockreach.plans import proximity
from blockreach.plans.landing_jobs import amenities, blocks

RADIUS = config.RADIUS_M


def within_distance_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block and stop or park pair within 800 m, with the exact distance."""
    return proximity.pairs(blocks(spark, tables_dir), amenities(spark, tables_dir), RADIUS,
                           with_distance=True)


def multi_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops and parks within 800 m of every block row, both layers in one join."""
    b = blocks(spark, tables_dir)
    counts = proximity.counts_per_block(b, proximity.pairs(b, amenities(spark, tables_dir), RADIUS))
    return counts.select("objectid", "mancodigo", "sitp_count", "parques_count")


def count_per_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True counts per block code and layer; empty neighbourhoods count 0."""
    b = blocks(spark, tables_dir)
    return proximity.counts_per_code(b, proximity.pairs(b, amenities(spark, tables_dir), RADIUS))


def count_per_block_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per code where a block row with nothing in reach counts 1."""
    b = blocks(spark, tables_dir)
    return proximity.counts_per_code(
        b, proximity.pairs(b, amenities(spark, tables_dir), RADIUS), floor_one=True
    )


def underserved_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block rows with no stop or no park within 800 m."""
    counts = multi_layer_counts(spark, tables_dir)
    return counts.where((F.col("sitp_count") == 0) | (F.col("parques_count") == 0)).select(
        "objectid", "mancodigo",
        (F.col("sitp_count") == 0).alias("no_stop"),
        (F.col("parques_count") == 0).alias("no_park"),
    )


def next_stop_sites(spark: SparkSession, tables_dir: str, sites: int = 10) -> DataFrame:
    """Where up to ``sites`` new stops would reach the most block rows that have none within 800 m, one site after another.

    Any block's box centre may become a site.
    """
    b = blocks(spark, tables_dir)
    stops = amenities(spark, tables_dir).where(F.col("layer") == config.STOP_LAYER)
    served = proximity.pairs(b, stops, RADIUS).select(F.col("block_objectid").alias("objectid")).distinct()
    unserved = written(b.join(served, "objectid", "left_anti"), "unserved-blocks")
    x, y = ((F.col(f"{a}min") + F.col(f"{a}max")) / 2 for a in "xy")
    point = F.struct(F.lit("point").alias("kind"), F.array(F.array(F.struct(x.alias("x"), y.alias("y")))).alias("parts"))
    centres = b.select("objectid", G.with_srid(point, config.METRIC_SRID))
    reached = S.within_distance(proximity.block_shapes(unserved), S.shape_columns(centres, "r_", ["objectid"]), RADIUS)
    chosen = greedy_sites(reached.select(F.col("r_objectid").alias("site"), F.col("l_objectid").alias("target")), sites)
    left, rows = unserved.count(), []
    for number, (site, gain) in enumerate(chosen, 1):
        left -= gain
        rows.append((number, site, gain, left))
    plan = spark.createDataFrame(rows, "round int, objectid long, newly_served long, still_unserved long")
    return plan.join(b.select("objectid", x.alias("x"), y.alias("y")), "objectid").select("round", "objectid", "x", "y", "newly_served", "still_unserved")


def compute_indicators_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts and 1-5 scores per block code, written as a new snapshot."""
    from blockreach.plans import indicator_jobs

    table = proximity.indicators_exact(blocks(spark, tables_dir), amenities(spark, tables_dir), RADIUS)
    return indicator_jobs.save_snapshot(spark, table, "indicators_exact")


def access_equity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare access to stops and parks across strata and neighbourhoods."""
    from blockreach.plans import indicator_jobs

    table = proximity.indicators_exact(blocks(spark, tables_dir), amenities(spark, tables_dir), RADIUS)
    return indicator_jobs.access_equity(table, indicator_jobs.snapshot(spark, tables_dir))


def rank_blocks_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best block codes by exact stop and park scores, summed."""
    table = proximity.indicators_exact(blocks(spark, tables_dir), amenities(spark, tables_dir), RADIUS)
    return proximity.top_codes(table, n=10)


def radius_sweep_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop counts per block row at 200, 400, 800 and 1600 m, from one join.

    One join at the largest radius meets every pair once and counts it at each
    radius that reaches; only the counts leave the join.
    """
    radii = [200, 400, 800, 1600]
    b = blocks(spark, tables_dir)
    stops = amenities(spark, tables_dir).where(F.col("layer") == config.STOP_LAYER)
    near = S.counts_within(proximity.block_shapes(b), proximity.amenity_shapes(stops), radii)
    zero = b.select("objectid", "mancodigo", *[F.lit(0).alias(f"within_{r}") for r in radii])
    found = near.withColumnsRenamed({"l_objectid": "objectid", "l_mancodigo": "mancodigo"})
    per_block = zero.unionByName(found).groupBy("objectid", "mancodigo").agg(
        *[F.sum(f"within_{r}").alias(f"within_{r}") for r in radii]
    )
    return per_block.select(
        "objectid", "mancodigo",
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("radius_m"), F.col(f"within_{r}").alias("count"))
            for r in radii
        ])).alias("_r"),
    ).select("objectid", "mancodigo", "_r.radius_m", "_r.count")


def min_radius_reaching_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest radius of 100, 200, ..., 3200 m with a stop in reach, per block row.

    Radii widen round by round: each round joins only the blocks still
    without a stop, so the costly wide join touches few blocks.
    """
    radii = [100, 200, 400, 800, 1600, 3200]
    b = blocks(spark, tables_dir)
    stops = written(amenities(spark, tables_dir).where(F.col("layer") == config.STOP_LAYER), "stops")
    found = None
    remaining = b
    for r in radii:
        counts = (
            proximity.pairs(remaining, stops, float(r))
            .groupBy(F.col("block_objectid").alias("objectid"))
            .agg(F.count(F.lit(1)).alias("stops_at_radius"))
            .withColumn("radius_m", F.lit(r))
        )
        ensure_checkpoint_dir(spark)
        counts = counts.checkpoint()
        found = counts if found is None else found.unionByName(counts)
        remaining = remaining.join(counts.select("objectid"), "objectid", "left_anti")
    return b.select("objectid", "mancodigo").join(found, "objectid", "left").select(
        "objectid", "mancodigo", F.col("radius_m").cast("int"), F.col("stops_at_radius").cast("bigint")
    )


def blocks_per_amenity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stop and park: block rows and distinct codes within 800 m."""
    a = written(amenities(spark, tables_dir), "amenities")
    b = blocks(spark, tables_dir)
    # A code of a single block is new to a feature whenever its block is, so only
    # codes of several blocks are told apart for each feature.
    several = b.where(F.col("mancodigo").isNotNull()).groupBy("mancodigo").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    coded = b.join(several, "mancodigo", "left").withColumns({
        "shared_code": F.when(F.col("rows").isNotNull(), F.col("mancodigo")),
        "own_code": (F.col("mancodigo").isNotNull() & F.col("rows").isNull()).cast("int"),
    })
    near = S.within_distance(S.shape_columns(coded, "l_", ["objectid", "shared_code", "own_code"]), proximity.amenity_shapes(a), RADIUS)
    per_feature_code = near.groupBy(F.col("r_layer").alias("layer"), F.col("r_objectid").alias("objectid"), "l_shared_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("l_own_code").alias("_own"))
    reach = per_feature_code.groupBy("layer", "objectid").agg(
        F.sum("_n").alias("blocks"), (F.sum("_own") + F.count("l_shared_code")).alias("codes")
    )
    zero = a.select("layer", "objectid", F.lit(0).alias("blocks"), F.lit(0).alias("codes"))
    return zero.unionByName(reach).groupBy("layer", "objectid").agg(
        F.sum("blocks").cast("bigint").alias("blocks"), F.sum("codes").cast("bigint").alias("codes")
    )


def spatial_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks left-joined to the parks that intersect them (touching included)."""
    b = blocks(spark, tables_dir)
    parks = amenities(spark, tables_dir).where(F.col("layer") == config.PARK_LAYER)
    hits = proximity.pairs(b, parks, 0.0).select(
        "block_objectid", "mancodigo", F.col("feature_objectid").alias("park_objectid")
    )
    hit_blocks = hits.select(F.col("block_objectid").alias("objectid")).distinct()
    misses = b.join(hit_blocks, "objectid", "left_anti").select(
        F.col("objectid").alias("block_objectid"), "mancodigo",
        F.lit(None).cast("bigint").alias("park_objectid"),
    )
    return hits.unionByName(misses)


def layer_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per amenity layer: features, pairs, empty blocks, largest count, score spread."""
    b = blocks(spark, tables_dir)
    a = amenities(spark, tables_dir)
    pair_rows = proximity.pairs(b, a, RADIUS)
    ensure_checkpoint_dir(spark)
    per_block = proximity.counts_per_block(b, pair_rows).checkpoint()
    features = a.groupBy("layer").agg(F.count(F.lit(1)).alias("features"))
    out = None
    for layer in config.AMENITY_LAYERS:
        col = f"{layer}_count"
        scored = scoring.with_quintile_scores(per_block.select(col), {col: "score"})
        summary = scored.agg(
            F.count(F.lit(1)).alias("blocks"),
            F.sum(col).alias("pairs"),
            F.sum(F.when(F.col(col) == 0, 1).otherwise(0)).alias("zero_blocks"),
            F.max(col).alias("max_count"),
            *[F.sum(F.when(F.col("score") == s, 1).otherwise(0)).alias(f"score_{s}") for s in range(1, 6)],
        ).withColumn("layer", F.lit(layer))
        out = summary if out is None else out.unionByName(summary)
    out = out.join(features, "layer", "left")
    cols = ["features", "blocks", "pairs", "zero_blocks", "max_count"] + [f"score_{s}" for s in range(1, 6)]
    return out.select("layer", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def approx_pair_count(spark: SparkSession, tables_dir: str, sample_fraction: float = 0.125) -> DataFrame:
    """Estimated pairs within 800 m per layer, to size the exact join.

    Candidate pairs come from the box-level grid join. Pairs whose whole block
    box is in reach count as they are. The others are judged by the distance
    between box centres; how far that is off is measured exactly on a sample of
    ``sample_fraction`` of them. The estimate's error is thus the sampling error
    of a small correction, not of the count.
    """
    r = RADIUS
    b = blocks(spark, tables_dir)
    a = written(amenities(spark, tables_dir), "amenities")
    cand = S.candidate_pairs(proximity.block_shapes(b), proximity.amenity_shapes(a), r)
    sure = S.whole_box_in_reach(r)

    def apart(axis):
        return sum(sign * F.col(f"{p}{axis}{end}") for p, sign in (("l_", 0.5), ("r_", -0.5)) for end in ("min", "max"))

    half_sizes = sum(F.col(f"{p}{axis}max") - F.col(f"{p}{axis}min") for p in ("l_", "r_") for axis in "xy") / 4
    cand = cand.withColumn("near", (F.hypot(apart("x"), apart("y")) <= half_sizes + r).cast("int"))
    certain = cand.groupBy(F.col("r_layer").alias("layer")).agg(
        F.sum(F.when(sure, 1).otherwise(F.col("near"))).cast("double").alias("certain")
    )
    exact = (F.col("d2") <= F.lit(r * r)).cast("int")
    unsure = (
        S.refine_pairs(cand.where(~sure).sample(fraction=sample_fraction, seed=7), bound=r * r)
        .groupBy(F.col("r_layer").alias("layer"))
        .agg((F.sum(exact - F.col("near")) / F.lit(sample_fraction)).alias("unsure"))
    )
    features = a.groupBy("layer").agg(F.count(F.lit(1)).alias("features"))
    n_blocks = b.agg(F.count(F.lit(1)).alias("blocks"))
    est = F.coalesce(F.col("certain"), F.lit(0.0)) + F.coalesce(F.col("unsure"), F.lit(0.0))
    return (
        features.join(certain, "layer", "left").join(unsure, "layer", "left")
        .join(F.broadcast(n_blocks))
        .select("layer", F.col("blocks").cast("bigint"), F.col("features").cast("bigint"),
                F.round(est).cast("bigint").alias("pairs"))
    )
