"""What a map shows: features of saved layers within a window."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach import config, session
from blockreach.functions.geometry import GEOMETRY_TYPE, with_srid
from blockreach.operators import spatial as S
from blockreach.plans.landing_jobs import amenities, block_layer
from blockreach.sources import layers

Window = tuple[float, float, float, float]
WINDOWS: dict[int, Window] = {1: (986000, 986900, 986800, 987500), 2: (987000, 991500, 988000, 992500)}


def _outline(window: Window) -> dict:
    xmin, ymin, xmax, ymax = map(float, window)
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    return {"kind": "polygon", "parts": [[{"x": x, "y": y} for x, y in corners]]}


def shown(features: DataFrame, window: Window) -> DataFrame:
    """Those of ``features`` (with box columns) that have a point in common with the window, unchanged.

    A feature whose box lies within the window is settled by that; only the others
    have their outlines compared with the window's.
    """
    spark, columns = features.sparkSession, features.columns
    xmin, ymin, xmax, ymax = map(float, window)
    inside = (F.col("xmin") >= xmin) & (F.col("xmax") <= xmax) & (F.col("ymin") >= ymin) & (F.col("ymax") <= ymax)
    view = S.shape_columns(spark.createDataFrame([(_outline(window),)], f"geometry {GEOMETRY_TYPE.simpleString()}"), "r_", [])
    # One row on the right: the window.
    pairs = S.shape_columns(features.where(~inside).withColumn("feature", F.struct(*columns)), "l_", ["feature"]).join(F.broadcast(view))
    crossing = S.refine_pairs(pairs).where("d2 <= 0").select("l_feature.*")
    return features.where(inside).unionByName(crossing.select(columns))


def save_map_layers(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Folders of the saved block, stop and park layers by name."""
    run_dir = session.new_run_dir(spark, "map_layers")
    places = session.written(amenities(spark, tables_dir), "amenities")
    rows = {config.BLOCK_LAYER: block_layer(spark, tables_dir), **{name: places.where(F.col("layer") == name) for name in config.AMENITY_LAYERS}}
    return {name: layers.write_map_layer(df, os.path.join(run_dir, name), config.METRIC_SRID) for name, df in rows.items()}


def map_window_features(spark: SparkSession, tables_dir: str, windows: dict[int, Window] = WINDOWS) -> DataFrame:
    """Blocks, stops and parks in each map window, whole, from saved layers."""
    found = []
    for name, path in save_map_layers(spark, tables_dir).items():
        for number, window in windows.items():
            rows = shown(layers.read_map_window(spark, path, window), window)
            texts = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("mancodigo", "nombre")]
            found.append(rows.select(F.lit(number).alias("window"), F.lit(name).alias("layer"), "objectid", *texts, with_srid(F.col("geometry"), config.METRIC_SRID)))
    return reduce(DataFrame.unionByName, found)
