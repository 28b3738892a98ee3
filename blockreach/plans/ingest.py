"""From landed feature rows to metric layers.

``decode`` turns Esri JSON into geometry in degrees and names the reason a
geometry is unusable; ``blocks_layer`` and ``amenity_layers`` keep the usable
rows, type the attributes and project every vertex to EPSG:3116.  All of it
is narrow, per-row column work: one stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach import config
from blockreach.functions import geometry as G
from blockreach.functions.projection import projection_for, projection_steps

_AMENITY_SCHEMA = (
    "CODIGO_PARADA string, CODIGO string, NOMBRE string, DIRECCION string, "
    "ZONA string, TIPO string, AREA_M2 double"
)
AMENITY_ATTRIBUTES = {
    "codigo_parada": "CODIGO_PARADA",
    "codigo": "CODIGO",
    "nombre": "NOMBRE",
    "direccion": "DIRECCION",
    "zona": "ZONA",
    "tipo": "TIPO",
    "area_m2": "AREA_M2",
}
BOX = ("xmin", "ymin", "xmax", "ymax")


def decode(landed: DataFrame) -> DataFrame:
    """Landed rows plus ``geometry_decoded`` (degrees) and ``reject_reason``.

    The JSON is parsed once into helper columns; the decoding rules then read
    those columns instead of parsing the text again for every rule.
    """
    keys, parsed = G.esri_parse(F.col("geometry"))
    staged = landed.withColumns({"_esri_keys": keys, "_esri": parsed})
    staged = staged.withColumn("_esri", G.esri_members(F.col("geometry"), F.col("_esri")))
    geometry, reason = G.esri_decode(F.col("geometry"), F.col("_esri_keys"), F.col("_esri"))
    return staged.withColumns({"geometry_decoded": geometry, "reject_reason": reason}).drop(
        "_esri_keys", "_esri"
    )


def usable(landed: DataFrame) -> DataFrame:
    """Landed rows with a usable geometry, in ``geometry_decoded``.

    A filter would be moved before the decoding and decode every geometry twice.
    """
    rows = decode(landed)
    some = F.when(F.col("geometry_decoded").isNotNull(), F.array("geometry_decoded"))
    rest = [c for c in rows.columns if c not in ("geometry_decoded", "reject_reason")]
    return rows.select(*rest, F.explode(some).alias("geometry_decoded"))


def project(df: DataFrame, source: str = "geometry_decoded",
            source_srid: int = config.WIRE_SRID, target_srid: int = config.METRIC_SRID) -> DataFrame:
    """Replace ``geometry`` by ``source`` projected to ``target_srid``, with box columns."""
    projected = F.col(source)
    for step in projection_steps(source_srid, target_srid):
        projected = G.map_vertices(projected, step)
    out = df.withColumn("geometry", G.with_srid(projected, target_srid))
    box = G.bbox_columns(F.col("geometry"))
    return out.withColumns({k: box[k] for k in BOX})


def blocks_layer(landed: DataFrame) -> DataFrame:
    """Usable block features in EPSG:3116: objectid, mancodigo, geometry, box."""
    rows = usable(landed.where(F.col("layer") == config.BLOCK_LAYER))
    return project(rows).select("objectid", "mancodigo", "geometry", *BOX)


def amenity_layers(landed: DataFrame, layers=config.AMENITY_LAYERS) -> DataFrame:
    """Usable stop and park features in EPSG:3116 with typed attributes."""
    rows = usable(landed.where(F.col("layer").isin(*layers)))
    attrs = F.from_json(F.col("attributes"), _AMENITY_SCHEMA)
    rows = rows.withColumns({name: attrs[key] for name, key in AMENITY_ATTRIBUTES.items()})
    # The text "NaN" is no area.
    rows = rows.withColumns({name: F.nanvl(name, F.lit(None)) for name, kind in rows.dtypes if name in AMENITY_ATTRIBUTES and kind == "double"})
    return project(rows).select(
        "layer", "objectid", *AMENITY_ATTRIBUTES.keys(), "geometry", *BOX
    )


def rejects(landed: DataFrame) -> DataFrame:
    """Landed rows whose geometry is unusable, with the reason, text unchanged."""
    return decode(landed).where(F.col("reject_reason").isNotNull()).select(
        "layer", "objectid", "mancodigo", "attributes", "geometry",
        F.col("reject_reason").alias("reason"),
    )


def reject_summary(landed: DataFrame) -> DataFrame:
    """Per layer and reason: rejected features and their share of the layer."""
    per_layer = landed.groupBy("layer").agg(F.count(F.lit(1)).alias("landed"))
    per_reason = (
        decode(landed).where(F.col("reject_reason").isNotNull())
        .groupBy("layer", F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("features"))
    )
    return per_reason.join(per_layer, "layer").select(
        "layer", "reason", "features", "landed",
        (F.col("features") / F.col("landed")).alias("share"),
    )


def vertices(landed: DataFrame, target_srid: int = config.METRIC_SRID) -> DataFrame:
    """One row per vertex of every usable geometry, in degrees and metres."""
    fn = projection_for(config.WIRE_SRID, target_srid)
    parts = usable(landed).select(
        "layer", "objectid",
        F.posexplode(F.col("geometry_decoded")["parts"]).alias("part", "_ring"),
    )
    verts = parts.select(
        "layer", "objectid", "part", F.posexplode("_ring").alias("vertex", "_v")
    )
    x, y = fn(F.col("_v.x"), F.col("_v.y"))
    return verts.select(
        "layer", "objectid", "part", "vertex",
        F.col("_v.x").alias("lon"), F.col("_v.y").alias("lat"),
        x.alias("x"), y.alias("y"),
    )
