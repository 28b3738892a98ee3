"""Geometry as plain Spark columns.

A geometry is ``STRUCT<kind STRING, parts ARRAY<ARRAY<STRUCT<x, y>>>>``:

* ``point``   one part holding one vertex,
* ``line``    one part per path, vertices in order,
* ``polygon`` one part per ring; the region is read with the even-odd rule,
  so holes and several outer rings both work without ring orientation.

The SRID travels in the column metadata (``{"srid": 3116}``).  Everything here
is a built-in column expression, so decoding and measuring stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX_TYPE = T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)
GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(VERTEX_TYPE))),
    ]
)

# Esri JSON members the decoder looks at.  Typed as doubles: anything else in a
# vertex nulls the whole member, which is then read vertex by vertex; the text
# "NaN" becomes NaN.
_ESRI_SCHEMA = (
    "x double, y double, "
    "paths array<array<array<double>>>, rings array<array<array<double>>>"
)

_INF = float("inf")


def srid_metadata(srid: int) -> dict:
    return {"srid": int(srid)}


def with_srid(col: Column, srid: int, name: str = "geometry") -> Column:
    """Alias a geometry column and record its coordinate system."""
    return col.alias(name, metadata=srid_metadata(srid))


def srid_of(df, name: str = "geometry") -> int | None:
    meta = df.schema[name].metadata or {}
    srid = meta.get("srid")
    return int(srid) if srid is not None else None


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(_INF))


def _bad_vertex(v: Column) -> Column:
    return (
        v.isNull()
        | (F.size(v) < 2)
        | ~_finite(F.element_at(v, 1))
        | ~_finite(F.element_at(v, 2))
    )


def _parts_state(arr: Column) -> Column:
    """'empty', 'bad' or 'ok' for a decoded paths/rings member."""
    return (
        F.when(arr.isNull(), F.lit("bad"))
        .when((F.size(arr) == 0) | F.exists(arr, lambda p: p.isNotNull() & (F.size(p) == 0)), F.lit("empty"))
        .when(F.exists(arr, lambda p: p.isNull()), F.lit("bad"))
        .when(F.exists(arr, lambda p: F.exists(p, _bad_vertex)), F.lit("bad"))
        .otherwise(F.lit("ok"))
    )


def _to_parts(arr: Column) -> Column:
    return F.transform(
        arr,
        lambda p: F.transform(
            p,
            lambda v: F.struct(
                F.element_at(v, 1).alias("x"), F.element_at(v, 2).alias("y")
            ),
        ),
    )


_TWO_NUMBERS = r"^\[\s*(-?[0-9][0-9.eE+-]*)\s*,\s*(-?[0-9][0-9.eE+-]*)\s*[,\]]"


def _member(text: Column, parsed: Column, name: str) -> Column:
    """Paths or rings; where they hold more than numbers, the first two numbers of each vertex (null if it has none)."""

    def vertex(v):
        return F.array(*(F.regexp_extract(v, _TWO_NUMBERS, k).try_cast("double") for k in (1, 2)))

    loose = F.from_json(text, f"{name} array<array<string>>")[name]
    return F.coalesce(parsed[name], F.transform(loose, lambda p: F.transform(p, vertex)))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; null unless the whole text is one.

    The parser stops at the object's end, so what follows is found by reading the
    text as the first of two array elements.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(alone, F.json_object_keys(text))


def esri_parse(text: Column) -> tuple[Column, Column]:
    """(top-level keys, typed members) of Esri JSON text: parse once, use many times."""
    return object_keys(text), F.from_json(text, _ESRI_SCHEMA)


def esri_members(text: Column, parsed: Column) -> Column:
    """The typed members with every vertex reduced to its first two numbers where they hold more than numbers."""
    return F.struct(
        parsed["x"].alias("x"), parsed["y"].alias("y"),
        _member(text, parsed, "paths").alias("paths"), _member(text, parsed, "rings").alias("rings"),
    )


def esri_decode(text: Column, keys: Column | None = None, parsed: Column | None = None) -> tuple[Column, Column]:
    """Decode Esri JSON text into (geometry, reject reason).

    First match wins: members ``x`` and ``y`` make a point, else ``paths`` a
    line, else ``rings`` a polygon.  ``z``, ``m`` and other members are
    ignored.  Unusable input gives a null geometry and one of the reasons
    ``missing``, ``unparseable``, ``bad_coordinates``, ``empty`` or
    ``unsupported``; usable input gives a null reason.

    Pass ``keys`` (from :func:`esri_parse`) and ``parsed`` (from
    :func:`esri_members`), held in columns of earlier projections, so the text
    is parsed once per row.
    """
    if keys is None or parsed is None:
        keys, parsed = esri_parse(text)
        parsed = esri_members(text, parsed)

    def has(k):
        return F.array_contains(keys, F.lit(k))

    is_point = has("x") & has("y")
    point_ok = _finite(parsed["x"]) & _finite(parsed["y"])
    paths, rings = parsed["paths"], parsed["rings"]
    paths_state = _parts_state(paths)
    rings_state = _parts_state(rings)

    reason = (
        F.when(text.isNull(), F.lit("missing"))
        .when(keys.isNull(), F.lit("unparseable"))
        .when(is_point, F.when(point_ok, F.lit(None)).otherwise(F.lit("bad_coordinates")))
        .when(has("paths"), _state_reason(paths_state))
        .when(has("rings"), _state_reason(rings_state))
        .otherwise(F.lit("unsupported"))
        .cast("string")
    )
    point = F.struct(
        F.lit("point").alias("kind"),
        F.array(F.array(F.struct(parsed["x"].alias("x"), parsed["y"].alias("y")))).alias(
            "parts"
        ),
    )
    line = F.struct(F.lit("line").alias("kind"), _to_parts(paths).alias("parts"))
    polygon = F.struct(
        F.lit("polygon").alias("kind"), _to_parts(rings).alias("parts")
    )
    geometry = (
        F.when(reason.isNotNull(), F.lit(None).cast(GEOMETRY_TYPE))
        .when(is_point, point)
        .when(has("paths"), line)
        .otherwise(polygon)
    )
    return geometry, reason


def _state_reason(state: Column) -> Column:
    return (
        F.when(state == "ok", F.lit(None))
        .when(state == "empty", F.lit("empty"))
        .otherwise(F.lit("bad_coordinates"))
    )


def map_vertices(geometry: Column, fn) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex, keeping part order."""

    def one(v):
        nx, ny = fn(v["x"], v["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))

    return F.when(
        geometry.isNotNull(),
        F.struct(
            geometry["kind"].alias("kind"),
            F.transform(geometry["parts"], lambda p: F.transform(p, one)).alias("parts"),
        ),
    )


def bbox_columns(geometry: Column) -> dict[str, Column]:
    """xmin, ymin, xmax, ymax over every vertex."""
    flat = F.flatten(geometry["parts"])
    xs = F.transform(flat, lambda v: v["x"])
    ys = F.transform(flat, lambda v: v["y"])
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def segments(geometry: Column) -> Column:
    """Boundary segments as ``ARRAY<STRUCT<x1, y1, x2, y2>>``.

    Polygon rings are closed (last vertex back to the first; a ring that is
    already closed gets one zero-length segment, which every test tolerates).
    Paths are not closed but end in a zero-length segment on their last
    vertex.  A point is one zero-length segment.  Every vertex thus starts
    exactly one segment.
    """

    def ring_segs(p):
        n = F.size(p)
        return F.transform(
            p,
            lambda v, i: F.struct(
                v["x"].alias("x1"),
                v["y"].alias("y1"),
                F.element_at(p, F.pmod(i + 1, n) + 1)["x"].alias("x2"),
                F.element_at(p, F.pmod(i + 1, n) + 1)["y"].alias("y2"),
            ),
        )

    def path_segs(p):
        # Consecutive vertices, then a zero-length segment on the last vertex,
        # so that every vertex starts exactly one segment.
        n = F.size(p)
        return F.transform(
            p,
            lambda v, i: F.struct(
                v["x"].alias("x1"),
                v["y"].alias("y1"),
                F.element_at(p, F.least(i + 2, n))["x"].alias("x2"),
                F.element_at(p, F.least(i + 2, n))["y"].alias("y2"),
            ),
        )

    parts = geometry["parts"]
    return (
        F.when(geometry["kind"] == "polygon", F.flatten(F.transform(parts, ring_segs)))
        .when(geometry["kind"] == "line", F.flatten(F.transform(parts, path_segs)))
        .otherwise(F.flatten(F.transform(parts, path_segs)))
    )


def probes(geometry: Column) -> Column:
    """The first vertex of every part: one point on each ring or path."""
    return F.transform(geometry["parts"], lambda p: F.element_at(p, 1))
