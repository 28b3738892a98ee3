"""Bulk loading of GeoPackage files.

A GeoPackage is a SQLite file whose ``gpkg_geometry_columns`` table names
each feature table's geometry column and SRID; geometries are blobs with a
short ``GP`` header followed by WKB.  This source reads many files at once
into one table:

``source, table_name, fid, srid, attributes (JSON of the other columns),
geometry (kind/parts struct, as the rest of the library uses)``

Planning opens each file once on the driver to list its feature tables and
rowid ranges; each partition then reads one rowid range of one table on an
executor.  SQLite needs a file path, so on a cluster the files must sit on a
mount every executor sees.  Polygons and multipolygons become ``polygon``
(all rings, read even-odd), lines and multilines ``line``, points
``point``; multipoints and empty geometries are null.
"""

from __future__ import annotations

import base64
import json
import sqlite3
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from blockreach.functions.geometry import GEOMETRY_TYPE

ROWS_PER_PARTITION = 50_000

SCHEMA = (
    "source string, table_name string, fid bigint, srid int, attributes string, "
    f"geometry {GEOMETRY_TYPE.simpleString()}"
)

_ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _read_wkb(buf: bytes, pos: int):
    """(kind, parts, next position) of one WKB geometry at ``pos``."""
    order = "<" if buf[pos] == 1 else ">"
    (code,) = struct.unpack_from(order + "I", buf, pos + 1)
    pos += 5
    has_z = has_m = False
    if code & 0x80000000 or code & 0x40000000:  # extended WKB flags
        has_z, has_m = bool(code & 0x80000000), bool(code & 0x40000000)
        code &= 0x0FFFFFFF
    if code >= 1000:
        dims, code = divmod(code, 1000)
        has_z, has_m = dims in (1, 3), dims in (2, 3)
    width = 2 + has_z + has_m
    fmt = order + "d" * width

    def points(pos):
        (n,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        pts = []
        for _ in range(n):
            vals = struct.unpack_from(fmt, buf, pos)
            pts.append((vals[0], vals[1]))
            pos += 8 * width
        return pts, pos

    if code == 1:
        vals = struct.unpack_from(fmt, buf, pos)
        return "point", [[(vals[0], vals[1])]], pos + 8 * width
    if code == 2:
        pts, pos = points(pos)
        return "line", [pts], pos
    if code == 3:
        (n,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        rings = []
        for _ in range(n):
            pts, pos = points(pos)
            rings.append(pts)
        return "polygon", rings, pos
    if code in (4, 5, 6):
        (n,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        parts = []
        for _ in range(n):
            _, sub, pos = _read_wkb(buf, pos)
            parts += sub
        return {4: "point", 5: "line", 6: "polygon"}[code], parts, pos
    raise ValueError(f"unsupported WKB geometry type {code}")


def decode_blob(blob: bytes | None):
    """GeoPackage geometry blob to a geometry struct (dict), or None."""
    if blob is None or len(blob) < 8 or blob[0:2] != b"GP":
        return None
    flags = blob[3]
    if flags & 0x10:  # empty geometry
        return None
    envelope = _ENVELOPE_BYTES.get((flags >> 1) & 0x07, 0)
    kind, parts, _ = _read_wkb(blob, 8 + envelope)
    if kind is None or not parts or any(len(p) == 0 for p in parts):
        return None
    return {"kind": kind, "parts": [[{"x": float(x), "y": float(y)} for x, y in p] for p in parts]}


class _Range(InputPartition):
    def __init__(self, path, table, column, srid, lo, hi):
        super().__init__((path, table, lo))
        self.path, self.table, self.column, self.srid, self.lo, self.hi = path, table, column, srid, lo, hi


class _Reader(DataSourceReader):
    def __init__(self, paths):
        self.paths = paths

    def partitions(self):
        out = []
        for path in self.paths:
            with _connect(path) as con:
                tables = con.execute(
                    "SELECT table_name, column_name, srs_id FROM gpkg_geometry_columns ORDER BY table_name"
                ).fetchall()
                for table, column, srid in tables:
                    lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{table}"').fetchone()
                    if lo is None:
                        continue
                    for start in range(lo, hi + 1, ROWS_PER_PARTITION):
                        out.append(_Range(path, table, column, srid, start, start + ROWS_PER_PARTITION - 1))
        return out

    def read(self, partition):
        with _connect(partition.path) as con:
            cur = con.execute(
                f'SELECT rowid AS __rowid__, * FROM "{partition.table}" WHERE rowid BETWEEN ? AND ?',
                (partition.lo, partition.hi),
            )
            names = [d[0] for d in cur.description]
            for row in cur:
                rec = dict(zip(names, row))
                fid = rec.pop("__rowid__")
                blob = rec.pop(partition.column, None)
                attrs = {k: base64.b64encode(v).decode() if isinstance(v, bytes) else v for k, v in rec.items()}
                yield (
                    partition.path, partition.table, int(fid), int(partition.srid),
                    json.dumps(attrs, ensure_ascii=False, default=str), decode_blob(blob),
                )


class GeoPackageDataSource(DataSource):
    """``spark.read.format("geopackage").option("paths", "a.gpkg,b.gpkg").load()``."""

    @classmethod
    def name(cls):
        return "geopackage"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        paths = [p for p in self.options.get("paths", "").split(",") if p]
        if not paths:
            raise ValueError("the geopackage source needs a 'paths' option")
        return _Reader(paths)


def read_geopackages(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All feature tables of ``paths`` as one layer table.

    Binary attributes are Base64 text; a multipoint is a point with several parts.
    """
    from blockreach.functions.geometry import with_srid
    from blockreach.session import ship_package
    from pyspark.sql import functions as F

    ship_package(spark)
    spark.dataSource.register(GeoPackageDataSource)
    df = spark.read.format("geopackage").option("paths", ",".join(paths)).load()
    srids = {part.srid for part in _Reader(paths).partitions()}
    if len(srids) == 1:
        df = df.withColumn("geometry", with_srid(F.col("geometry"), srids.pop()))
    return df
