import json
import sqlite3
import struct

from blockreach.functions.geometry import srid_of
from blockreach.sources.geopackage import decode_blob, read_geopackages


def _gp(wkb: bytes, srid: int = 3116, envelope: bool = False) -> bytes:
    flags = 0x01 | (0x02 if envelope else 0)
    env = struct.pack("<dddd", 0, 1, 0, 1) if envelope else b""
    return b"GP" + bytes([0, flags]) + struct.pack("<i", srid) + env + wkb


def _square(x0, y0, s):
    pts = [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]
    return struct.pack("<BII", 1, 3, 1) + struct.pack("<I", 5) + b"".join(struct.pack("<dd", *p) for p in pts)


def _make(path, rows, table="blocks"):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, "
                "geometry_type_name TEXT, srs_id INTEGER, z INTEGER, m INTEGER)")
    con.execute("INSERT INTO gpkg_geometry_columns VALUES (?, 'shape', 'GEOMETRY', 3116, 0, 0)", (table,))
    con.execute(f"CREATE TABLE {table} (fid INTEGER PRIMARY KEY, code TEXT, shape BLOB)")
    con.executemany(f"INSERT INTO {table} (code, shape) VALUES (?, ?)", rows)
    con.commit()
    con.close()


def test_decode_blob_variants():
    assert decode_blob(None) is None
    assert decode_blob(b"XX0000000") is None
    point_z = struct.pack("<BIddd", 1, 1001, 5.0, 6.0, 7.0)
    assert decode_blob(_gp(point_z)) == {"kind": "point", "parts": [[{"x": 5.0, "y": 6.0}]]}
    poly = decode_blob(_gp(_square(0, 0, 2), envelope=True))
    assert poly["kind"] == "polygon" and len(poly["parts"][0]) == 5
    multi = struct.pack("<BII", 1, 6, 2) + _square(0, 0, 1) + _square(5, 5, 1)
    assert len(decode_blob(_gp(multi))["parts"]) == 2
    point = struct.pack("<BIdd", 1, 1, 5.0, 6.0)
    assert decode_blob(_gp(struct.pack("<BII", 1, 4, 2) + point + point)) == {"kind": "point", "parts": [[{"x": 5.0, "y": 6.0}]] * 2}
    empty = b"GP" + bytes([0, 0x11]) + struct.pack("<i", 3116)
    assert decode_blob(empty) is None


def test_reads_many_files(spark, tmp_path):
    paths = []
    for i in range(3):
        path = str(tmp_path / f"part{i}.gpkg")
        # Made-up rows: one code with an accent, one null geometry.
        _make(path, [(f"{i:03d}", _gp(_square(i * 10, 0, 4))), ("ñ", None)])
        paths.append(path)
    df = read_geopackages(spark, paths)
    rows = df.collect()
    assert len(rows) == 6
    assert srid_of(df) == 3116
    assert sum(r.geometry is None for r in rows) == 3
    assert {r.source for r in rows} == set(paths)
    assert any('"ñ"' in r.attributes for r in rows)


def test_binary_attributes_are_kept_as_base64(spark, tmp_path):
    path = str(tmp_path / "binary.gpkg")
    _make(path, [(b"\x00\x01", _gp(_square(0, 0, 4)))])
    (row,) = read_geopackages(spark, [path]).collect()
    assert json.loads(row.attributes)["code"] == "AAE="
