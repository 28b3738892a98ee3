"""Plain-Python geometry used as a slow, independent reference in tests.

Regions are read with the even-odd rule; distances are planar.  Written
loop by loop on purpose, with no vectorisation and no grid.
"""

import math


def ring_segments(ring, closed=True):
    n = len(ring)
    segs = [(ring[i], ring[i + 1]) for i in range(n - 1)]
    if closed and n > 1 and ring[0] != ring[-1]:
        segs.append((ring[-1], ring[0]))
    if n == 1:
        segs.append((ring[0], ring[0]))
    return segs


def geometry_segments(kind, parts):
    out = []
    for part in parts:
        out += ring_segments(part, closed=(kind == "polygon"))
    return out


def inside(pt, kind, parts):
    if kind != "polygon":
        return False
    x, y = pt
    count = 0
    for part in parts:
        for (x1, y1), (x2, y2) in ring_segments(part):
            if (y1 > y) != (y2 > y):
                xc = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                if x < xc:
                    count += 1
    return count % 2 == 1


def point_segment(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(ax + t * dx - px, ay + t * dy - py)


def _cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def segment_segment(a1, a2, b1, b2):
    d1, d2 = _cross(b1, b2, a1), _cross(b1, b2, a2)
    d3, d4 = _cross(a1, a2, b1), _cross(a1, a2, b2)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return 0.0
    return min(point_segment(a1, b1, b2), point_segment(a2, b1, b2),
               point_segment(b1, a1, a2), point_segment(b2, a1, a2))


def distance(ga, gb):
    """Planar distance between two (kind, parts) geometries."""
    ka, pa = ga
    kb, pb = gb
    for part in pb:
        if inside(part[0], ka, pa):
            return 0.0
    for part in pa:
        if inside(part[0], kb, pb):
            return 0.0
    best = math.inf
    for a1, a2 in geometry_segments(ka, pa):
        for b1, b2 in geometry_segments(kb, pb):
            best = min(best, segment_segment(a1, a2, b1, b2))
    return best


def to_wkt(kind, parts):
    """A WKT whose point set is the even-odd region (rings as separate polygons)."""
    def ring(r):
        pts = list(r) + ([r[0]] if r[0] != r[-1] else [])
        return "(" + ", ".join(f"{x!r} {y!r}" for x, y in pts) + ")"
    if kind == "point":
        x, y = parts[0][0]
        return f"POINT ({x!r} {y!r})"
    if kind == "line":
        return "MULTILINESTRING (" + ", ".join(
            "(" + ", ".join(f"{x!r} {y!r}" for x, y in p) + ")" for p in parts) + ")"
    return [f"POLYGON ({ring(r)})" for r in parts]


def jts_geometry(jvm, kind, parts):
    """JTS geometry of the same point set; polygon rings combine by even-odd (XOR)."""
    reader = jvm.org.locationtech.jts.io.WKTReader()
    wkt = to_wkt(kind, parts)
    if isinstance(wkt, str):
        return reader.read(wkt)
    geom = reader.read(wkt[0])
    for w in wkt[1:]:
        geom = geom.symDifference(reader.read(w))
    return geom
