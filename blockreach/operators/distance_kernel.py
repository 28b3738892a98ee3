"""Exact planar distance between geometry pairs, vectorised over Arrow batches.

Spark's higher-order array functions run interpreted, which makes a
segment-by-segment distance between two polygons cost milliseconds per pair.
This kernel does the same arithmetic for a whole Arrow batch of candidate
pairs at once with NumPy: every (segment, segment) and (probe, segment)
combination of every pair in the batch becomes one element of flat arrays,
and per-pair minima and crossing parities come from ``reduceat``.

Inputs per pair (as produced by ``spatial.shape_columns``): boundary
segments and probe vertices of both sides and whether each side is an area.
The squared distance is 0 when a probe of one side lies inside the other
(even-odd rule) or two boundaries cross, else the least segment-to-segment
squared distance.  A pair whose left segments are null is taken as already
settled and gets ``d2 = 0``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Upper bound on flat elements materialised at once, to cap memory per task.
_CHUNK_ELEMENTS = 1 << 21
# Elements of a block of like pairs: its arrays stay in the processor's cache.
_BLOCK_ELEMENTS = 1 << 14


def _struct_list(arr: pa.ListArray, fields):
    offsets = np.asarray(arr.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
    values = arr.values
    cols = [np.asarray(values.field(f).to_numpy(zero_copy_only=False), dtype=np.float64) for f in fields]
    return offsets, cols


def _seg_frame(x1, y1, x2, y2):
    """Per-segment direction and inverse squared length (0 for a point)."""
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    inv = np.zeros_like(l2)
    np.divide(1.0, l2, out=inv, where=l2 > 0)
    return dx, dy, inv


def _pt_seg_d2_framed(px, py, x1, y1, dx, dy, inv):
    """Squared point-to-segment distance from a precomputed segment frame."""
    rx = px - x1
    ry = py - y1
    t = (rx * dx + ry * dy) * inv
    np.clip(t, 0.0, 1.0, out=t)
    ex = t * dx - rx
    ey = t * dy - ry
    return ex * ex + ey * ey


def _pt_seg_d2(px, py, x1, y1, x2, y2):
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(l2 > 0, ((px - x1) * dx + (py - y1) * dy) / np.where(l2 > 0, l2, 1.0), 0.0)
    t = np.clip(t, 0.0, 1.0)
    ex = x1 + t * dx - px
    ey = y1 + t * dy - py
    return ex * ex + ey * ey


def _proper_cross(ax1, ay1, ax2, ay2, bx1, by1, bx2, by2):
    def orient(ox, oy, px, py, qx, qy):
        return (px - ox) * (qy - oy) - (py - oy) * (qx - ox)

    d1 = orient(bx1, by1, bx2, by2, ax1, ay1)
    d2 = orient(bx1, by1, bx2, by2, ax2, ay2)
    d3 = orient(ax1, ay1, ax2, ay2, bx1, by1)
    d4 = orient(ax1, ay1, ax2, ay2, bx2, by2)
    return (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (
        ((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0))
    )


def _crosses(px, py, x1, y1, x2, y2):
    straddles = (y1 > py) != (y2 > py)
    side = (px - x1) * (y2 - y1) - (py - y1) * (x2 - x1)
    right = np.where(y2 > y1, side < 0, side > 0)
    return straddles & right


def _chunks(sizes: np.ndarray):
    """Split pair indices so each chunk's element total stays bounded."""
    n = len(sizes)
    if n == 0:
        return
    cum = np.cumsum(sizes)
    cuts = np.searchsorted(cum, np.arange(_CHUNK_ELEMENTS, int(cum[-1]), _CHUNK_ELEMENTS), side="left") + 1
    bounds = np.unique(np.concatenate(([0], np.minimum(cuts, n), [n])))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield int(lo), int(hi)


def _cross_index(a_off, na, b_off, nb, lo, hi):
    """Flat (pair, a index, b index) for every combination in pairs lo..hi."""
    sizes = na[lo:hi] * nb[lo:hi]
    total = int(sizes.sum())
    pair = np.repeat(np.arange(lo, hi), sizes)
    base = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    local = np.arange(total) - np.repeat(base, sizes)
    a_idx = a_off[pair] + local // nb[pair]
    b_idx = b_off[pair] + local % nb[pair]
    return pair, a_idx, b_idx, base, sizes


def _vertex_to_segs(px, py, s_off, s, active):
    """Least squared distance from one point per pair to that pair's segments."""
    n = len(s_off) - 1
    ns = np.where(active, np.diff(s_off), 0)
    out = np.full(n, np.inf)
    total = int(ns.sum())
    if total == 0:
        return out
    pair = np.repeat(np.arange(n), ns)
    base = np.concatenate(([0], np.cumsum(ns)[:-1]))
    seg = s_off[pair] + (np.arange(total) - np.repeat(base, ns))
    d2 = _pt_seg_d2(px[pair], py[pair], s[0][seg], s[1][seg], s[2][seg], s[3][seg])
    nz = ns > 0
    out[nz] = np.minimum.reduceat(d2, base[nz])
    return out


def _point_d2(a_off, a, b_off, b, active):
    """Least distance from a single-point right side to the left segments."""
    n = len(a_off) - 1
    na = np.where(active, np.diff(a_off), 0)
    out = np.full(n, np.inf)
    total = int(na.sum())
    if total == 0:
        return out
    pair = np.repeat(np.arange(n), na)
    base = np.concatenate(([0], np.cumsum(na)[:-1]))
    seg = a_off[pair] + (np.arange(total) - np.repeat(base, na))
    px = b[0][b_off[pair]]
    py = b[1][b_off[pair]]
    d2 = _pt_seg_d2(px, py, a[0][seg], a[1][seg], a[2][seg], a[3][seg])
    nz = na > 0
    out[nz] = np.minimum.reduceat(d2, base[nz])
    return out


def _detailed_d2(a, b, overlap):
    """Least squared distance between two boundaries with very many segments, some of ``a`` at a time."""
    best, step, fb = np.inf, max(1, _CHUNK_ELEMENTS // len(b[0])), _seg_frame(*b)
    for start in range(0, len(a[0]), step):
        part = [x[start:start + step, None] for x in a]
        if overlap and _proper_cross(*part, *b).any():
            return 0.0
        best = min(best, _pt_seg_d2_framed(part[0], part[1], b[0], b[1], *fb).min(),
                   _pt_seg_d2_framed(b[0], b[1], part[0], part[1], *_seg_frame(*part)).min())
    return best


def _apart_d2(a_off, a, b_off, b, pairs):
    """Least squared distances of the boundaries of ``pairs``, which don't cross.

    Pairs with about as many segments are measured as one block of numbers; the last
    segment fills up the shorter ones, which changes no minimum.
    """
    sizes = [np.diff(off)[pairs] for off in (a_off, b_off)]
    steps = [-(-size // 4) for size in sizes]
    out = np.empty(len(pairs))
    order = np.lexsort(steps)
    changes = np.flatnonzero((np.diff(steps[0][order]) != 0) | (np.diff(steps[1][order]) != 0)) + 1
    for group in np.split(order, changes):
        wide, high = (int(4 * step[group[0]]) for step in steps)
        count = max(1, _BLOCK_ELEMENTS // (wide * high))
        for start in range(0, len(group), count):
            some = group[start:start + count]
            ia, ib = (off[pairs[some]] + np.minimum(np.arange(n)[:, None], size[some] - 1)
                      for off, n, size in ((a_off, wide, sizes[0]), (b_off, high, sizes[1])))
            sa, sb = [x[ia][:, None] for x in a], [x[ib][None] for x in b]
            # Every vertex starts a segment, as in _edge_d2.
            d2 = np.minimum(_pt_seg_d2_framed(sa[0], sa[1], sb[0], sb[1], *_seg_frame(*sb)),
                            _pt_seg_d2_framed(sb[0], sb[1], sa[0], sa[1], *_seg_frame(*sa)))
            out[some] = d2.min(axis=(0, 1))
    return out


def _edge_d2(a_off, a, b_off, b, active, overlap):
    n = len(a_off) - 1
    nb_all = np.diff(b_off)
    first = np.minimum(b_off[:-1], max(len(b[0]) - 1, 0))
    point = (nb_all == 1) & (b[0][first] == b[2][first]) & (b[1][first] == b[3][first]) if len(b[0]) else nb_all < 0
    out = np.full(n, np.inf)
    if point.any():
        pd2 = _point_d2(a_off, a, b_off, b, active & point)
        out = np.where(active & point, pd2, out)
    active = active & ~point
    na = np.where(active, np.diff(a_off), 0)
    nb = np.where(active, nb_all, 0)
    for i in np.flatnonzero(na * nb > _CHUNK_ELEMENTS):
        out[i] = _detailed_d2([x[a_off[i]:a_off[i + 1]] for x in a], [x[b_off[i]:b_off[i + 1]] for x in b], overlap[i])
        na[i] = 0
    apart = np.flatnonzero((na * nb > 0) & ~overlap)
    if len(apart):
        out[apart] = _apart_d2(a_off, a, b_off, b, apart)
        na[apart] = 0
    fa = _seg_frame(*a)
    fb = _seg_frame(*b)
    for lo, hi in _chunks(na * nb):
        pair, ai, bi, base, sizes = _cross_index(a_off, na, b_off, nb, lo, hi)
        if len(pair) == 0:
            continue
        ax1, ay1 = a[0][ai], a[1][ai]
        bx1, by1 = b[0][bi], b[1][bi]
        # Every vertex starts a segment (rings are closed, paths end in a
        # zero-length segment), so start-to-segment distances both ways cover
        # all vertex-to-segment distances.
        d2 = np.minimum(
            _pt_seg_d2_framed(ax1, ay1, bx1, by1, fb[0][bi], fb[1][bi], fb[2][bi]),
            _pt_seg_d2_framed(bx1, by1, ax1, ay1, fa[0][ai], fa[1][ai], fa[2][ai]),
        )
        # Boundaries can only cross where the two boxes overlap.
        ov = overlap[pair]
        if ov.any():
            k = np.nonzero(ov)[0]
            crossing = _proper_cross(ax1[k], ay1[k], a[2][ai[k]], a[3][ai[k]],
                                     bx1[k], by1[k], b[2][bi[k]], b[3][bi[k]])
            d2[k[crossing]] = 0.0
        nz = sizes > 0
        mins = np.minimum.reduceat(d2, base[nz])
        out[np.arange(lo, hi)[nz]] = mins
    return out


def _probes_inside(p_off, p, s_off, s, active):
    """Does any probe of one side lie inside the area bounded by the other's segments?"""
    n = len(p_off) - 1
    npr = np.where(active, np.diff(p_off), 0)
    ns = np.where(active, np.diff(s_off), 0)
    out = np.zeros(n, dtype=bool)
    for lo, hi in _chunks(npr * ns):
        pair, pi, si, base, sizes = _cross_index(p_off, npr, s_off, ns, lo, hi)
        if len(pair) == 0:
            continue
        hit = _crosses(p[0][pi], p[1][pi], s[0][si], s[1][si], s[2][si], s[3][si]).astype(np.int64)
        # Crossings per (pair, probe): each probe's run is ns consecutive elements.
        runs = np.repeat(ns[lo:hi], npr[lo:hi])
        starts = np.concatenate(([0], np.cumsum(runs)[:-1]))
        keep = runs > 0
        per_probe = np.add.reduceat(hit, starts[keep]) % 2 == 1
        probe_pair = np.repeat(np.arange(lo, hi), npr[lo:hi])[keep]
        inside_pairs = np.unique(probe_pair[per_probe])
        out[inside_pairs] = True
    return out


_SEG = ("x1", "y1", "x2", "y2")
_PT = ("x", "y")
_BOX = ("l_xmin", "l_ymin", "l_xmax", "l_ymax", "r_xmin", "r_ymin", "r_xmax", "r_ymax")


def pair_d2(batch: pa.RecordBatch, bound: float | None = None) -> np.ndarray:
    """Squared distances for one batch of candidate pairs.

    With ``bound``, a pair whose cheap upper bound (either side's first
    vertex to the other side's boundary) is already within ``bound`` gets
    that bound instead of its exact distance: enough to decide ``<= bound``.
    """
    l_segs = batch.column("l_segs")
    active = ~np.asarray(l_segs.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    a_off, a = _struct_list(l_segs, _SEG)
    b_off, b = _struct_list(batch.column("r_segs"), _SEG)
    ap_off, ap = _struct_list(batch.column("l_probes"), _PT)
    bp_off, bp = _struct_list(batch.column("r_probes"), _PT)
    a_area = np.asarray(batch.column("l_area").fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
    b_area = np.asarray(batch.column("r_area").fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
    box = {c: np.asarray(batch.column(c).fill_null(0.0).to_numpy(zero_copy_only=False), dtype=np.float64)
           for c in _BOX}
    # One region can only hold a vertex of the other, or cross it, where
    # their boxes overlap.
    overlap = (
        (box["l_xmin"] <= box["r_xmax"]) & (box["r_xmin"] <= box["l_xmax"])
        & (box["l_ymin"] <= box["r_ymax"]) & (box["r_ymin"] <= box["l_ymax"])
    )
    inside = _probes_inside(bp_off, bp, a_off, a, active & a_area & overlap)
    inside |= _probes_inside(ap_off, ap, b_off, b, active & b_area & overlap & ~inside)
    todo = active & ~inside
    settled = np.zeros_like(todo)
    upper = np.full(len(todo), np.inf)
    if bound is not None and todo.any():
        first_a = np.minimum(ap_off[:-1], max(len(ap[0]) - 1, 0))
        first_b = np.minimum(bp_off[:-1], max(len(bp[0]) - 1, 0))
        if len(ap[0]) and len(bp[0]):
            upper = np.minimum(
                _vertex_to_segs(ap[0][first_a], ap[1][first_a], b_off, b, todo),
                _vertex_to_segs(bp[0][first_b], bp[1][first_b], a_off, a, todo),
            )
            settled = todo & (upper <= bound)
    edges = _edge_d2(a_off, a, b_off, b, todo & ~settled, overlap)
    d2 = np.where(inside, 0.0, np.where(settled, upper, edges))
    return np.where(active, d2, 0.0)


def refine(batches, passthrough, bound=None):
    """``mapInArrow`` body: keep ``passthrough`` columns and append ``d2``."""
    for batch in batches:
        d2 = pair_d2(batch, bound) if batch.num_rows else np.zeros(0)
        cols = [batch.column(c) for c in passthrough] + [pa.array(d2, type=pa.float64())]
        yield pa.RecordBatch.from_arrays(cols, names=list(passthrough) + ["d2"])
