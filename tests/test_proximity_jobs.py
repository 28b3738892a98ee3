import pytest
from pyspark.sql import functions as F

import brute_geometry as BG
from blockreach.functions.projection import BOGOTA_TM
from blockreach.plans import landing_jobs, listing_jobs, proximity_jobs, refresh_jobs
from conftest import data_dir

R = 800.0
EDGE = 0.001  # distances this close to a radius may count either way


def _geom(g):
    return (g.kind, [[(v.x, v.y) for v in p] for p in g.parts])


@pytest.fixture(scope="module")
def world(spark):
    d = data_dir("sf0.001")
    blocks = [(r.objectid, r.mancodigo, _geom(r.geometry)) for r in landing_jobs.blocks(spark, d).collect()]
    feats = [(r.layer, r.objectid, _geom(r.geometry)) for r in landing_jobs.amenities(spark, d).collect()]
    dist = {(b[0], f[0], f[1]): BG.distance(b[2], f[2]) for b in blocks for f in feats}
    return d, blocks, feats, dist


def _near(dist, radius):
    sure = {k for k, v in dist.items() if v <= radius - EDGE}
    maybe = {k for k, v in dist.items() if radius - EDGE < v <= radius + EDGE}
    return sure, maybe


def _score(values):
    n = len(values)
    if len(set(values)) <= 1:
        return [1] * n
    out = []
    for v in values:
        k = sum(1 for w in values if w == v)
        cum = sum(1 for w in values if w <= v)
        out.append((5 * (2 * cum - k + 1) + 2 * n - 1) // (2 * n))
    return out


def _true_counts(blocks, dist):
    sure, maybe = _near(dist, R)
    assert not maybe, "fixture has a pair on the 800 m edge"
    per_block = {(b[0], layer): 0 for b in blocks for layer in ("sitp", "parques")}
    for bid, layer, _ in sure:
        per_block[(bid, layer)] += 1
    return per_block


def test_min_radius_matches_brute_force(spark, world):
    d, blocks, _, dist = world
    got = {r.objectid: (r.radius_m, r.stops_at_radius) for r in proximity_jobs.min_radius_reaching_stop(spark, d).collect()}
    for bid, _, _ in blocks:
        ds = sorted(v for (b, layer, _), v in dist.items() if b == bid and layer == "sitp")
        want = next((r for r in (100, 200, 400, 800, 1600, 3200) if ds and ds[0] <= r), None)
        radius, n = got[bid]
        assert radius == want
        if want is not None:
            assert n == sum(1 for v in ds if v <= want)


def test_reach_per_amenity(spark, world):
    d, blocks, feats, dist = world
    code = {b[0]: b[1] for b in blocks}
    sure, _ = _near(dist, R)
    got = {(r.layer, r.objectid): (r.blocks, r.codes) for r in proximity_jobs.blocks_per_amenity(spark, d).collect()}
    assert set(got) == {(f[0], f[1]) for f in feats}
    for layer, fid, _ in feats:
        hits = [b for (b, lay, f) in sure if lay == layer and f == fid]
        codes = {code[b] for b in hits if code[b] is not None}
        assert got[(layer, fid)] == (len(hits), len(codes))


def test_exact_indicators_and_ranking(spark, world):
    d, blocks, _, dist = world
    per_block = _true_counts(blocks, dist)
    per_code = {}
    for bid, code, _ in blocks:
        if code is None:
            continue
        s, p = per_code.get(code, (0, 0))
        per_code[code] = (s + per_block[(bid, "sitp")], p + per_block[(bid, "parques")])
    codes = sorted(per_code)
    s_scores = dict(zip(codes, _score([per_code[c][0] for c in codes])))
    p_scores = dict(zip(codes, _score([per_code[c][1] for c in codes])))
    got = {r.mancodigo: r for r in proximity_jobs.compute_indicators_exact(spark, d).collect()}
    assert set(got) == set(codes)
    for c in codes:
        r = got[c]
        assert (r.sitp_count, r.parques_count) == per_code[c]
        assert (r.sitp_score, r.parques_score) == (s_scores[c], p_scores[c])
    ranked = sorted(codes, key=lambda c: (-(s_scores[c] + p_scores[c]), c))[:10]
    top = proximity_jobs.rank_blocks_from_raw(spark, d).collect()
    assert [r.mancodigo for r in top] == ranked
    assert [r.rank for r in top] == list(range(1, 11))


def test_floor_counts_on_block_rows(spark, world):
    d, blocks, _, dist = world
    per_block = _true_counts(blocks, dist)
    floor_code = {}
    for bid, code, _ in blocks:
        if code is not None:
            floor_code[code] = floor_code.get(code, 0) + max(1, per_block[(bid, "sitp")])
    for r in refresh_jobs.count_on_blocks(spark, d).collect():
        assert r.sitp_count == (0 if r.mancodigo is None else floor_code[r.mancodigo])


def test_coverage_summary(spark, world):
    d, blocks, feats, dist = world
    per_block = _true_counts(blocks, dist)
    got = {r.layer: r for r in proximity_jobs.layer_coverage_summary(spark, d).collect()}
    for layer in ("sitp", "parques"):
        counts = [per_block[(b[0], layer)] for b in blocks]
        scores = _score(counts)
        r = got[layer]
        assert r.features == sum(1 for f in feats if f[0] == layer)
        assert (r.blocks, r.pairs, r.zero_blocks, r.max_count) == (
            len(blocks), sum(counts), counts.count(0), max(counts))
        assert [r[f"score_{i}"] for i in range(1, 6)] == [scores.count(i) for i in range(1, 6)]


def test_pair_estimate_is_close(spark, world):
    d, _, _, dist = world
    sure, _ = _near(dist, R)
    for r in proximity_jobs.approx_pair_count(spark, d).collect():
        exact = sum(1 for (_, layer, _) in sure if layer == r.layer)
        assert abs(r.pairs - exact) <= max(0.05 * exact, 2)


def test_listing_counts_and_blocks(spark, world):
    d, blocks, feats, _ = world
    cur = listing_jobs.current(spark, d).collect()
    counts = {r.listing_id: r for r in listing_jobs.listing_amenity_counts(spark, d).collect()}
    placed = {}
    for r in listing_jobs.listing_block_scores(spark, d).collect():
        placed.setdefault(r.listing_id, set()).add(r.block_objectid)
    assert set(counts) == set(placed) == {r.listing_id for r in cur}
    for row in cur:
        usable = row.lon is not None and row.lat is not None and abs(row.lon + 74.077507916667) <= 10
        got = counts[row.listing_id]
        if not usable:
            assert got.sitp_count is None and got.parques_count is None
            assert placed[row.listing_id] == {None}
            continue
        p = ("point", [[BOGOTA_TM.forward(row.lon, row.lat)]])
        ds = {(f[0], f[1]): BG.distance(p, f[2]) for f in feats}
        if any(abs(v - R) <= EDGE for v in ds.values()):
            continue
        assert got.sitp_count == sum(1 for (lay, _), v in ds.items() if lay == "sitp" and v <= R)
        assert got.parques_count == sum(1 for (lay, _), v in ds.items() if lay == "parques" and v <= R)
        holders = {b[0] for b in blocks if BG.distance(p, b[2]) == 0.0}
        assert placed[row.listing_id] == (holders or {None})


def test_indicator_changes_states(spark):
    d = data_dir("sf0.001")
    changes = {r.mancodigo: r for r in refresh_jobs.indicator_changes(spark, d).collect()}
    old = {}
    for r in spark.read.parquet(f"{d}/indicator_snapshot.parquet").select("mancodigo").collect():
        old[r.mancodigo] = old.get(r.mancodigo, 0) + 1
    new = {r.mancodigo for r in refresh_jobs.refreshed_table(spark, d).where(F.col("mancodigo").isNotNull()).collect()}
    assert set(changes) == set(old) | new
    for code, r in changes.items():
        if code not in old:
            assert r.state == "added"
        elif code not in new:
            assert r.state == "removed"
        elif old[code] > 1:
            assert r.state == "ambiguous" and r.old_sitp_count is None
        else:
            assert r.state in ("changed", "same")
    dups = {r.mancodigo: r for r in refresh_jobs.duplicate_block_codes(spark, d).collect()}
    block_codes = {}
    for r in landing_jobs.blocks(spark, d).collect():
        if r.mancodigo is not None:
            block_codes[r.mancodigo] = block_codes.get(r.mancodigo, 0) + 1
    assert set(dups) == {c for c, n in block_codes.items() if n >= 2}
    assert all(dups[c].block_rows == block_codes[c] and dups[c].snapshot_rows == old.get(c, 0) for c in dups)


def test_no_row_is_dropped_by_the_grid(spark, world):
    d, blocks, _, _ = world
    assert proximity_jobs.multi_layer_counts(spark, d).count() == len(blocks)
