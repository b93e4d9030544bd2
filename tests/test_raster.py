"""Rasterised zones against a direct even-odd test of every centre against every feature."""

import numpy as np

from citylink.plans import zones_geo as zg


def even_odd(px, py, ring):
    xs, ys = ring[:, 0], ring[:, 1]
    inside = np.zeros(px.shape, dtype=bool)
    for i in range(len(ring) - 1):
        ax, ay, bx, by = xs[i], ys[i], xs[i + 1], ys[i + 1]
        straddles = (ay > py) != (by > py)
        with np.errstate(divide="ignore", invalid="ignore"):
            cross = (bx - ax) * (py - ay) / (by - ay) + ax
        inside ^= straddles & (px < cross)
    return inside


def test_raster_matches_direct_containment(spark, small_dir):
    shapes = spark.read.parquet(f"{small_dir}/zone_shapes.parquet")
    feats = zg.reprojected_features(shapes).collect()
    got = {r.ordinal: (r.lon, r.lat, r.zone_id) for r in zg.rasterize_zones(shapes).collect()}
    rings = [(f.feature_id, f.zone_id, [np.array([(p.x, p.y) for p in ring]) for ring in f.rings])
             for f in feats]
    allpts = np.concatenate([r for _, _, rs in rings for r in rs])
    x0, y0 = allpts.min(axis=0)
    x1, y1 = allpts.max(axis=0)
    idx = np.arange(200 * 200)
    col, row = idx % 200, idx // 200
    px = x0 + (col + 0.5) * (x1 - x0) / 200
    py = y1 - (row + 0.5) * (y1 - y0) / 200
    best_fid = np.full(idx.shape, -1)
    zone = np.full(idx.shape, -1)
    for fid, zid, rs in rings:
        count = np.zeros(idx.shape, dtype=int)
        for ring in rs:
            if len(ring) >= 4:
                count += even_odd(px, py, ring)
        hit = (count % 2 == 1) & (fid > best_fid)
        best_fid[hit] = fid
        zone[hit] = zid
    want = {int(i) + 1: int(zone[i]) for i in idx if zone[i] >= 0}
    assert {k: v[2] for k, v in got.items()} == want
    some = next(iter(got))
    assert np.isclose(got[some][0], px[some - 1]) and np.isclose(got[some][1], py[some - 1])


def test_complaint_positions_match_direct_containment(spark, small_dir):
    from citylink.plans import queries as q
    shapes = spark.read.parquet(f"{small_dir}/zone_shapes.parquet")
    feats = zg.reprojected_features(shapes).collect()
    got = q.locate_complaints_in_zones(spark, small_dir).collect()
    px = np.array([r.longitude for r in got])
    py = np.array([r.latitude for r in got])
    best_fid = np.full(px.shape, -1)
    zone = np.full(px.shape, -1)
    for f in feats:
        count = np.zeros(px.shape, dtype=int)
        for ring in f.rings:
            arr = np.array([(p.x, p.y) for p in ring])
            if len(arr) >= 4:
                count += even_odd(px, py, arr)
        hit = (count % 2 == 1) & (f.feature_id > best_fid)
        best_fid[hit] = f.feature_id
        zone[hit] = f.zone_id
    assert [r.zone_id if r.zone_id is not None else -1 for r in got] == zone.tolist()
    inside = sum(1 for r in got if r.zone_id is not None and r.zone_id == r.grid_zone_id)
    assert inside >= 0.5 * sum(1 for r in got if r.zone_id is not None)
