"""Containment, reprojection and area jobs against reference SQL, brute force and hand-made polygons."""

from __future__ import annotations

import math

from compare import assert_same, duck

from effortgrid.operators import spatial as S
from effortgrid.plans import activity_jobs as J
from effortgrid.plans import spatial_sql as Q


def _rect(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}]


def _contains(spark, polys, points):
    feats = spark.createDataFrame(
        [(k, g) for k, g in polys.items()], "fid string, geometry array<array<array<struct<x:double,y:double>>>>"
    )
    pts = spark.createDataFrame(points, "pid int, x double, y double")
    got = S.contains(pts, ["pid"], "x", "y", S.edges(feats, ["fid"]), ["fid"]).collect()
    return {(r.pid, r.fid) for r in got}


def test_shared_border_and_edges(spark):
    polys = {"west": [[_rect(1.6, 53.0, 2.0, 53.5)]], "east": [[_rect(2.0, 53.0, 2.4, 53.5)]]}
    points = [(1, 2.0, 53.2), (2, 1.6, 53.2), (3, 2.4, 53.2), (4, 1.8, 53.0), (5, 1.8, 53.5), (6, 1.9, 53.1)]
    got = _contains(spark, polys, points)
    # A border point belongs to the polygon east or north of it, exactly once.
    assert got == {(1, "east"), (2, "west"), (4, "west"), (6, "west")}


def test_hole_multipolygon_bow_tie_and_unclosed_ring(spark):
    outer = _rect(0.0, 0.0, 4.0, 4.0)
    hole = _rect(1.0, 1.0, 2.0, 2.0)
    polys = {
        "holed": [[outer, hole]],
        "multi": [[_rect(10.0, 0.0, 11.0, 1.0)], [_rect(12.0, 0.0, 13.0, 1.0)]],
        "bowtie": [[[{"x": 20.0, "y": 0.0}, {"x": 22.0, "y": 2.0}, {"x": 22.0, "y": 0.0}, {"x": 20.0, "y": 2.0}]]],
        "unclosed": [[[{"x": 30.0, "y": 0.0}, {"x": 31.0, "y": 0.0}, {"x": 31.0, "y": 0.0}, {"x": 31.0, "y": 1.0}, {"x": 30.0, "y": 1.0}]]],
    }
    points = [
        (1, 0.5, 0.5), (2, 1.5, 1.5), (3, 10.5, 0.5), (4, 12.5, 0.5), (5, 11.5, 0.5),
        (6, 20.2, 1.0), (7, 21.0, 1.5), (8, 30.5, 0.5),
    ]
    got = _contains(spark, polys, points)
    assert got == {(1, "holed"), (3, "multi"), (4, "multi"), (6, "bowtie"), (8, "unclosed")}


def test_reproject_round_trip(spark):
    r = S.EARTH_RADIUS_M
    x = math.radians(2.0) * r
    y = math.log(math.tan(math.pi / 4 + math.radians(50.0) / 2)) * r
    df = spark.createDataFrame([(1, [[[{"x": x, "y": y}]]], 3857), (2, [[[{"x": 2.0, "y": 50.0}]]], 4326)],
                               "id int, geometry array<array<array<struct<x:double,y:double>>>>, srid int")
    rows = {r_.id: r_ for r_ in S.reproject(df).collect()}
    for k in (1, 2):
        p = rows[k].geometry[0][0][0]
        assert abs(p.x - 2.0) < 1e-9 and abs(p.y - 50.0) < 1e-9 and rows[k].srid == 4326


def test_assign_cells_matches_sql(spark, small_dir):
    assert_same(J.assign_cells_to_windows(spark, small_dir), small_dir, Q.ASSIGN_CELLS_SQL)


def _brute_inside(px, py, rings):
    n = 0
    for ring in rings:
        m = len(ring)
        for i in range(m):
            a, b = ring[i], ring[(i + 1) % m]
            if a[1] == b[1]:
                continue
            (x1, y1), (x2, y2) = (a, b) if a[1] < b[1] else (b, a)
            if y1 <= py < y2 and x1 + (py - y1) * (x2 - x1) / (y2 - y1) > px:
                n += 1
    return n % 2 == 1


def test_clip_matches_brute_force(spark, small_dir):
    code = "93.5.c"
    got = {r.event_id for r in J.clip_positions_to_area(spark, small_dir, code).collect()}
    _, feats = duck(small_dir, f"SELECT geometry FROM area_features WHERE area_full = '{code}'")
    r = S.EARTH_RADIUS_M
    shapes = [
        [[(math.degrees(p["x"] / r), math.degrees(math.atan(math.sinh(p["y"] / r)))) for p in ring] for poly in g for ring in poly]
        for (g,) in feats
    ]
    _, pos = duck(small_dir, "SELECT event_id, lat, lon FROM vessel_activity")
    want = {
        e for e, la, lo in pos
        if la is not None and lo is not None and -90 <= la <= 90 and -180 <= lo < 180
        and any(_brute_inside(lo, la, rings) for rings in shapes)
    }
    assert got == want and want


def test_outside_areas_reasons(spark, small_dir):
    from effortgrid.operators import activity as A

    rows = J.positions_outside_areas(spark, small_dir).collect()
    assert {r.reason for r in rows} <= {"missing", "invalid", "null_island", "outside"}
    ids = [r.event_id for r in rows]
    assert len(ids) == len(set(ids))
    inside = {r.event_id for r in A.positions_in_areas(J.activity(spark, small_dir), J.areas(spark, small_dir)).collect()}
    every = {r.event_id for r in J.activity(spark, small_dir).select("event_id").collect()}
    outside = {r.event_id for r in rows if r.reason == "outside"}
    assert not (outside & inside)
    assert every == inside | set(ids)


def test_report_sums_clip(spark, small_dir):
    rep = J.fishing_hours_report(spark, small_dir)
    clip = J.clip_positions_to_area(spark, small_dir)
    act = J.activity(spark, small_dir)
    joined = act.join(clip.select("event_id"), "event_id").where("ts >= '2025-01-01' AND ts < '2026-01-01'")
    assert rep.agg({"fishing_hours": "sum"}).first()[0] == joined.agg({"fishing_hours": "sum"}).first()[0] or abs(
        rep.agg({"fishing_hours": "sum"}).first()[0] - joined.agg({"fishing_hours": "sum"}).first()[0]
    ) < 1e-6


def test_window_area_overlap_matches_brute_force(spark, small_dir):
    from collections import defaultdict

    got = {
        (r.area_modelling_window, r.area_full): (r.n_cells, r.n_window_cells, r.share)
        for r in J.window_area_overlap(spark, small_dir).collect()
    }
    _, wins = duck(small_dir, "SELECT area_modelling_window, geometry FROM modelling_windows")
    _, feats = duck(small_dir, "SELECT area_full, geometry FROM area_features")
    r = S.EARTH_RADIUS_M
    areas = [
        (code, [[(math.degrees(p["x"] / r), math.degrees(math.atan(math.sinh(p["y"] / r)))) for p in ring] for poly in g for ring in poly])
        for code, g in feats
    ]
    want = {}
    for name, g in wins:
        rings = [[(p["x"], p["y"]) for p in ring] for poly in g for ring in poly]
        xs = [x for ring in rings for x, _ in ring]
        ys = [y for ring in rings for _, y in ring]
        lat_ids = range(math.floor(min(ys) * 100 - 0.5), math.ceil(max(ys) * 100 - 0.5) + 1)
        lon_ids = range(math.floor(min(xs) * 100 - 0.5), math.ceil(max(xs) * 100 - 0.5) + 1)
        centres = [((i + 0.5) / 100, (j + 0.5) / 100) for j in lat_ids for i in lon_ids]
        inside = [c for c in centres if _brute_inside(c[0], c[1], rings)]
        per_code = defaultdict(set)
        for code, area_rings in areas:
            per_code[code].update(c for c in inside if _brute_inside(c[0], c[1], area_rings))
        for code, cells in per_code.items():
            if cells:
                want[(name, code)] = (len(cells), len(inside))
    assert want and set(got) == set(want)
    for k, (n, total) in want.items():
        assert got[k][:2] == (n, total), (k, got[k], n, total)
        assert math.isclose(got[k][2], n / total)


def test_activity_panels_keep_every_hour(spark, small_dir):
    from collections import defaultdict

    from pyspark.sql import functions as F

    from effortgrid.functions.gears import GEAR_GROUPS, PANEL_GROUPS, PANEL_WINDOWS
    from effortgrid.plans import activity_sql as Q

    panel = J.activity_dense_panels(spark, small_dir)
    got = {
        (r.geartype, r.area_modelling_window): r.h
        for r in panel.where(~F.isnan("fishing_hours"))
        .groupBy("geartype", "area_modelling_window")
        .agg(F.sum("fishing_hours").alias("h"))
        .collect()
    }
    _, wins = duck(small_dir, "SELECT area_modelling_window, geometry FROM modelling_windows")
    windows = {n: [[(p["x"], p["y"]) for p in ring] for poly in g for ring in poly] for n, g in wins}
    _, rows = duck(
        small_dir,
        f"SELECT CAST({Q._floor_cell('lat')} AS DOUBLE) + 0.005, CAST({Q._floor_cell('lon')} AS DOUBLE) + 0.005, "
        f"geartype, fishing_hours FROM vessel_activity WHERE {Q._VALID} AND NOT isnan(fishing_hours)",
    )
    lookup = {m: g for g, ms in GEAR_GROUPS.items() for m in ms}
    want = defaultdict(float)
    for cy, cx, gear, h in rows:
        group = lookup.get(gear, gear) if gear is not None else None
        if group not in PANEL_GROUPS or h is None:
            continue
        for name in PANEL_WINDOWS:
            if name in windows and _brute_inside(cx, cy, windows[name]):
                want[(group, name)] += h
    assert want
    for k, h in want.items():
        assert math.isclose(got.get(k, 0.0), h, rel_tol=1e-9, abs_tol=1e-6), (k, got.get(k), h)
    assert all(math.isclose(v, 0.0, abs_tol=1e-9) for k, v in got.items() if k not in want)
