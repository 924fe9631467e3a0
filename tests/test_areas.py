"""Area repair, naming, storage and export, plus the region catalogue."""

from __future__ import annotations

import math
import random

from compare import assert_same, duck
from pyspark.sql import functions as F

from effortgrid.functions import geometry as G
from effortgrid.operators.polygon_repair import boundary_pieces, repair, shape_edges
from effortgrid.plans import area_jobs as J
from effortgrid.plans import area_sql as Q


def _sq(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def _repaired(spark, cases):
    """Polygons (closed rings, shell first) and area of every case, a list of polygons of (x, y) rings."""
    rows = [(k, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in polys]) for k, polys in enumerate(cases)]
    found = repair(spark.createDataFrame(rows, "id long, geometry array<array<array<struct<x:double,y:double>>>>")).orderBy("id").collect()
    return [([[[(p.x, p.y) for p in ring] for ring in poly] for poly in r.geometry], r.area_m2) for r in found]


def _inside(p, ring):
    edges = [(a, b) if a[1] < b[1] else (b, a) for a, b in zip(ring, ring[1:] + ring[:1], strict=True)]
    return G.crossings(edges, *p) % 2


def _sampled_even_odd(polys, n=200):
    rings = [r for p in polys for r in p]
    xs = [x for r in rings for x, _ in r]
    ys = [y for r in rings for _, y in r]
    x0, x1, y0, y1 = min(xs), max(xs), min(ys), max(ys)
    hits = 0
    for i in range(n):
        for j in range(n):
            px, py = x0 + (i + 0.5) * (x1 - x0) / n, y0 + (j + 0.5) * (y1 - y0) / n
            hits += sum(_inside((px, py), r) for r in rings) % 2
    return hits / (n * n) * (x1 - x0) * (y1 - y0)


def test_repair_hand_cases(spark):
    cases = {
        "hole": ([[_sq(0, 0, 4, 4), _sq(1, 1, 2, 2)]], 15.0),
        "bow_tie": ([[[(0, 0), (2, 2), (2, 0), (0, 2)]]], 2.0),
        "overlap": ([[_sq(0, 0, 2, 2)], [_sq(1, 1, 3, 3)]], 6.0),
        "unclosed_repeat": ([[[(0, 0), (1, 0), (1, 0), (1, 1), (0, 1)]]], 1.0),
        "clockwise": ([[_sq(0, 0, 2, 2)[::-1]]], 4.0),
        "touching": ([[_sq(0, 0, 2, 2)], [_sq(2, 0, 4, 2)]], 8.0),
    }
    first = _repaired(spark, [polys for polys, _ in cases.values()])
    second = _repaired(spark, [fixed for fixed, _ in first])
    for (name, (_, area)), (fixed, a), (_, a2) in zip(cases.items(), first, second, strict=True):
        assert math.isclose(a, area), name
        assert math.isclose(a2, a), name
        for poly in fixed:
            assert G.signed_area(poly[0][:-1]) > 0 and all(G.signed_area(h[:-1]) < 0 for h in poly[1:])
            assert all(r[0] == r[-1] for r in poly)


def test_repair_keeps_even_odd_area(spark, small_dir):
    _, raw = duck(small_dir, "SELECT objectid, geometry FROM area_features")
    fixed = J.repair_area_geometries(spark, small_dir)
    got = {r.objectid: r for r in fixed.collect()}
    again = {r.objectid: r.again for r in repair(fixed.withColumnRenamed("area_m2", "before")).withColumnRenamed("area_m2", "again").collect()}
    for oid, g in raw:
        if g is None:
            assert got[oid].geometry is None and got[oid].area_m2 == 0
            continue
        polys = [[[(p["x"], p["y"]) for p in ring] for ring in poly] for poly in g]
        ref = _sampled_even_odd(polys, 120)
        assert abs(got[oid].area_m2 - ref) <= 0.02 * max(ref, 1.0) + 1e-6, oid
        assert math.isclose(again[oid], got[oid].area_m2, rel_tol=1e-9, abs_tol=1e-3)


def test_codes_and_names_match_sql(spark, small_dir):
    assert_same(J.distinct_area_codes(spark, small_dir), small_dir, Q.DISTINCT_CODES_SQL)
    assert_same(J.area_output_names(spark, small_dir), small_dir, Q.OUTPUT_NAMES_SQL)


def test_regions_match_sql(spark, small_dir):
    assert_same(J.list_regions_by_source(spark, small_dir), small_dir, Q.LIST_REGIONS_SQL)
    assert_same(J.lookup_region_ids(spark, small_dir), small_dir, Q.LOOKUP_REGIONS_SQL)


def test_store_area_table_bounds(spark, small_dir):
    rows = J.store_area_table(spark, small_dir).collect()
    assert len(rows) == 66
    for r in rows:
        if r.geometry is None:
            continue
        pts = [p for poly in r.geometry for ring in poly for p in ring]
        assert r.srid == 4326 and r.min_lon == min(p.x for p in pts) and r.max_lat == max(p.y for p in pts)
        assert -180 <= r.min_lon <= r.max_lon <= 180 and -90 <= r.min_lat <= r.max_lat <= 90


def test_repair_keeps_thin_and_close_areas(spark):
    wide = 100_000.0
    (thin, a), (both, b) = _repaired(spark, [[[_sq(0, 0, wide, 5)]], [[_sq(0, 0, wide, wide)], [_sq(wide + 5, 0, 2 * wide + 5, wide)]]])
    assert len(thin) == 1 and math.isclose(a, 5 * wide)
    assert len(both) == 2 and math.isclose(b, 2 * wide * wide)


def test_repair_of_tangled_rings(spark):
    # Made-up rings that cross themselves and each other; the covered area is sampled.
    rng = random.Random(11)
    cases = [[[[(rng.uniform(0, 1000), rng.uniform(0, 1000)) for _ in range(rng.randrange(3, 25))]] for _ in range(rng.randrange(1, 3))] for _ in range(30)]
    cases += [[[[(rng.randrange(5), rng.randrange(5)) for _ in range(rng.randrange(3, 15))]]] for _ in range(60)]
    first = _repaired(spark, cases)
    for polys, (fixed, area) in zip(cases, first, strict=True):
        wanted = _sampled_even_odd(polys, 150) if len({p for r in polys for q in r for p in q}) > 2 else 0
        assert abs(area - wanted) <= 0.03 * max(wanted, 1), polys
        assert all(G.signed_area(p[0][:-1]) > 0 and all(G.signed_area(h[:-1]) < 0 for h in p[1:]) for p in fixed)
    again = _repaired(spark, [fixed for fixed, _ in first])
    assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-3) for (_, a), (_, b) in zip(first, again, strict=True))


def test_a_large_ring_is_cut_by_many_tasks(spark):
    # Made-up star of 200,000 vertices, crossed by a square.
    n = 200_000
    star = [{"x": r * math.cos(k * math.tau / n), "y": r * math.sin(k * math.tau / n)} for k in range(n) for r in [1e5 + 50 * (k % 2)]]
    square = [{"x": float(x), "y": float(y)} for x, y in _sq(0, 0, 3e5, 3e5)]
    shapes = spark.createDataFrame([(1, [[star], [square]])], "shape long, geometry array<array<array<struct<x:double,y:double>>>>")
    pieces = boundary_pieces(shape_edges(shapes))
    assert abs(pieces.count() - n - 8) <= 2
    per_task = pieces.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < n / 2


def test_dated_layers(spark, small_dir, scratch_dir):
    root, features = f"{scratch_dir}/layers", J.areas(spark, small_dir)
    names = {r.area_full: r for r in J.area_output_names(spark, small_dir).collect()}
    first = J.write_area_layers(features, root, "2025-05-20").collect()
    assert {r.area_full for r in first} == set(names)
    assert all((r.status == "rejected") == names[r.area_full].collides and r.folder == f"areas_processed_on_2025-05-20/{r.safe_name}" for r in first)
    code = next(r for r in first if r.status == "written" and r.n_features > 1)
    layers = J.area_layers(spark, root, features.withColumn("area_m2", F.lit(0.0)).schema)
    layer = layers.read([code.folder]).collect()
    assert len(layer) == code.n_features and {r.area_full for r in layer} == {code.area_full} and {r.srid for r in layer} == {4326}
    before = layers.folders()
    # Another date leaves this one alone; the same date loses layers that are gone.
    J.write_area_layers(features.limit(3), root, "2025-05-21")
    assert {p: f for p, f in layers.folders().items() if "05-20" in p} == before
    J.write_area_layers(features.where(F.col("area_full") != code.area_full), root, "2025-05-20")
    assert layers.read([code.folder]).count() == 0
