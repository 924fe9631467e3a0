"""Effort summaries against reference SQL and brute-force checks."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from compare import assert_same, duck

from effortgrid.operators.hotspots import effort_hotspots
from effortgrid.plans import summary_jobs as J
from effortgrid.plans import summary_sql as S


def test_monthly(spark, small_dir):
    assert_same(J.monthly_effort_by_window_gear(spark, small_dir), small_dir, S.MONTHLY_SQL, ["fishing_hours"])


def test_rollup(spark, small_dir):
    assert_same(J.effort_rollup(spark, small_dir), small_dir, S.ROLLUP_SQL, ["fishing_hours"])


def test_share(spark, small_dir):
    assert_same(J.gear_group_effort_share(spark, small_dir), small_dir, S.SHARE_SQL, ["fishing_hours", "share"])


def test_top_cells(spark, small_dir):
    assert_same(J.top_effort_cells(spark, small_dir), small_dir, S.TOP_CELLS_SQL, ["fishing_hours"])


def test_daily_series(spark, small_dir):
    assert_same(J.daily_effort_series(spark, small_dir), small_dir, S.DAILY_SERIES_SQL, ["fishing_hours"])


def test_active_days(spark, small_dir):
    assert_same(J.cell_active_days(spark, small_dir), small_dir, S.ACTIVE_DAYS_SQL, ["fishing_hours"])


def test_gear_overlap(spark, small_dir):
    assert_same(J.gear_overlap_cells(spark, small_dir), small_dir, S.GEAR_OVERLAP_SQL, ["towed_hours", "static_hours"])


def test_quantiles_within_rank_error(spark, small_dir):
    got = {r.geartype_grouped: r for r in J.approx_hours_quantiles_by_gear(spark, small_dir).collect()}
    _, rows = duck(small_dir, "SELECT geartype, fishing_hours FROM effort_observed WHERE fishing_hours IS NOT NULL AND NOT isnan(fishing_hours)")
    from effortgrid.functions.gears import GEAR_GROUPS

    lookup = {m: g for g, ms in GEAR_GROUPS.items() for m in ms}
    vals = defaultdict(list)
    for g, h in rows:
        vals[lookup.get(g, g) if g is not None else None].append(h)
    assert set(got) == set(vals)
    for g, v in vals.items():
        v.sort()
        n = len(v)
        assert got[g].n_rows == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = getattr(got[g], name)
            ranks = [i for i, y in enumerate(v, 1) if y == x]
            exact = q * n
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_grounds_match_brute_force(spark, small_dir):
    got = J.fishing_ground_components(spark, small_dir).collect()
    cells = defaultdict(dict)
    for r in got:
        cells[r.area_modelling_window][(round(float(r.cell_ll_lat) * 100), round(float(r.cell_ll_lon) * 100))] = (
            round(float(r.ground_lat) * 100),
            round(float(r.ground_lon) * 100),
        )
    for w, cs in cells.items():
        seen = set()
        for start in sorted(cs):
            if start in seen:
                continue
            comp, stack = [], [start]
            seen.add(start)
            while stack:
                a, b = stack.pop()
                comp.append((a, b))
                for n in ((a + 1, b), (a - 1, b), (a, b + 1), (a, b - 1)):
                    if n in cs and n not in seen:
                        seen.add(n)
                        stack.append(n)
            root = min(comp)
            assert all(cs[c] == root for c in comp)


def test_trend(spark, small_dir):
    df = J.effort_trend_by_window(spark, small_dir)
    assert_same(df, small_dir, S.TREND_SQL, ["fishing_hours", "prev_fishing_hours", "change", "rel_change"])


def test_trend_fills_missing_months(spark):
    # Made-up rows: one series with March missing, one series under NULL labels.
    rows = [
        ("trawlers", "w1", 2025.0, 2.0),
        ("trawlers", "w1", 2025.1, 3.0),
        ("trawlers", "w1", 2025.3, 1.5),
        (None, None, 2025.5, 4.0),
        ("trawlers", "w1", None, 9.0),
    ]
    e = spark.createDataFrame(rows, "geartype string, area_modelling_window string, dec_date double, fishing_hours double")
    from effortgrid.operators.summaries import monthly_trend

    got = {(r.area_modelling_window, r.month): r for r in monthly_trend(e).collect()}
    assert sorted(m for w, m in got if w == "w1") == [1, 2, 3, 4]
    assert got[("w1", 3)].is_gap and got[("w1", 3)].fishing_hours == 0.0
    assert got[("w1", 4)].prev_fishing_hours == 0.0 and got[("w1", 4)].rel_change is None
    assert got[("w1", 2)].change == 1.0 and got[("w1", 2)].rel_change == 0.5
    assert got[(None, 7)].prev_fishing_hours is None and not got[(None, 7)].is_gap


def test_hotspots(spark, small_dir):
    assert_same(J.effort_hotspots(spark, small_dir), small_dir, S.HOTSPOTS_SQL, ["fishing_hours", "z_score"])


def test_hotspots_at_edges(spark):
    # Made-up windows: a single row of cells, one cell, equal cells, and a grid that one block covers.
    cells = [("line", 50.0, 1.0, 5.0), ("line", 50.0, 1.04, 1.0), ("one", 50.0, 1.0, 2.0), ("same", 50.0, 1.0, 3.0), ("same", 50.0, 1.01, 3.0), ("small", 50.0, 1.0, 1.0), ("small", 50.01, 1.01, 2.0)]
    sparse = spark.createDataFrame([("total", w, lat, lon, Decimal("2025.000"), h) for w, lat, lon, h in cells], "geartype string, area_modelling_window string, cell_ll_lat double, cell_ll_lon double, dec_date decimal(7,3), fishing_hours double")
    got = {}
    for r in effort_hotspots(sparse).orderBy("cell_ll_lat", "cell_ll_lon").collect():
        got.setdefault(r.area_modelling_window, []).append(r.z_score)
    x = [5, 0, 0, 0, 1]
    mean, spread = 1.2, (26 / 5 - 1.44) ** 0.5
    blocks = [x[max(k - 1, 0) : k + 2] for k in range(5)]
    expected = [(sum(b) - mean * len(b)) / (spread * ((5 * len(b) - len(b) ** 2) / 4) ** 0.5) for b in blocks]
    assert all(abs(a - b) < 1e-9 for a, b in zip(got["line"], expected, strict=True))
    assert got["one"] == [None] and got["same"] == [None] * 2 and got["small"] == [None] * 4
