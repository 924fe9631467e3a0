"""Consolidated reports and their comparison with positions, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from test_reports import brute_load

from effortgrid.functions.gears import GEAR_GROUPS
from effortgrid.operators.report_effort import consolidated_reports
from effortgrid.plans import activity_jobs, report_jobs
from effortgrid.sources.tables import read_table

GROUP = {gear: group for group, gears in GEAR_GROUPS.items() for gear in gears}


def brute_consolidated(files):
    changed = {path: (at, path) for path, at, _ in files}
    found = defaultdict(lambda: defaultdict(list))
    for path, _, lat, lon, day, gear, hours, _ in brute_load(files)[0]:
        found[lat, lon, day, gear][path].append(hours)
    out = {}
    for key, by_file in found.items():
        path = max(by_file, key=changed.get)
        hours = [h for h in by_file[path] if h is not None]
        out[key] = (math.fsum(hours) if hours else None, path, len(by_file))
    return out


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_newest_file_counts(spark, mid_dir):
    files = [tuple(r) for r in read_table(spark, mid_dir, "report_files").collect()]
    expected = brute_consolidated(files)
    got = {tuple(r[:4]): tuple(r[4:]) for r in report_jobs.consolidate_report_effort(spark, mid_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(same(got[k][0], v[0]) and got[k][1:] == v[1:] for k, v in expected.items())


def test_delivering_the_winner_again(spark):
    # Made-up reports of the same cell and day; the third was modified at the same time as the second.
    head, day = "cell_ll_lat,obs_date,geartype,fishing_hours\n", dt.datetime(2025, 3, 1)
    files = [("/in/b.csv", day, head + "50,2025-01-01,x,9\n"), ("/in/c.csv", day + dt.timedelta(1), head + "50,2025-01-01,x,1\n50,2025-01-01,x,NA\n50,2025-01-01,x,2\n")]
    files += [("/in/Z.csv", day + dt.timedelta(1), head + "50,2025-01-01,x,7\n50,2025-01-02,,NA\n")]
    schema = "path string, modified_at timestamp, content string"
    got = {r.obs_date.day: (r.fishing_hours, r.source_path, r.n_files) for r in consolidated_reports(spark.createDataFrame(files, schema)).collect()}
    assert got == {1: (3.0, "/in/c.csv", 3), 2: (None, "/in/Z.csv", 1)}
    again = [*files, ("/in/a_again.csv", day + dt.timedelta(9), files[1][2])]
    got = {r.obs_date.day: (r.fishing_hours, r.source_path, r.n_files) for r in consolidated_reports(spark.createDataFrame(again, schema)).collect()}
    assert got == {1: (3.0, "/in/a_again.csv", 4), 2: (None, "/in/Z.csv", 1)}


def test_comparison_with_positions(spark, mid_dir):
    windows = {}
    for r in read_table(spark, mid_dir, "modelling_windows").collect():
        xs, ys = [p.x for p in r.geometry[0][0]], [p.y for p in r.geometry[0][0]]
        windows[r.area_modelling_window] = min(xs), max(xs), min(ys), max(ys)
    sides = {"report": defaultdict(list), "position": defaultdict(list)}

    def add(side, lat, lon, day, gear, hours):
        for name, (x0, x1, y0, y1) in windows.items():
            if x0 <= lon + 0.005 < x1 and y0 <= lat + 0.005 < y1:
                sides[side][name, day and day.year, day and day.month, GROUP.get(gear, gear)].append(hours)

    files = [tuple(r) for r in read_table(spark, mid_dir, "report_files").collect()]
    for (lat, lon, day, gear), (hours, _, _) in brute_consolidated(files).items():
        if lat is not None and lon is not None:
            add("report", lat, lon, day, gear, hours)
    for r in activity_jobs.deduplicate_activity(spark, mid_dir).selectExpr("lat", "lon", "date(ts) as day", "geartype", "fishing_hours").collect():
        if r.lat is not None and r.lon is not None and -90 <= r.lat <= 90 and -180 <= r.lon < 180:
            add("position", math.floor(round(r.lat * 100, 6)) / 100, math.floor(round(r.lon * 100, 6)) / 100, r.day, r.geartype, r.fishing_hours)
    got = {tuple(r[:4]): (r.report_hours, r.position_hours) for r in report_jobs.compare_reports_with_positions(spark, mid_dir).collect()}
    assert got.keys() == sides["report"].keys() | sides["position"].keys()
    assert any(a is None for a, _ in got.values()) and any(b is None for _, b in got.values())
    for key, hours in got.items():
        for value, side in zip(hours, sides.values(), strict=True):
            assert same(value, math.fsum(h for h in side[key] if h is not None and not math.isnan(h)) if key in side else None), key
