"""Lasting report tables: loads in several runs, changed files and the slices that they rebuild."""

from __future__ import annotations

import datetime as dt

from effortgrid.operators import panels as P
from effortgrid.plans.report_store import ReportStore, to_observed
from effortgrid.sources import reports as R
from effortgrid.sources.tables import read_table, run_path

SCHEMA = "path string, modified_at timestamp, content string"
HEAD = "cell_ll_lat,cell_ll_lon,obs_date,geartype,fishing_hours\n"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def expected_panels(files, windows):
    sparse = P.sparse_effort(to_observed(R.accepted_rows(files), windows), windows=["area_a", "area_b_east", "area_b_west", "area_c", "area_d"])
    return P.label_panel(P.dense_panel(sparse))


def test_one_load_or_several(spark, small_dir):
    files, windows = read_table(spark, small_dir, "report_files"), read_table(spark, small_dir, "modelling_windows")
    expected = rows(expected_panels(files, windows))
    once = ReportStore(spark, run_path(spark, "reports"))
    once.load(files, windows)
    assert expected and rows(once.panels.read()) == expected
    several = ReportStore(spark, run_path(spark, "reports"))
    for part in (2, 0, 1, 1):
        several.load(files.where(f"pmod(hash(path), 3) = {part}"), windows)
    several.load(files, windows)
    assert rows(several.panels.read()) == expected
    for name in ("staged", "rejected", "effort"):
        assert rows(getattr(several, name).rows.read()) == rows(getattr(once, name).rows.read())


def test_only_touched_slices_are_built(spark, small_dir):
    # Made-up reports of two windows and a later version of one of them.
    windows = read_table(spark, small_dir, "modelling_windows")
    corner = {r.area_modelling_window: r.geometry[0][0][0] for r in windows.collect()}

    def line(window, gear, day, hours):
        at = corner[window]
        return f"{at.y + 0.1:.2f},{at.x + 0.1:.2f},2025-01-{day:02},{gear},{hours}\n"

    day = dt.datetime(2025, 2, 1)
    first = [("/in/a.csv", day, HEAD + line("area_a", "trawlers", 1, 2)), ("/in/c.csv", day, HEAD + line("area_c", "trawlers", 1, 3) + line("area_c", "set_longlines", 1, 4))]
    store = ReportStore(spark, run_path(spark, "reports"))
    store.load(spark.createDataFrame(first, SCHEMA), windows)
    before, staged = store.panels.folders(), store.staged.rows.folders()
    assert len(before) == 3 and len(store.panels.read().collect()) == 3
    changed = [("/in/c.csv", day, HEAD + line("area_c", "trawlers", 1, 5))]
    store.load_lines(spark.createDataFrame(changed, SCHEMA))
    store.load_effort(windows)
    assert store.panels.outdated() == ["static area_c", "towed area_c"]
    # A later load finishes what this one left undone.
    store.load(spark.createDataFrame(changed, SCHEMA), windows)
    after = store.panels.folders()
    assert after["towed area_a"] == before["towed area_a"] and after["towed area_c"] != before["towed area_c"]
    assert sorted((r.geartype, r.area_modelling_window, r.fishing_hours) for r in store.panels.read().collect()) == [("towed", "area_a", 2.0), ("towed", "area_c", 5.0)]
    assert sum(staged[k] != v for k, v in store.staged.rows.folders().items()) == 1
    store.load(spark.createDataFrame([], SCHEMA), windows)
    assert store.panels.folders() == after
