"""Vessel-position and containment jobs against reference SQL."""

from __future__ import annotations

import datetime as dt

from compare import assert_same

from effortgrid.operators.events import fishing_events
from effortgrid.plans import activity_jobs as J
from effortgrid.plans import activity_sql as S
from effortgrid.sources.schemas import VESSEL_ACTIVITY


def test_snap(spark, small_dir):
    assert_same(J.snap_positions_to_cells(spark, small_dir), small_dir, S.SNAP_SQL)


def test_dedup(spark, small_dir):
    assert_same(J.deduplicate_activity(spark, small_dir), small_dir, S.DEDUP_SQL)


def test_late(spark, small_dir):
    assert_same(J.late_activity_rows(spark, small_dir), small_dir, S.LATE_SQL, ["delay_hours"])


def test_clip(spark, mid_dir):
    assert_same(J.clip_positions_to_area(spark, mid_dir), mid_dir, S.CLIP_SQL)


def test_report(spark, mid_dir):
    assert_same(J.fishing_hours_report(spark, mid_dir), mid_dir, S.REPORT_SQL, ["fishing_hours"])


def test_all_areas(spark, small_dir):
    assert_same(J.fishing_hours_report_all_areas(spark, small_dir), small_dir, S.ALL_AREAS_SQL, ["fishing_hours"])


def test_outside(spark, mid_dir):
    assert_same(J.positions_outside_areas(spark, mid_dir), mid_dir, S.OUTSIDE_SQL)


def test_vessel_window(spark, small_dir):
    assert_same(J.vessel_effort_by_window(spark, small_dir), small_dir, S.VESSEL_WINDOW_SQL, ["fishing_hours"])


def test_label_mismatch(spark, mid_dir):
    assert_same(J.window_label_mismatch(spark, mid_dir), mid_dir, S.LABEL_MISMATCH_SQL)


def test_area_code(spark, small_dir):
    assert_same(J.effort_by_area_code(spark, small_dir), small_dir, S.AREA_CODE_SQL, ["fishing_hours"])


def test_stream_daily(spark, small_dir):
    from effortgrid.plans import stream_jobs

    assert_same(stream_jobs.streaming_daily_cell_effort(spark, small_dir), small_dir, S.STREAM_DAILY_SQL, ["fishing_hours"])


def test_list_reports(spark, small_dir):
    from effortgrid.plans import report_jobs

    assert_same(report_jobs.list_report_files(spark, small_dir), small_dir, S.LIST_REPORT_FILES_SQL)


def test_approx_vessels_within_error(spark, mid_dir):
    from compare import _norm, duck

    _, rows = duck(mid_dir, S.EXACT_VESSELS_SQL)
    exact = {tuple(_norm(v) for v in r[:3]): r[3] for r in rows}
    got = {tuple(_norm(v) for v in r[:3]): r[3] for r in J.approx_vessels_per_cell_day(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 20:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_fishing_events(spark, mid_dir):
    assert_same(J.fishing_events(spark, mid_dir), mid_dir, S.FISHING_EVENTS_SQL, ["fishing_hours", "mean_lat", "mean_lon"])


def test_events_do_not_depend_on_pieces(spark):
    # Made-up track: pauses of a day to the microsecond, copies, and long events over many pieces.
    start = dt.datetime(2024, 12, 30, tzinfo=dt.UTC)
    hours = [0, 0, 24, 30, 54.001, *range(60, 400, 20), 500, 524, 548, 572.5]
    rows = [(k, v, start + dt.timedelta(hours=h), 50.0 + k % 3, 1.0, 2.0, "trawlers", 0.5, start) for v in (1, 2) for k, h in enumerate(hours)]
    track = spark.createDataFrame(rows + [(99, *r[1:]) for r in rows[:9]], VESSEL_ACTIVITY)
    expected = sorted(map(tuple, fishing_events(track, piece_days=5000).collect()))
    assert [e[3] for e in expected] == [4, 18, 3, 1] * 2
    for days in (0.05, 1, 3):
        assert sorted(map(tuple, fishing_events(track, piece_days=days).collect())) == expected
    assert fishing_events(track.where("false")).count() == 0
