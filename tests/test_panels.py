"""Dense panels and their building blocks against reference SQL and hand-worked cases."""

from __future__ import annotations

import os

from compare import assert_same, plan_text

from effortgrid.plans import activity_sql
from effortgrid.plans import panel_jobs as J
from effortgrid.plans import panel_sql as S


def test_classify_matches_sql(spark, small_dir):
    assert_same(J.classify_gear_groups(spark, small_dir), small_dir, S.CLASSIFIED_EFFORT_SQL)


def test_sparse_matches_sql(spark, small_dir):
    assert_same(J.sparse_effort_by_group(spark, small_dir), small_dir, S.SPARSE_EFFORT_SQL, ["fishing_hours"])


def test_bounds_match_sql(spark, small_dir):
    assert_same(J.panel_grid_bounds(spark, small_dir), small_dir, S.PANEL_BOUNDS_SQL)


def test_dates_match_sql(spark, small_dir):
    assert_same(J.panel_observed_dates(spark, small_dir), small_dir, S.OBSERVED_DATES_SQL)


def test_dense_panels_match_sql(spark, mid_dir):
    assert_same(J.dense_effort_panels(spark, mid_dir), mid_dir, S.DENSE_PANELS_SQL, ["fishing_hours"])


def test_total_panels_match_sql(spark, small_dir):
    assert_same(J.total_effort_panels(spark, small_dir), small_dir, S.TOTAL_PANELS_SQL, ["fishing_hours"])


def test_snapped_panels_match_sql(spark, small_dir):
    assert_same(J.snapped_effort_panels(spark, small_dir), small_dir, S.SNAPPED_PANELS_SQL, ["fishing_hours"])


def test_expand_grid_has_panel_keys(spark, small_dir):
    grid = J.expand_panel_grid(spark, small_dir)
    panel = J.dense_effort_panels(spark, small_dir).drop("fishing_hours")
    assert grid.count() == panel.count()
    assert grid.exceptAll(panel).count() == 0


def test_load_window_panel_reads_one_slice(spark, small_dir):
    df = J.load_window_panel(spark, small_dir, "towed", "area_c")
    plan = plan_text(df)
    part = [l for l in plan.splitlines() if l.startswith("PartitionFilters:")]
    assert part and "= area_c)" in part[0] and "= towed)" in part[0]
    got = sorted(map(tuple, df.collect()))
    full = J.dense_effort_panels(spark, small_dir).where("geartype = 'towed' AND area_modelling_window = 'area_c'")
    assert got and got == sorted(map(tuple, full.collect()))
    assert J.load_window_panel(spark, small_dir, "towed", "nowhere").count() == 0


def test_dense_plan_has_no_cartesian_or_python(spark, small_dir):
    from effortgrid.operators import panels as P

    sparse = J.stored_sparse(spark, small_dir)
    plan = plan_text(P.dense_panel(sparse, partitions=4))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_panel_effort_at_positions(spark, mid_dir):
    got = J.panel_effort_at_positions(spark, mid_dir)
    assert_same(got, mid_dir, activity_sql.PANEL_AT_POSITIONS_SQL, ["towed_hours", "static_hours"])
    # The stored panels are merged where they lie: the plan's only exchange is that of the positions.
    plan = plan_text(got, "simple").split("Initial Plan")[0]
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_stored_panels_follow_the_input(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "growing")
    effort = J.effort(spark, small_dir).where("area_modelling_window = 'area_a'")
    effort.coalesce(1).write.parquet(f"{folder}/effort_observed.parquet")
    first = J.load_window_panel(spark, folder, "towed", "area_a").count()
    J.build_panels(spark, folder, windows=("area_c",))
    assert first > 0 and J.load_window_panel(spark, folder, "towed", "area_a").count() == first
    J.effort(spark, small_dir).where("area_modelling_window = 'area_c'").coalesce(1).write.mode("append").parquet(f"{folder}/effort_observed.parquet")
    assert J.load_window_panel(spark, folder, "towed", "area_c").count() > 0
