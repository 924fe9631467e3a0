"""Effort and panel checks against reference SQL and planted cases."""

from __future__ import annotations

from compare import assert_same
from pyspark.sql import functions as F

from effortgrid.plans import quality_jobs as J
from effortgrid.plans import quality_sql as S

NAN = float("nan")


def repeated_effort(spark, n):
    """``n`` rows given twice, and one without values, one with NaN hours and one with zeros of both signs three times each."""
    rows = [(50.0, 1.0, 2025.0 + i, "area_a", "trawlers", 1.0) for i in range(n)] * 2
    rows += [(None,) * 6, (50.0, 1.0, 2025.0, "area_a", "trawlers", NAN)] * 3
    rows += [(50.0, 0.0, 2025.0, "area_a", "trawlers", h) for h in (0.0, -0.0, 0.0)]
    schema = "cell_ll_lat double, cell_ll_lon double, dec_date double, area_modelling_window string, geartype string, fishing_hours double"
    return spark.createDataFrame(rows, schema)


def before_first_shuffle(df, capsys):
    df.explain()
    return capsys.readouterr().out.rpartition("Exchange")[2]


def test_positive_cell_effort(spark, small_dir):
    assert_same(J.positive_cell_effort(spark, small_dir), small_dir, S.POSITIVE_CELL_EFFORT_SQL, ["sum_fishing_hours"])


def test_duplicates(spark, small_dir):
    assert_same(J.duplicate_effort_rows(spark, small_dir), small_dir, S.DUPLICATE_ROWS_SQL)


def test_duplicates_are_counted_by_tasks_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(J.Q, "ROWS_PER_TASK", 100)
    found = J.Q.duplicate_rows(repeated_effort(spark, 1000))
    assert "Aggregate" not in before_first_shuffle(found, capsys)
    by_task = found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
    assert max(r.n for r in by_task) <= 100
    assert sorted(r.n_copies for r in found.collect()) == [2] * 1000 + [3] * 3


def test_unlisted(spark, small_dir):
    assert_same(J.unlisted_gear_types(spark, small_dir), small_dir, S.UNLISTED_GEARS_SQL, ["hours"])


def test_profile(spark, small_dir):
    assert_same(J.effort_quality_profile(spark, small_dir), small_dir, S.QUALITY_PROFILE_SQL)


def test_profile_counts_rows_by_tasks_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(J.Q, "ROWS_PER_TASK", 100)
    profile = J.Q.quality_profile(repeated_effort(spark, 1000))
    assert "Aggregate" not in before_first_shuffle(profile, capsys)
    found = {r.area_modelling_window: (r.n_rows, r.n_null_hours, r.n_nan_hours, r.n_repeats) for r in profile.collect()}
    assert found == {"area_a": (2006, 0, 3, 1004), None: (3, 3, 0, 2)}


def test_off_grid_loss(spark, small_dir):
    assert_same(J.off_grid_effort_loss(spark, small_dir), small_dir, S.OFF_GRID_LOSS_SQL, ["lost_hours", "kept_hours"])


def test_panel_summary(spark, small_dir):
    assert_same(J.panel_positive_summary(spark, small_dir), small_dir, S.PANEL_SUMMARY_SQL, ["total_hours"])


def test_validate_all_ok(spark, small_dir):
    rows = J.validate_dense_panels(spark, small_dir).collect()
    assert len(rows) == 15 and all(r.ok for r in rows)


def test_reconcile_reports_off_grid_loss(spark, small_dir):
    rec = J.reconcile_panel_effort(spark, small_dir)
    counts = {r.status: r.n for r in J.Q.status_counts(rec).collect()}
    # Off-grid raw coordinates shape the grid but lose their hours.
    assert counts.get("match", 0) > 0 and counts.get("missing", 0) > 0
    assert counts.get("extra", 0) == 0


def test_calendar_gaps(spark, small_dir):
    rows = J.effort_calendar_gaps(spark, small_dir).collect()
    assert len(rows) == 10
    for r in rows:
        assert r.n_observed_days + r.n_missing_days == 365
        assert 0 <= r.longest_gap_days <= r.n_missing_days


def test_calendar_gaps_sql(spark, small_dir):
    assert_same(J.effort_calendar_gaps(spark, small_dir), small_dir, S.CALENDAR_GAPS_SQL)


def test_reconcile_sql(spark, small_dir):
    assert_same(J.reconcile_panel_effort(spark, small_dir), small_dir, S.RECONCILE_SQL, ["source_hours", "panel_hours"])


def test_validate_sql(spark, small_dir):
    assert_same(J.validate_dense_panels(spark, small_dir), small_dir, S.VALIDATE_SQL)
