"""Checks of the raw effort table and of the stored panels, over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.gears import PANEL_GROUPS, PANEL_WINDOWS
from ..operators import quality as Q
from ..sources.tables import publish, published, store_path
from .panel_jobs import effort, stored_panels, stored_sparse


def positive_cell_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive all-gear hours per raw cell, date and window."""
    return Q.positive_effort(effort(spark, data_dir))


def reconcile_panel_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive source effort against positive total-panel effort; stored as a table, with a second one of counts per status."""
    panel = stored_panels(spark, data_dir, total=True)
    source = effort(spark, data_dir).where(F.col("area_modelling_window").isin(list(PANEL_WINDOWS)))
    reconciled = publish(Q.reconcile(source, panel), store_path(spark, data_dir, "panel_reconciliation"))
    publish(Q.status_counts(reconciled), store_path(spark, data_dir, "panel_reconciliation_status"))
    return reconciled


def reconcile_status_counts(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Number of keys per status of the last reconciliation; None before the first."""
    return published(spark, store_path(spark, data_dir, "panel_reconciliation_status"))


def _all_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_panels(spark, data_dir).unionByName(stored_panels(spark, data_dir, total=True))


def validate_dense_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_panels(_all_panels(spark, data_dir))


def panel_positive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.panel_summary(_all_panels(spark, data_dir))


def effort_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_profile(effort(spark, data_dir))


def off_grid_effort_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.off_grid_loss(stored_sparse(spark, data_dir))


def duplicate_effort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(effort(spark, data_dir))


def unlisted_gear_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unlisted_gears(effort(spark, data_dir))


def effort_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.calendar_gaps(effort(spark, data_dir), PANEL_GROUPS, PANEL_WINDOWS)
