"""Effort summaries over an input folder: months, roll-ups, shares, top cells, days and grounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.gears import PANEL_WINDOWS, TOTAL_GROUP
from ..operators import grounds as G
from ..operators import hotspots as H
from ..operators import summaries as M
from .panel_jobs import effort, stored_sparse


def monthly_effort_by_window_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_by_window_gear(effort(spark, data_dir))


def effort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rollup_by_window_gear(effort(spark, data_dir))


def gear_group_effort_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.gear_share(effort(spark, data_dir), PANEL_WINDOWS)


def top_effort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_cells(effort(spark, data_dir), PANEL_WINDOWS, 10)


def daily_effort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_series(effort(spark, data_dir), PANEL_WINDOWS, 2025)


def cell_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cell_active_days(effort(spark, data_dir), PANEL_WINDOWS)


def gear_overlap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.gear_overlap(stored_sparse(spark, data_dir), PANEL_WINDOWS)


def approx_hours_quantiles_by_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hours_quantiles(effort(spark, data_dir))


def fishing_ground_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.fishing_grounds(stored_sparse(spark, data_dir), PANEL_WINDOWS)


def effort_trend_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month hours per window and gear group, with empty months shown as gaps."""
    return M.monthly_trend(effort(spark, data_dir))


def effort_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every grid cell by how far effort around it exceeds what its modelling window leads one to expect."""
    return H.effort_hotspots(stored_sparse(spark, data_dir, (TOTAL_GROUP,), total=True))
