"""Effort of delivered reports: one value where files overlap, and its check against vessel positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.gears import gear_group
from ..functions.numeric import cell_centre, floor_cell, nan_to_null
from ..sources import reports as R
from . import spatial as S
from .activity import COPY_KEY, window_edges

REPORT_KEY = ["cell_ll_lat", "cell_ll_lon", "obs_date", "geartype"]
MONTH_KEY = ["area_modelling_window", "year", "month", "geartype_grouped"]


def consolidate(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per cell, day and gear of the accepted report ``lines``, with the hours of its newest file.

    ``files`` has path and modified_at.  Of files modified at the same time the last path counts.  NULL keys
    are values of their own.  The newest file is found by aggregation, without sorting the lines of a key.
    """
    per_file = lines.groupBy(*REPORT_KEY, "source_path").agg(F.sum("fishing_hours").alias("fishing_hours"))
    dated = per_file.join(files.select(F.col("path").alias("source_path"), "modified_at"), "source_path")
    newest = F.max(F.struct("modified_at", "source_path", "fishing_hours"))
    found = dated.groupBy(*REPORT_KEY).agg(newest.alias("newest"), F.count("*").alias("n_files"))
    return found.select(*REPORT_KEY, "newest.fishing_hours", "newest.source_path", "n_files")


def consolidated_reports(files: DataFrame) -> DataFrame:
    """:func:`consolidate` over the accepted lines of ``files`` (path, modified_at, content)."""
    return consolidate(R.accepted_rows(files), files)


def _by_window(cells: DataFrame, windows: DataFrame, hours: str) -> DataFrame:
    """Hours per window, month and gear group of rows that are already summed per cell, day or month and gear."""
    grouped = cells.groupBy("cell_ll_lat", "cell_ll_lon", "year", "month", gear_group("geartype").alias("geartype_grouped")).agg(
        F.sum(nan_to_null("fishing_hours")).alias(hours)
    )
    centred = grouped.withColumns({"_cy": cell_centre("cell_ll_lat"), "_cx": cell_centre("cell_ll_lon")})
    found = S.locate(centred, "_cx", "_cy", window_edges(windows), ["area_modelling_window"], "_windows")
    tagged = found.withColumn("area_modelling_window", F.explode("_windows.area_modelling_window"))
    return tagged.groupBy(*MONTH_KEY).agg(F.coalesce(F.sum(hours), F.lit(0.0)).alias(hours))


def compare_with_positions(reports: DataFrame, activity: DataFrame, windows: DataFrame) -> DataFrame:
    """Hours of consolidated ``reports`` and of vessel positions per window, month and gear group.

    Both sides are reduced to cells and months before they are placed in the windows.  A side without rows for
    a key has NULL hours; NULL keys of both sides are the same key.
    """
    has_cell = F.col("cell_ll_lat").isNotNull() & F.col("cell_ll_lon").isNotNull()
    reported = reports.where(has_cell).select("*", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
    day = utc_date()
    seen = activity.where(S.valid_position()).select(*COPY_KEY).distinct()
    observed = seen.select(
        floor_cell("lat").cast("double").alias("cell_ll_lat"), floor_cell("lon").cast("double").alias("cell_ll_lon"), F.year(day).alias("year"), F.month(day).alias("month"), "geartype", "fishing_hours"
    )
    sides = _by_window(reported, windows, "report_hours").unionByName(_by_window(observed, windows, "position_hours"), allowMissingColumns=True)
    # Each side has at most one row for a key.
    return sides.groupBy(*MONTH_KEY).agg(F.max("report_hours").alias("report_hours"), F.max("position_hours").alias("position_hours"))
