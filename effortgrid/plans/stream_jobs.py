"""Streaming jobs over an input folder, reading its tables as landing folders.

Checkpoints and result tables have stable locations under the shared folder,
so rerunning a job resumes where the last run stopped and loads nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming import ingest as I
from ..sources.tables import store_path


def streaming_daily_cell_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hours and positions per cell, day and gear type, maintained from the position stream."""
    landing = I.landing_folder(data_dir, "vessel_activity")
    table = store_path(spark, data_dir, "streams/daily_cell_effort/table")
    q = I.daily_cell_stream(spark, landing, table, store_path(spark, data_dir, "streams/daily_cell_effort/checkpoint"))
    q.awaitTermination()
    return I.daily_cell_table(spark, table)


def incremental_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files loaded as a file stream into the staging table, resuming after a stop."""
    landing = I.landing_folder(data_dir, "report_files")
    table = store_path(spark, data_dir, "streams/report_ingest/table")
    q = I.report_stream(spark, landing, table, store_path(spark, data_dir, "streams/report_ingest/checkpoint"))
    q.awaitTermination()
    return I.staged_table(spark, table)
