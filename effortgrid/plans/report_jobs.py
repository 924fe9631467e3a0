"""Report-file jobs over an input folder: listing, loading, validation, quarantine, reloads and export.

``ingest_report_files`` appends every load as it comes.  The other jobs share the
lasting tables of :mod:`effortgrid.plans.report_store`, where the rows of a file
that is delivered again replace its earlier ones: staged and rejected lines,
observed effort and the panels built from it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import activity as A
from ..operators import report_effort as RE
from ..sources import reports as R
from ..sources.tables import materialize, publish, read_table, run_path, store_path
from .activity_jobs import activity, areas, windows
from .report_store import ReportStore

EFFORT_COLUMNS = ["cell_ll_lat", "cell_ll_lon", "dec_date", "area_modelling_window", "geartype", "fishing_hours"]


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` (created when absent) as a load of its own; returns that load's rows.

    Repeated rows and repeated loads are kept; the table's ``load_id`` tells them apart.
    """
    load = uuid.uuid4().hex
    df.withColumn("load_id", F.lit(load)).write.mode("append").partitionBy("load_id").parquet(path)
    schema = StructType([*df.schema.fields, StructField("load_id", StringType())])
    return df.sparkSession.read.schema(schema).parquet(path).where(F.col("load_id") == load).drop("load_id")


def list_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.list_reports(report_files(spark, data_dir))


def ingest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every report file to the staging table (repeats kept); rejected lines go to quarantine."""
    files = report_files(spark, data_dir)
    # Parse once; the staging and quarantine tables both read the stored parse.
    parsed = materialize(R.parse_lines(R.split_lines(files)), run_path(spark, "report_lines"))
    append_table(
        parsed.where(F.col("reason").isNotNull()).select("source_path", "line_number", "raw_line", "reason"),
        store_path(spark, data_dir, "report_rejected"),
    )
    return append_table(parsed.where(F.col("reason").isNull()).select(*R.STAGED_COLUMNS), store_path(spark, data_dir, "report_loads"))


def report_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validate_files(report_files(spark, data_dir))


def quarantine_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines of loadable files, stored in the quarantine table."""
    rejected = R.rejected_rows(report_files(spark, data_dir))
    return publish(rejected, store_path(spark, data_dir, "report_quarantine"))


def report_store(spark: SparkSession, data_dir: str) -> ReportStore:
    return ReportStore(spark, store_path(spark, data_dir, "reports"))


def reload_reports(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Bring the staging table at ``root`` up to date with ``files`` and return it.

    Rows of every path listed now replace that path's earlier rows; paths no longer listed keep their last rows.
    """
    store = ReportStore(spark, root)
    store.load_lines(files)
    return store.staged.rows.read()


def reload_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reload_reports(spark, report_files(spark, data_dir), store_path(spark, data_dir, "reports"))


def report_to_effort_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report files to the lasting observed-effort table, from which the report panels are built; returns their rows."""
    store, files = report_store(spark, data_dir), report_files(spark, data_dir)
    store.load_lines(files)
    store.load_effort(windows(spark, data_dir))
    listed = R.list_reports(files).select(F.col("path").alias("source_path"))
    return store.effort.rows.read().join(listed, "source_path", "left_semi").select(*EFFORT_COLUMNS)


def report_files_to_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towed and static panels of all report files loaded so far; only slices that new files touch are built again."""
    store = report_store(spark, data_dir)
    store.load(report_files(spark, data_dir), windows(spark, data_dir))
    return store.panels.read()


def consolidate_report_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effort value per cell, day and gear where report files overlap: that of the newest file."""
    return RE.consolidated_reports(report_files(spark, data_dir))


def compare_reports_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fishing hours of the reports beside those of the vessel positions, per window, month and gear group."""
    return RE.compare_with_positions(consolidate_report_effort(spark, data_dir), activity(spark, data_dir), windows(spark, data_dir))


def export_report_csv(
    spark: SparkSession,
    data_dir: str,
    code: str = "93.5.c",
    start: str = "2025-01-01",
    end: str = "2025-12-31",
    out_dir: str | None = None,
) -> DataFrame:
    """Write the fishing-hours report as CSV with a header into a folder named from region and period."""
    report = A.fishing_hours_report(activity(spark, data_dir), areas(spark, data_dir), code, start, end)
    base = out_dir or store_path(spark, data_dir, "report_exports")
    return write_report_csv(report, base, f"{code}_{start}_{end}_by_geartype")


REPORT_CSV_COLUMNS = {"cell_ll_lat": "decimal(5,2)", "cell_ll_lon": "decimal(5,2)", "obs_date": "date", "geartype": "string", "fishing_hours": "double"}
# Lines are complete CSV already; this separator keeps the writer from quoting them again.
WHOLE_LINES = {"sep": "\x01", "quote": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report_csv(report: DataFrame, base: str, name: str) -> DataFrame:
    """Write ``report`` as CSV with a header to ``base/name``, replacing an earlier export; read it back.

    Missing values are a bare NA.  Text is always quoted, so a gear named NA stays a name; line breaks in it become spaces.
    """
    path = os.path.join(base, name)
    header = ",".join(REPORT_CSV_COLUMNS)
    gear = F.regexp_replace(F.regexp_replace("geartype", "[\r\n]+", " "), '"', '""')
    fields = [F.concat(F.lit('"'), gear, F.lit('"')) if c == "geartype" else F.col(c).cast("string") for c in REPORT_CSV_COLUMNS]
    lines = report.select(F.concat_ws(",", *(F.coalesce(f, F.lit("NA")) for f in fields)).alias(header))
    lines.write.mode("overwrite").option("header", True).options(**WHOLE_LINES).csv(path)
    return R.read_values(report.sparkSession.read.text(path).where(F.col("value") != header), "value", REPORT_CSV_COLUMNS)
