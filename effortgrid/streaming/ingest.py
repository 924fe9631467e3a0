"""Incremental loads as Structured Streaming jobs.

Both jobs read a landing folder of Parquet files as a file stream, process
what is new in each micro-batch and write through ``foreachBatch`` keyed by
the batch id: a restarted query replays an unfinished batch into the same
place, so no row is counted twice and none is skipped.  Progress lives in the
checkpoint folder on shared storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.dates import utc_date
from ..functions.numeric import places_of
from ..operators import activity as A
from ..sources import reports as R
from ..sources.schemas import REPORT_FILES, STAGED_REPORT, VESSEL_ACTIVITY

DAILY_KEY = ["cell_ll_lat", "cell_ll_lon", "obs_date", "geartype"]


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    # Each batch owns one partition; a replayed batch overwrites its own partition only.
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table)
    )


def report_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str | None = None,
):
    """Start the report-file load: parse each new batch of delivered files and append its accepted lines.

    Returns the started query; with ``availableNow`` it stops once all landed files are loaded.
    """
    reader = spark.readStream.schema(REPORT_FILES).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    src = reader.parquet(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        _write_batch(R.accepted_rows(batch), table, batch_id)

    return (
        src.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def staged_table(spark: SparkSession, table: str) -> DataFrame:
    """Accepted report lines loaded so far by :func:`report_stream`."""
    schema = StructType([*STAGED_REPORT.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(schema).parquet(table).select(*R.STAGED_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STAGED_REPORT)


def daily_cell_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str | None = None,
    step: float = 0.01,
):
    """Start the daily cell effort stream: hours and positions per cell, UTC day and gear type.

    Each batch appends its own partial sums, so the stream keeps no state and a row
    arriving months late still counts; :func:`daily_cell_table` adds the parts up.
    """
    places = places_of(step)
    reader = spark.readStream.schema(VESSEL_ACTIVITY).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    src = reader.parquet(landing)
    cells = src.where(A.S.valid_position()).select(
        A.floor_cell("lat", places).alias("cell_ll_lat"),
        A.floor_cell("lon", places).alias("cell_ll_lon"),
        utc_date().alias("obs_date"),
        "geartype",
        "fishing_hours",
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*DAILY_KEY).agg(F.sum("fishing_hours").alias("fishing_hours"), F.count("*").alias("n_positions"))
        _write_batch(sums, table, batch_id)

    return (
        cells.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_cell_table(spark: SparkSession, table: str) -> DataFrame:
    """Current daily totals: the batches' partial sums added up."""
    schema = (
        "cell_ll_lat decimal(5,2), cell_ll_lon decimal(5,2), obs_date date, geartype string, "
        "fishing_hours double, n_positions bigint, batch_id long"
    )
    parts = spark.read.schema(schema).parquet(table)
    return parts.groupBy(*DAILY_KEY).agg(F.sum("fishing_hours").alias("fishing_hours"), F.sum("n_positions").alias("n_positions"))


def landing_folder(data_dir: str, table: str) -> str:
    """The path of one input table, a file or a folder of files on any storage, to be read as a stream.

    File streams accept a single file only where a pattern names it.
    """
    return f"{data_dir}/{table}.parque[t]"
