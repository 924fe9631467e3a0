"""Looking up panel hours by cell and date.

The panels are kept once more in buckets of cell and date, sorted within each.  A lookup deals its positions
into the same buckets and merges them with the panel rows where these lie; the panels are never shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_DATE = ["cell_ll_lat", "cell_ll_lon", "dec_date"]
BUCKET_ROWS = 4_000_000
COLUMNS = "cell_ll_lat decimal(5,2), cell_ll_lon decimal(5,2), dec_date decimal(7,3), area_modelling_window string, geartype string, fishing_hours double"


def stored_by_cell(spark: SparkSession, name: str, path: str, panels: Callable[[], DataFrame]) -> DataFrame:
    """The bucketed table ``name`` at ``path``; made from ``panels()`` when there is none yet.

    Another session finds the table by its path, with the number of buckets stored beside it.
    """
    if not spark.catalog.tableExists(name):
        try:
            buckets = spark.read.schema("buckets int").parquet(f"{path}/buckets").first()["buckets"]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = panels().where("dec_date is not null").select(*(c.split()[0] for c in COLUMNS.split(", ")))
            buckets = max(spark.sparkContext.defaultParallelism, -(-rows.count() // BUCKET_ROWS))
            dealt = rows.repartition(buckets, *CELL_DATE)
            dealt.write.mode("overwrite").bucketBy(buckets, *CELL_DATE).sortBy(*CELL_DATE).option("path", f"{path}/rows").saveAsTable(name)
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/buckets")
            return spark.table(name)
        keys = ", ".join(CELL_DATE)
        spark.sql(f"CREATE TABLE {name} ({COLUMNS}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}/rows'")
    return spark.table(name)


def effort_at(positions: DataFrame, by_cell: DataFrame) -> DataFrame:
    """Towed and static hours at ``positions`` (event_id, cell and date), one row for each window that covers one.

    0 hours: covered without effort; NULL: not covered by that gear group's panel.  A position that no panel
    covers has one row with a NULL window.
    """
    found = positions.select("event_id", *CELL_DATE).join(by_cell, CELL_DATE, "left")
    # Rows of an event lie together already, since they share cell and date.
    hours = (F.max(F.when(F.col("geartype") == gear, F.col("fishing_hours"))).alias(f"{gear}_hours") for gear in ("towed", "static"))
    return found.groupBy(*CELL_DATE, "event_id", "area_modelling_window").agg(*hours).drop(*CELL_DATE)
