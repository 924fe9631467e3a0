"""Stored tables whose parts are replaced one by one.

A part is a bucket of source files or a panel slice.  Every replacement writes a new folder with the new
rows of some parts, and then one file of log entries that name the folder where each of them now lies.  So
a load that fails leaves the table as it was, other parts keep their files, and earlier readers can finish.
One job at a time may write to a table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOG = "part string, folder string, written_at long"


class PartTable:
    """The table at ``root`` with rows of ``schema``, its parts named by strings."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def folders(self) -> dict[str, str | None]:
        """The folder of every part, one entry each; None for parts marked as outdated."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["part"]: r["folder"] for r in log.groupBy("part").agg(F.max_by("folder", "written_at").alias("folder")).collect()}

    def _log(self, parts: Iterable[str], folder: str | None) -> None:
        rows = [(part, folder, time.time_ns()) for part in parts]
        if rows:
            self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def outdated(self) -> list[str]:
        return sorted(part for part, folder in self.folders().items() if folder is None)

    def mark_outdated(self, parts: Iterable[str]) -> None:
        """Leave ``parts`` out until they are replaced."""
        self._log(parts, None)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of ``parts``, or of all; the files of other parts are not read."""
        wanted = None if parts is None else set(parts)
        by_folder: dict[str, list[str]] = {}
        for part, folder in self.folders().items():
            if folder and (wanted is None or part in wanted):
                by_folder.setdefault(folder, []).append(part)
        found = self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField("_part", StringType())])
        for folder, names in by_folder.items():
            found = found.union(self.spark.read.schema(stored).parquet(folder).where(F.col("_part").isin(names)).drop("_part"))
        return found

    def replace(self, rows: DataFrame, part: Column, parts: Iterable[str]) -> None:
        """Put ``rows``, each in the part that ``part`` names, in the place of ``parts``; those without rows become empty."""
        folder = f"{self.root}/rows-{uuid.uuid4().hex}"
        rows.select(*self.schema.names, part.alias("_part")).write.partitionBy("_part").parquet(folder)
        self._log(parts, folder)


class FileRows:
    """Rows made from source files, replaced file by file.

    ``schema`` has the column source_path.  The files lie in ``buckets`` parts by their path, so that a load
    rewrites only the buckets that its files are in.  A second table holds the version of each loaded file.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, buckets: int = 64):
        self.buckets = buckets
        self.rows = PartTable(spark, f"{root}/rows", schema)
        self.loaded = PartTable(spark, f"{root}/loaded", StructType([StructField("source_path", StringType()), StructField("version", StringType())]))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("source_path"), F.lit(self.buckets)).cast("string")

    def changed(self, files: DataFrame) -> DataFrame:
        """Those of ``files`` (source_path, version) that are new, or were loaded in another version."""
        return files.join(self.loaded.read(), ["source_path", "version"], "left_anti")

    def touched(self, files: DataFrame) -> list[str]:
        """The buckets, at most as many as there are, that ``files`` lie in."""
        return [r[0] for r in files.select(self.bucket()).distinct().collect()]

    def put(self, files: DataFrame, rows: DataFrame) -> None:
        """Replace the rows of ``files`` (source_path, version) by ``rows``; all other files keep theirs."""
        parts = self.touched(files)
        for table, new in ((self.rows, rows), (self.loaded, files)):
            kept = table.read(parts).join(files.select("source_path"), "source_path", "left_anti")
            # Rebalancing splits large buckets and keeps small ones in one file.
            together = kept.select(*table.schema.names).union(new.select(*table.schema.names)).withColumn("_bucket", self.bucket())
            table.replace(together.hint("rebalance", "_bucket"), F.col("_bucket"), parts)
