"""Reading the input tables and storing intermediate results.

Input tables are Parquet files named ``<table>.parquet`` in one folder.  Jobs
that store results (sparse aggregates, panels, staging tables) write under the
shared folder the cluster names in ``spark.checkpoint.dir``; a run never
writes to machine-local temporary space.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally pruned to ``columns``."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stored results.

    This is ``spark.checkpoint.dir``.  A local session may leave it unset and then
    uses a folder inside the table warehouse (``spark.sql.warehouse.dir``).
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "effortgrid_work")


def store_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable location of a stored table derived from the inputs in ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "effortgrid", tag, name)


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location for an intermediate result of this run.

    Intermediates never reuse a path, so a lazily evaluated DataFrame that
    still reads an earlier copy is not broken by a later run.
    """
    folder = os.path.join(shared_dir(spark), "effortgrid", "runs", uuid.uuid4().hex)
    for made in _scopes[-1:]:
        made.append(folder)
    return os.path.join(folder, name)


# Folders that run_path() has named since each enclosing intermediates() began.
_scopes: list[list[str]] = []


@contextmanager
def intermediates(spark: SparkSession):
    """Remove the intermediate results made inside the block when it ends; whatever is still needed must be stored elsewhere by then."""
    made: list[str] = []
    _scopes.append(made)
    try:
        yield
    finally:
        _scopes.remove(made)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what is there) and return the stored table.

    The stored copy cuts the lineage, so later readers neither recompute the
    plan nor depend on executors that may since have been lost.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever files of table ``name`` in ``data_dir`` are added, replaced or removed; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(os.path.join(data_dir, f"{name}.parquet"))
    seen = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    row = files.agg(F.count("*").alias("n"), F.sum(seen).alias("sum")).first()
    return f"{row['n']} {row['sum']}"


VERSIONS = "folder string, state string, published_at long"


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, state: str | None = None) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and return it.

    ``state`` tells what it was made from (see :func:`table_state`).  A version is complete before a row is
    added to the list of versions, and earlier ones stay, so results that still read one are not broken.
    """
    folder = f"{path}/version-{uuid.uuid4().hex}"
    stored = materialize(df, folder, partition_by)
    df.sparkSession.createDataFrame([(folder, state, time.time_ns())], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return stored


def published(spark: SparkSession, path: str, state: str | None = None) -> DataFrame | None:
    """The last version that :func:`publish` stored at ``path``; None if there is none or it was made from another ``state``."""
    try:
        row = spark.read.schema(VERSIONS).parquet(f"{path}/versions").orderBy(F.desc("published_at")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if state is not None and row["state"] != state:
        return None
    return spark.read.parquet(row["folder"])
