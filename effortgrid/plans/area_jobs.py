"""Sea-area layer jobs over an input folder: codes, names, repair, reprojection, storage and export."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.names import run_folder
from ..operators import areas as AR
from ..operators import regions as RG
from ..operators import spatial as S
from ..operators.polygon_repair import repair
from ..sources.parts import PartTable
from ..sources.tables import intermediates, materialize, publish, read_table, run_path, store_path


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_features")


def distinct_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.distinct_codes(areas(spark, data_dir))


def area_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.output_names(areas(spark, data_dir))


def reproject_area_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.reproject(areas(spark, data_dir).select("objectid", "area_full", "geometry", "srid"))


def repair_area_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair(areas(spark, data_dir)).select("objectid", "geometry", "area_m2")


def store_area_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired, reprojected areas with bounding boxes, saved as a table."""
    return publish(AR.area_table(areas(spark, data_dir)), store_path(spark, data_dir, "area_table"))


def area_layers(spark: SparkSession, root: str, schema: StructType) -> PartTable:
    """The stored layers: one part for each run date and file-safe area code."""
    return PartTable(spark, root, schema)


def write_area_layers(areas_df: DataFrame, root: str, run_date: str) -> DataFrame:
    """Store the repaired, reprojected features as one layer per area code under ``run_date``; returns the manifest.

    A second run of a date replaces that date's layers and no others.  Codes whose file-safe names collide are
    rejected, and features without a code are in no layer.
    """
    spark = areas_df.sparkSession
    date.fromisoformat(run_date)
    with intermediates(spark):
        layers = S.reproject(repair(areas_df)).where("area_full is not null")
        names = materialize(AR.output_names(areas_df), run_path(spark, "layer_names"))
        table = area_layers(spark, root, layers.schema)
        accepted = layers.join(names.where("not collides").select("area_full", "safe_name"), "area_full")
        part = F.concat_ws("/", F.lit(run_folder("areas", run_date)), "safe_name")
        # One short name for each area code of the layer.
        parts = {r[0] for r in names.where("not collides").select(part).collect()}
        earlier = {p for p in table.folders() if p.startswith(f"{run_folder('areas', run_date)}/")}
        table.replace(accepted, part, parts | earlier)
        counts = AR.distinct_codes(areas_df)
        status = F.when(F.col("collides"), "rejected").otherwise("written")
        manifest = names.join(counts, "area_full").select("area_full", "safe_name", "n_features", status.alias("status"), part.alias("folder"))
        return publish(manifest, f"{root}/manifest")


def store_area_layers(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """One stored layer per area code, dated ``run_date`` (default: today, UTC)."""
    return write_area_layers(areas(spark, data_dir), store_path(spark, data_dir, "area_layers"), run_date or datetime.now(UTC).date().isoformat())


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_catalogue")


def list_regions_by_source(spark: SparkSession, data_dir: str, source: str = "EEZ") -> DataFrame:
    return RG.list_regions(regions(spark, data_dir), source)


def lookup_region_ids(spark: SparkSession, data_dir: str, source: str = "EEZ", codes=None) -> DataFrame:
    """Region ids of ``source`` for each code (default: every catalogued code plus one unknown)."""
    r = regions(spark, data_dir)
    wanted = RG.default_codes(r) if codes is None else spark.createDataFrame([(c,) for c in codes], "code string")
    return RG.lookup_region_ids(r, wanted, source)
