"""Sea-area layer preparation: repair, reprojection and naming.

Polygons are repaired in :mod:`effortgrid.operators.polygon_repair`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import safe_name
from . import spatial as S
from .polygon_repair import repair


def distinct_codes(areas: DataFrame) -> DataFrame:
    """Distinct area codes (exact text, NULL as one row) with their feature counts."""
    return areas.groupBy("area_full").agg(F.count("*").alias("n_features"))


def output_names(areas: DataFrame) -> DataFrame:
    """File-safe names per distinct non-NULL code; ``collides`` flags shared or unsafe names."""
    codes = areas.where(F.col("area_full").isNotNull()).select("area_full").distinct()
    named = codes.withColumn("safe_name", safe_name("area_full"))
    shared = F.count("*").over(Window.partitionBy("safe_name"))
    return named.select(
        "area_full",
        "safe_name",
        F.col("safe_name").alias("layer"),
        F.concat("safe_name", F.lit(".zip")).alias("archive"),
        ((shared > 1) | F.col("safe_name").isin(".", "..")).alias("collides"),
    )


def area_table(areas: DataFrame) -> DataFrame:
    """Repaired, reprojected features with attributes and bounding boxes in degrees."""
    deg = S.reproject(repair(areas))
    return deg.select(
        "objectid",
        "major_fa",
        "subarea",
        "division",
        "subdivision",
        "unit",
        "area_full",
        "geometry",
        *S.bounding_box("geometry"),
        F.col("srid").cast("int"),
    )
