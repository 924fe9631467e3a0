"""Connected fishing grounds: components of active grid cells.

Two active cells of a window are neighbours when they share an edge of the
0.01 degree grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import index_to_decimal, on_grid_index
from ..sources.tables import materialize, run_path
from .components import connected_components

# Node ids order cells by latitude, then longitude.
_LAT_SHIFT = 100_000
_LON_SHIFT = 50_000


def node_id(lat_idx, lon_idx):
    return (F.col(lat_idx) + _LAT_SHIFT) * 1_000_000 + (F.col(lon_idx) + _LON_SHIFT)


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has columns (g, id); ``edges`` has (g, u, v) with ids of one
    group ``g``.  Returns (g, id, label).
    """
    end = lambda c: F.struct("g", F.col(c).alias("id")).alias(c)
    found = connected_components(edges.select(end("u"), end("v"))).select("id.g", "id.id", F.col("label.id").alias("label"))
    return nodes.join(found, ["g", "id"], "left").select("g", "id", F.coalesce("label", F.col("id")).alias("label"))


def fishing_grounds(sparse: DataFrame, windows, gear: str = "towed") -> DataFrame:
    """Active on-grid cells of ``gear`` per window, each with the smallest cell of its ground."""
    cells = (
        sparse.where(F.col("area_modelling_window").isin(list(windows)) & (F.col("geartype") == gear))
        .select(
            "area_modelling_window",
            on_grid_index("cell_ll_lat").alias("lat_idx"),
            on_grid_index("cell_ll_lon").alias("lon_idx"),
            F.when(~F.isnan("fishing_hours"), F.col("fishing_hours")).alias("h"),
        )
        .where(F.col("lat_idx").isNotNull() & F.col("lon_idx").isNotNull())
        .groupBy("area_modelling_window", "lat_idx", "lon_idx")
        .agg(F.coalesce(F.sum("h"), F.lit(0.0)).alias("fishing_hours"))
        .where(F.col("fishing_hours") > 0)
        .withColumn("id", node_id("lat_idx", "lon_idx"))
    )
    spark = sparse.sparkSession
    cells = materialize(cells, run_path(spark, "ground_cells"))
    a = cells.select(F.col("area_modelling_window").alias("g"), "lat_idx", "lon_idx", F.col("id").alias("u"))
    b = cells.select(F.col("area_modelling_window").alias("g"), "lat_idx", "lon_idx", F.col("id").alias("v"))
    north = a.join(
        b.withColumn("lat_idx", F.col("lat_idx") - 1), ["g", "lat_idx", "lon_idx"]
    ).select("g", "u", "v")
    east = a.join(
        b.withColumn("lon_idx", F.col("lon_idx") - 1), ["g", "lat_idx", "lon_idx"]
    ).select("g", "u", "v")
    nodes = cells.select(F.col("area_modelling_window").alias("g"), "id")
    labels = components(nodes, north.unionByName(east))
    out = cells.join(labels.withColumnRenamed("g", "area_modelling_window"), ["area_modelling_window", "id"])
    ground_lat = F.floor(F.col("label") / 1_000_000) - _LAT_SHIFT
    ground_lon = F.col("label") % 1_000_000 - _LON_SHIFT
    return out.select(
        "area_modelling_window",
        index_to_decimal("lat_idx").alias("cell_ll_lat"),
        index_to_decimal("lon_idx").alias("cell_ll_lon"),
        index_to_decimal(ground_lat).alias("ground_lat"),
        index_to_decimal(ground_lon).alias("ground_lon"),
        "fishing_hours",
    )
