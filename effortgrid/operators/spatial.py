"""Polygons as nested arrays, reprojection and point-in-polygon joins.

Geometry is ``array<array<array<struct<x,y>>>>``: polygons, their rings
(shell first) and the ring vertices; ``x`` is longitude (or easting).

Containment follows the even-odd rule over all rings of a feature, so holes
are excluded.  A point on an edge belongs to the side north or east of it:
an edge counts when ``y_lo <= py < y_hi`` and it crosses the eastward ray
strictly east of the point.  Edge ends are ordered by latitude, so two
polygons sharing a border compute the same crossing and a border point lands
in exactly one of them.

Containment is decided row by row.  Ring edges are gathered once per tile of the
map and feature; a point joins the single row of its tile and counts the crossings
in its arrays.  Points keep all their columns and are neither grouped nor joined
back to themselves.  The tile table is as small as the polygon layer, so Spark
normally broadcasts it; with a large layer the join shuffles by tile.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import col_of

EARTH_RADIUS_M = 6378137.0
WEB_MERCATOR = 3857
WGS84 = 4326
# Height in degrees of the latitude bands that key edges and points, and width of the tiles in a band.
BAND_DEG = 0.25
TILE_DEG = 1.0


def valid_position(lat="lat", lon="lon") -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180), both present."""
    la, lo = col_of(lat), col_of(lon)
    return la.isNotNull() & lo.isNotNull() & (la >= -90) & (la <= 90) & (lo >= -180) & (lo < 180)


def mercator_to_degrees(geometry="geometry") -> Column:
    """Every vertex from Web Mercator metres to degrees; nesting and vertex order unchanged."""
    r = EARTH_RADIUS_M
    return F.transform(
        col_of(geometry),
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring,
                lambda p: F.struct(
                    F.degrees(p["x"] / F.lit(r)).alias("x"),
                    F.degrees(F.atan(F.sinh(p["y"] / F.lit(r)))).alias("y"),
                ),
            ),
        ),
    )


def reproject(areas: DataFrame, geometry: str = "geometry", srid: str = "srid") -> DataFrame:
    """Reproject rows in Web Mercator to degrees (srid 4326); degree rows pass; any other srid fails."""
    s = F.col(srid)
    geom = (
        F.when(s == WEB_MERCATOR, mercator_to_degrees(geometry))
        .when(s == WGS84, F.col(geometry))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported srid "), s.cast("string"))))
    )
    return areas.withColumn(geometry, geom).withColumn(srid, F.lit(WGS84))


def bounding_box(geometry="geometry") -> list[Column]:
    """min_lon, min_lat, max_lon, max_lat of all vertices (NULL for a NULL geometry)."""
    pts = F.flatten(F.flatten(col_of(geometry)))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return [
        F.array_min(xs).alias("min_lon"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"),
        F.array_max(ys).alias("max_lat"),
    ]


def edges(features: DataFrame, keys: list[str], geometry: str = "geometry", band: float = BAND_DEG) -> DataFrame:
    """Non-horizontal ring edges of every feature, ends ordered by latitude, one row per band spanned.

    Rings count as closed whether or not their last vertex repeats the first;
    repeated vertices give zero-length edges, which never count.
    """
    rings = features.select(*keys, F.explode(F.flatten(F.col(geometry))).alias("ring")).where(F.size("ring") > 1)
    segs = rings.select(
        *keys,
        F.explode(
            F.transform(
                F.col("ring"),
                lambda p, i: F.struct(
                    p.alias("a"), F.element_at(F.col("ring"), (i + 1) % F.size(F.col("ring")) + 1).alias("b")
                ),
            )
        ).alias("s"),
    )
    a, b = F.col("s.a"), F.col("s.b")
    lower_a = a["y"] < b["y"]
    e = segs.where(a["y"] != b["y"]).select(
        *keys,
        F.when(lower_a, a["x"]).otherwise(b["x"]).alias("x1"),
        F.when(lower_a, a["y"]).otherwise(b["y"]).alias("y1"),
        F.when(lower_a, b["x"]).otherwise(a["x"]).alias("x2"),
        F.when(lower_a, b["y"]).otherwise(a["y"]).alias("y2"),
    )
    return e.withColumn(
        "band",
        F.explode(F.sequence(F.floor(F.col("y1") / band), F.floor(F.col("y2") / band))),
    )


def tiles(edge_table: DataFrame, feature_keys: list[str], width: float = TILE_DEG) -> DataFrame:
    """One row per tile (band, column): the features there, each with the edges that a ray eastward can cross."""
    parts = edge_table.groupBy(*feature_keys, "band").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.min(F.least("x1", "x2")).alias("west"),
        F.max(F.greatest("x1", "x2")).alias("east"),
    )
    column = F.explode(F.sequence(F.floor(F.col("west") / width), F.floor(F.col("east") / width))).alias("column")
    reachable = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= F.col("column") * F.lit(width))
    return (
        parts.select(*feature_keys, "band", "edges", column)
        .groupBy("band", "column")
        .agg(F.collect_list(F.struct(F.struct(*feature_keys).alias("key"), reachable.alias("edges"))).alias("tile"))
    )


def locate(
    points: DataFrame, x: str, y: str, edge_table: DataFrame, feature_keys: list[str], name: str, band: float = BAND_DEG, width: float = TILE_DEG
) -> DataFrame:
    """``points`` with the column ``name``: an array of the distinct ``feature_keys`` of the features each row lies in.

    ``edge_table`` comes from :func:`edges` with the same ``band``.  Rows without a
    usable position, and those in no feature, get an empty array.
    """
    px, py = F.col(x), F.col(y)
    usable = px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py)
    index = tiles(edge_table, feature_keys, width).withColumnsRenamed({"band": "_band", "column": "_column", "tile": "_tile"})
    keyed = points.withColumns({"_at_band": F.when(usable, F.floor(py / band)), "_at_column": F.when(usable, F.floor(px / width))})

    def crossed(e: Column) -> Column:
        at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return (e["y1"] <= py) & (py < e["y2"]) & (at > px)

    inside = F.filter("_tile", lambda f: F.size(F.filter(f["edges"], crossed)) % 2 == 1)
    joined = keyed.join(index, (F.col("_at_band") == F.col("_band")) & (F.col("_at_column") == F.col("_column")), "left")
    found = F.array_distinct(F.transform(inside, lambda f: f["key"]))
    return joined.withColumn(name, F.coalesce(found, F.array())).drop(
        "_at_band", "_at_column", "_band", "_column", "_tile"
    )


def contains(
    points: DataFrame, point_keys: list[str], x: str, y: str, edge_table: DataFrame, feature_keys: list[str], band: float = BAND_DEG
) -> DataFrame:
    """(point_keys, feature_keys) for every row of ``points`` and feature it lies in."""
    p = points.select(*point_keys, F.col(x).alias("_px"), F.col(y).alias("_py"))
    found = locate(p, "_px", "_py", edge_table, feature_keys, "_in", band)
    return found.select(*point_keys, F.explode("_in").alias("_in")).select(*point_keys, *(F.col(f"_in.{k}").alias(k) for k in feature_keys))


def grid_points(features: DataFrame, keys: list[str], step: float = 0.01, geometry: str = "geometry") -> DataFrame:
    """Centres of the ``step`` grid cells whose centres fall in each feature's bounding box."""
    places = round(-math.log10(step))
    scale = 10**places
    bb = features.select(*keys, *bounding_box(geometry))
    lat_idx = F.explode(
        F.sequence(F.floor(F.col("min_lat") * scale - 0.5).cast("long"), F.ceil(F.col("max_lat") * scale - 0.5).cast("long"))
    )
    rows = bb.select(*keys, lat_idx.alias("lat_idx"), "min_lon", "max_lon")
    lon_idx = F.explode(
        F.sequence(F.floor(F.col("min_lon") * scale - 0.5).cast("long"), F.ceil(F.col("max_lon") * scale - 0.5).cast("long"))
    )
    cells = rows.select(*keys, "lat_idx", lon_idx.alias("lon_idx"))
    return cells.select(
        *keys,
        "lat_idx",
        "lon_idx",
        ((F.col("lat_idx").cast("double") + 0.5) / scale).alias("cy"),
        ((F.col("lon_idx").cast("double") + 0.5) / scale).alias("cx"),
    )
