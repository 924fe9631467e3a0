"""Polygon repair under the even-odd rule.

A feature covers every point inside an odd number of its rings.  Its ring edges are laid on tiles, as many as
it has vertices, and edges that share a tile are tested for meeting points.  Cut there, pieces that occur an
even number of times cancel out, and each one that is left bounds the covered set.  All of this is spread over
the tasks by tile and by piece, however many vertices a feature has; only chaining what is left of a feature
into rings takes a task of its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..sources.tables import materialize, run_path

# The helper travels with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(G)

# Decimals of all coordinates, so that a crossing found from several pairs of edges is one point.
PLACES = 6
MARGIN = 1e-5
POLYGONS = "array<array<array<struct<x:double,y:double>>>>"


def shape_edges(shapes: DataFrame) -> DataFrame:
    """Ring edges of ``shapes`` (shape, geometry): shape, edge, ends a and b, and the side length of the shape's tiles.

    Rings count as closed whether or not the last vertex repeats the first; repeated vertices make no edge.
    """

    def usable(p: Column) -> Column:
        return p.isNotNull() & p["x"].isNotNull() & p["y"].isNotNull() & ~F.isnan(p["x"]) & ~F.isnan(p["y"])

    def snapped(ring: Column) -> Column:
        return F.transform(F.filter(ring, usable), lambda p: F.struct(F.round(p["x"], PLACES).alias("x"), F.round(p["y"], PLACES).alias("y")))

    rings = F.transform(F.filter(F.flatten(F.filter("geometry", lambda p: p.isNotNull())), lambda r: r.isNotNull()), snapped)
    points = F.flatten("rings")
    along = [F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])]
    sides = [F.array_max(values) - F.array_min(values) for values in along]
    tile = F.greatest(F.greatest(*sides) / F.ceil(F.sqrt(F.size(points))), F.lit(100 * MARGIN))
    sized = shapes.select("shape", rings.alias("rings")).where(F.size(points) > 0).select("shape", "rings", tile.alias("tile"))
    ring = F.col("ring")
    ends = F.transform(ring, lambda p, i: F.struct(p.alias("a"), F.get(ring, (i + 1) % F.size(ring)).alias("b")))
    each = sized.select("shape", "tile", F.posexplode("rings").alias("r", "ring")).select("shape", "tile", "r", F.posexplode(ends).alias("i", "e"))
    edge = F.shiftleft(F.col("r").cast("long"), 32) + F.col("i")
    return each.where("e.a != e.b").select("shape", "tile", edge.alias("edge"), "e.a", "e.b")


def _on_tiles(edges: DataFrame) -> DataFrame:
    """Every edge once for each tile that it passes."""
    a, b, tile = F.col("a"), F.col("b"), F.col("tile")
    low, high = F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"])
    rows = edges.withColumn("row", F.explode(F.sequence(F.floor(low / tile), F.floor(high / tile))))

    def x_at(y: Column) -> Column:
        return a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])

    flat = a["y"] == b["y"]
    first = F.when(flat, a["x"]).otherwise(x_at(F.greatest(low, F.col("row") * tile)))
    last = F.when(flat, b["x"]).otherwise(x_at(F.least(high, (F.col("row") + 1) * tile)))
    columns = F.sequence(F.floor((F.least(first, last) - MARGIN) / tile), F.floor((F.greatest(first, last) + MARGIN) / tile))
    return rows.withColumn("column", F.explode(columns))


def _turn(o: Column, a: Column, b: Column) -> Column:
    return (a["x"] - o["x"]) * (b["y"] - o["y"]) - (a["y"] - o["y"]) * (b["x"] - o["x"])


def _between(a: Column, p: Column, b: Column) -> Column:
    return p["x"].between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"])) & p["y"].between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))


def meeting_points(edges: DataFrame) -> DataFrame:
    """(shape, edge, cuts): points at which an edge crosses, touches or begins to overlap another edge of its shape."""
    tiles = _on_tiles(edges).select("shape", "row", "column", "edge", "a", "b")
    other = tiles.select("shape", "row", "column", F.col("edge").alias("other"), F.col("a").alias("c"), F.col("b").alias("d"))
    a, b, c, d = (F.col(n) for n in "abcd")

    def apart(k: str) -> Column:
        return (F.greatest(a[k], b[k]) < F.least(c[k], d[k])) | (F.greatest(c[k], d[k]) < F.least(a[k], b[k]))

    # Two edges meet in a tile only if both pass it, so no more than a tile's edges are compared.
    pairs = tiles.join(other, ["shape", "row", "column"]).where((F.col("edge") < F.col("other")) & ~apart("x") & ~apart("y"))
    turns = pairs.withColumns({"ta": _turn(c, d, a), "tb": _turn(c, d, b), "tc": _turn(a, b, c), "td": _turn(a, b, d)})
    crossing = (F.signum("ta") * F.signum("tb") < 0) & (F.signum("tc") * F.signum("td") < 0)
    part = F.try_divide(F.col("ta"), F.col("ta") - F.col("tb"))
    cross = F.struct(*(F.round(a[k] + part * (b[k] - a[k]), PLACES).alias(k) for k in ("x", "y")))

    def cut(edge: str, point: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.col(edge).alias("edge"), point.alias("cut")))

    cuts = F.array(
        cut("edge", cross, crossing),
        cut("other", cross, crossing),
        cut("edge", c, (F.col("tc") == 0) & _between(a, c, b)),
        cut("edge", d, (F.col("td") == 0) & _between(a, d, b)),
        cut("other", a, (F.col("ta") == 0) & _between(c, a, d)),
        cut("other", b, (F.col("tb") == 0) & _between(c, b, d)),
    )
    found = turns.select("shape", F.explode(F.array_compact(cuts)).alias("cut"))
    return found.groupBy("shape", "cut.edge").agg(F.collect_set("cut.cut").alias("cuts"))


def boundary_pieces(edges: DataFrame) -> DataFrame:
    """(shape, p, q): the pieces of ``edges`` that bound the covered set."""
    a, b = F.col("a"), F.col("b")
    cut = edges.join(meeting_points(edges), ["shape", "edge"], "left")

    def along(p: Column) -> Column:
        return (p["x"] - a["x"]) * (b["x"] - a["x"]) + (p["y"] - a["y"]) * (b["y"] - a["y"])

    points = F.array_distinct(F.concat(F.array(a, b), F.coalesce("cuts", F.array())))
    ordered = F.array_sort(F.transform(points, lambda p: F.struct(along(p).alias("at"), p.alias("p"))))
    stops = cut.select("shape", F.transform(ordered, lambda s: s["p"]).alias("stops"))
    steps = F.transform(F.slice("stops", 2, F.size("stops")), lambda q, i: F.struct(F.least(F.get("stops", i), q).alias("p"), F.greatest(F.get("stops", i), q).alias("q")))
    pieces = stops.select("shape", F.explode(steps).alias("piece"))
    return pieces.groupBy("shape", "piece.p", "piece.q").agg(F.count("*").alias("n")).where("n % 2 = 1").select("shape", "p", "q")


def repair(areas: DataFrame) -> DataFrame:
    """Every row of ``areas`` with valid polygons that cover the same set (same units), and its ``area_m2``.

    A NULL geometry stays NULL, with area 0.  Equal geometries are repaired once.
    """
    rows = areas.withColumn("shape", F.xxhash64("geometry"))
    shapes = rows.where("geometry is not null").select("shape", "geometry").dropDuplicates(["shape"])
    edges = materialize(shape_edges(shapes), run_path(areas.sparkSession, "ring_edges"))

    def chain(pieces: pa.Table) -> pa.Table:
        ends = [[(p["x"], p["y"]) for p in pieces[c].to_pylist()] for c in ("p", "q")]
        found, area = G.polygons(sorted(zip(*ends, strict=True)))
        points = [[[{"x": x, "y": y} for x, y in ring] for ring in polygon] for polygon in found]
        point = pa.struct([("x", pa.float64()), ("y", pa.float64())])
        return pa.table({"shape": pieces["shape"][:1], "repaired": pa.array([points], pa.list_(pa.list_(pa.list_(point)))), "area_m2": [area]})

    fixed = boundary_pieces(edges).groupBy("shape").applyInArrow(chain, f"shape long, repaired {POLYGONS}, area_m2 double")
    joined = rows.join(fixed, "shape", "left")
    geometry = F.when(F.col("geometry").isNotNull(), F.coalesce("repaired", F.array().cast(POLYGONS)))
    return joined.select(*(geometry.alias(c) if c == "geometry" else c for c in areas.columns), F.coalesce("area_m2", F.lit(0.0)).alias("area_m2"))
