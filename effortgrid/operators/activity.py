"""Vessel positions: grid cells, de-duplication, lateness, area clipping and effort reports.

This is the table-level form of a gridded fishing-hours report: positions are
filtered to a period and a sea area, snapped to 0.01 degree cells and summed
per cell, day and gear type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import decimal_date, utc_date
from ..functions.numeric import cell_centre, floor_cell, places_of, round_date
from . import spatial as S

COPY_KEY = ["vessel_id", "ts", "lat", "lon", "speed_knots", "geartype", "fishing_hours"]


def snap_positions(activity: DataFrame, step: float = 0.01) -> DataFrame:
    """Valid positions with their cell corner, UTC date and rounded decimal date."""
    places = places_of(step)
    d = utc_date()
    return activity.where(S.valid_position()).select(
        "event_id",
        floor_cell("lat", places).alias("cell_ll_lat"),
        floor_cell("lon", places).alias("cell_ll_lon"),
        d.alias("obs_date"),
        round_date(decimal_date(d)).alias("dec_date"),
    )


def deduplicate(activity: DataFrame) -> DataFrame:
    """One row per set of re-sent copies: the first received, then the smallest event id.

    ``min_by`` over a struct keeps the choice inside one partial aggregation, so a
    busy vessel's copies are combined map-side instead of sorted in one task.
    """
    cols = activity.columns
    first = F.min(F.struct("received_at", "event_id", *[c for c in cols if c not in ("received_at", "event_id")]))
    return activity.groupBy(*[F.col(c) for c in COPY_KEY]).agg(first.alias("k")).select(
        *[F.col(f"k.{c}").alias(c) for c in cols]
    )


def late_rows(activity: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """Positions received more than ``limit_hours`` after they were recorded."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(3.6e9)
    return activity.select("event_id", "vessel_id", "ts", "received_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > limit_hours
    )


def area_edges(areas: DataFrame, codes=None) -> DataFrame:
    """Edges in degrees of the features of ``codes`` (all non-NULL codes when None), as given."""
    a = areas.where(F.col("area_full").isNotNull())
    if codes is not None:
        a = a.where(F.col("area_full").isin(list(codes)))
    return S.edges(S.reproject(a.select("objectid", "area_full", "geometry", "srid")), ["objectid", "area_full"])


def positions_in_areas(activity: DataFrame, areas: DataFrame, codes=None) -> DataFrame:
    """Valid positions inside a feature of a code, all columns kept; ``area_full`` adds one row per code."""
    e = area_edges(areas, codes)
    pts = activity.where(S.valid_position())
    if codes is not None:
        # The area's bounding box reaches the Parquet scan as a range filter.
        bb = e.agg(
            F.min(F.least("x1", "x2")).alias("x0"),
            F.max(F.greatest("x1", "x2")).alias("x1"),
            F.min("y1").alias("y0"),
            F.max("y2").alias("y1"),
        ).first()
        if bb["x0"] is None:
            return pts.where(F.lit(False)).withColumn("area_full", F.lit(None).cast("string"))
        pts = pts.where(F.col("lon").between(bb["x0"], bb["x1"]) & F.col("lat").between(bb["y0"], bb["y1"]))
    found = S.locate(pts, "lon", "lat", e, ["objectid", "area_full"], "_areas")
    return found.withColumn("area_full", F.explode(F.array_distinct(F.transform("_areas", lambda a: a["area_full"])))).drop("_areas")


def clip_to_area(activity: DataFrame, areas: DataFrame, code: str) -> DataFrame:
    """Valid positions inside any feature of one area code."""
    return positions_in_areas(activity, areas, [code]).select("event_id", "vessel_id", "ts", "lat", "lon")


def _in_period(activity: DataFrame, start: str, end: str) -> DataFrame:
    lo = dt.datetime.fromisoformat(start).replace(tzinfo=dt.UTC)
    hi = dt.datetime.fromisoformat(end).replace(tzinfo=dt.UTC) + dt.timedelta(days=1)
    return activity.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))


def fishing_hours_report(
    activity: DataFrame,
    areas: DataFrame,
    code: str,
    start: str = "2025-01-01",
    end: str = "2025-12-31",
    step: float = 0.01,
    by=("geartype",),
    period: str = "day",
) -> DataFrame:
    """Fishing hours per cell, period and ``by`` columns for positions inside one area code.

    Both end dates are included, on the UTC date of ``ts``.  Hours are SQL
    sums: NULL only when every value is NULL.  ``period`` is ``day`` (column
    ``obs_date``) or week, month, quarter or year (its first day).
    """
    places = places_of(step)
    rows = positions_in_areas(_in_period(activity, start, end), areas, [code])
    when = utc_date() if period == "day" else F.trunc(utc_date(), period)
    return (
        rows.select(
            floor_cell("lat", places).alias("cell_ll_lat"),
            floor_cell("lon", places).alias("cell_ll_lon"),
            when.alias("obs_date"),
            *by,
            "fishing_hours",
        )
        .groupBy("cell_ll_lat", "cell_ll_lon", "obs_date", *by)
        .agg(F.sum("fishing_hours").alias("fishing_hours"))
    )


def report_all_areas(
    activity: DataFrame, areas: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31", step: float = 0.01
) -> DataFrame:
    """The daily cell and gear report for every non-NULL area code at once."""
    places = places_of(step)
    tagged = positions_in_areas(_in_period(activity, start, end), areas)
    return (
        tagged.select(
            "area_full",
            floor_cell("lat", places).alias("cell_ll_lat"),
            floor_cell("lon", places).alias("cell_ll_lon"),
            utc_date().alias("obs_date"),
            "geartype",
            "fishing_hours",
        )
        .groupBy("area_full", "cell_ll_lat", "cell_ll_lon", "obs_date", "geartype")
        .agg(F.sum("fishing_hours").alias("fishing_hours"))
    )


def outside_areas(activity: DataFrame, areas: DataFrame) -> DataFrame:
    """Positions that are missing, invalid, at (0, 0), or in no area code, with the reason."""
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(~S.valid_position(), "invalid")
        .when((lat == 0) & (lon == 0), "null_island")
    )
    found = S.locate(activity.select("event_id", "lat", "lon"), "lon", "lat", area_edges(areas), ["objectid", "area_full"], "_areas")
    return found.select("event_id", "lat", "lon", F.coalesce(reason, F.when(F.size("_areas") == 0, "outside")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def approx_vessels(activity: DataFrame, precision: int = 14, step: float = 0.01) -> DataFrame:
    """Approximate distinct vessels per cell and day among positions with positive hours.

    HyperLogLog sketches of 2**``precision`` counters (under 1 % standard error).  A sketch
    holds the few vessels of a quiet cell as a short exact list and merges map-side.
    """
    places = places_of(step)
    h = F.col("fishing_hours")
    return (
        activity.where(S.valid_position() & (h > 0) & ~F.isnan(h))
        .select(
            floor_cell("lat", places).alias("cell_ll_lat"),
            floor_cell("lon", places).alias("cell_ll_lon"),
            utc_date().alias("obs_date"),
            "vessel_id",
        )
        .groupBy("cell_ll_lat", "cell_ll_lon", "obs_date")
        .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("vessel_id", F.lit(precision)))).cast("double").alias("approx_vessels"))
    )


def window_edges(windows: DataFrame) -> DataFrame:
    return S.edges(S.reproject(windows.select("area_modelling_window", "geometry", "srid")), ["area_modelling_window"])


def positions_in_windows(activity: DataFrame, windows: DataFrame) -> DataFrame:
    """Valid raw positions with ``area_modelling_window``, one row for each window polygon they lie in."""
    found = S.locate(activity.where(S.valid_position()), "lon", "lat", window_edges(windows), ["area_modelling_window"], "_windows")
    return found.select("*", F.explode("_windows.area_modelling_window").alias("area_modelling_window")).drop("_windows")


def vessel_effort_by_window(activity: DataFrame, windows: DataFrame) -> DataFrame:
    """Hours, fishing days and positions per window, vessel and calendar month."""
    tagged = positions_in_windows(activity, windows)
    d = utc_date()
    h = F.col("fishing_hours")
    return (
        tagged.select("area_modelling_window", "vessel_id", d.alias("d"), "fishing_hours")
        .groupBy("area_modelling_window", "vessel_id", F.year("d").alias("year"), F.month("d").alias("month"))
        .agg(
            F.coalesce(F.sum("fishing_hours"), F.lit(0.0)).alias("fishing_hours"),
            F.countDistinct(F.when((h > 0) & ~F.isnan(h), F.col("d"))).cast("int").alias("fishing_days"),
            F.count("*").alias("n_positions"),
        )
    )


def cells_in_windows(cells: DataFrame, windows: DataFrame, places: int = 2) -> DataFrame:
    """(cell_ll_lat, cell_ll_lon, area_modelling_window) for distinct cells whose centre is in a window."""
    pts = cells.select("cell_ll_lat", "cell_ll_lon").where(
        F.col("cell_ll_lat").isNotNull() & F.col("cell_ll_lon").isNotNull()
    ).distinct()
    pts = pts.select(
        "cell_ll_lat",
        "cell_ll_lon",
        cell_centre("cell_ll_lat", places).alias("cy"),
        cell_centre("cell_ll_lon", places).alias("cx"),
    )
    return S.contains(pts, ["cell_ll_lat", "cell_ll_lon"], "cx", "cy", window_edges(windows), ["area_modelling_window"])


def activity_to_effort(activity: DataFrame, windows: DataFrame, step: float = 0.01) -> DataFrame:
    """Positions as observed-effort rows: cell corner, decimal date, window of the cell centre."""
    places = places_of(step)
    rows = activity.where(S.valid_position()).select(
        floor_cell("lat", places).cast("double").alias("cell_ll_lat"),
        floor_cell("lon", places).cast("double").alias("cell_ll_lon"),
        decimal_date(utc_date()).alias("dec_date"),
        "geartype",
        "fishing_hours",
    )
    centred = rows.withColumns({"_cy": cell_centre("cell_ll_lat", places), "_cx": cell_centre("cell_ll_lon", places)})
    found = S.locate(centred, "_cx", "_cy", window_edges(windows), ["area_modelling_window"], "_windows")
    return found.select(
        "cell_ll_lat",
        "cell_ll_lon",
        "dec_date",
        F.explode("_windows.area_modelling_window").alias("area_modelling_window"),
        "geartype",
        "fishing_hours",
    )
