"""Vessel-position jobs over an input folder: cells, de-duplication, reports and area checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.gears import PANEL_GROUPS, PANEL_WINDOWS
from ..functions.numeric import cell_centre, sum_skip_missing
from ..operators import activity as A
from ..operators import events as E
from ..operators import panels as P
from ..operators import spatial as S
from ..operators.summaries import with_day
from ..sources.tables import materialize, publish, read_table, run_path, store_path

DEFAULT_AREA = "93.5.c"


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vessel_activity")


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_features")


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "modelling_windows")


def snap_positions_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.snap_positions(activity(spark, data_dir))


def deduplicate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.deduplicate(activity(spark, data_dir))


def late_activity_rows(spark: SparkSession, data_dir: str, limit_hours: float = 24.0) -> DataFrame:
    return A.late_rows(activity(spark, data_dir), limit_hours)


def clip_positions_to_area(spark: SparkSession, data_dir: str, code: str = DEFAULT_AREA) -> DataFrame:
    return A.clip_to_area(activity(spark, data_dir), areas(spark, data_dir), code)


def fishing_hours_report(
    spark: SparkSession,
    data_dir: str,
    code: str = DEFAULT_AREA,
    start: str = "2025-01-01",
    end: str = "2025-12-31",
    step: float = 0.01,
    by=("geartype",),
) -> DataFrame:
    """Daily fishing hours per cell and gear type inside one sea area over a period."""
    return A.fishing_hours_report(activity(spark, data_dir), areas(spark, data_dir), code, start, end, step, by)


def fishing_hours_report_all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.report_all_areas(activity(spark, data_dir), areas(spark, data_dir))


def positions_outside_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.outside_areas(activity(spark, data_dir), areas(spark, data_dir))


def approx_vessels_per_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_vessels(activity(spark, data_dir))


def vessel_effort_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vessel_effort_by_window(activity(spark, data_dir), windows(spark, data_dir))


def fishing_events(spark: SparkSession, data_dir: str, gap_hours: float = 24) -> DataFrame:
    """Fishing events of every vessel: start, end, mean place and hours."""
    return E.fishing_events(activity(spark, data_dir), gap_hours)


def activity_dense_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions carried through cells, dates and window labels to stored towed and static panels."""
    effort = A.activity_to_effort(activity(spark, data_dir), windows(spark, data_dir))
    sparse = materialize(P.sparse_effort(effort, PANEL_GROUPS, PANEL_WINDOWS), run_path(spark, "activity_sparse"))
    panel = P.label_panel(P.dense_panel(sparse, partitions=P.expansion_partitions(sparse)))
    stored = publish(panel, store_path(spark, data_dir, "activity_panels"), ["geartype", "area_modelling_window"])
    return stored.select(*P.PANEL_COLUMNS)


def effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark,
        data_dir,
        "effort_observed",
        ["cell_ll_lat", "cell_ll_lon", "dec_date", "area_modelling_window", "geartype", "fishing_hours"],
    )


def assign_cells_to_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed cell with each modelling window whose polygon holds the cell centre."""
    return A.cells_in_windows(effort(spark, data_dir), windows(spark, data_dir))


def window_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw window label: rows without coordinates, with unknown labels, and outside their window."""
    e = effort(spark, data_dir)
    w = windows(spark, data_dir)
    names = w.select(F.col("area_modelling_window").alias("label")).distinct()
    counts = e.groupBy("area_modelling_window", "cell_ll_lat", "cell_ll_lon").agg(F.count("*").alias("n"))
    inside = A.cells_in_windows(counts, w).withColumn("inside", F.lit(True))
    tagged = (
        counts.join(names.withColumn("known", F.lit(True)), counts["area_modelling_window"] == names["label"], "left")
        .drop("label")
        .join(inside, ["cell_ll_lat", "cell_ll_lon", "area_modelling_window"], "left")
    )
    has_coord = F.col("cell_ll_lat").isNotNull() & F.col("cell_ll_lon").isNotNull()
    known = F.coalesce(F.col("known"), F.lit(False))

    def n_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return tagged.groupBy("area_modelling_window").agg(
        F.sum("n").cast("long").alias("n_rows"),
        n_where(~has_coord).alias("n_null_coord"),
        n_where(~known).alias("n_unknown_label"),
        n_where(has_coord & known & F.col("inside").isNull()).alias("n_outside"),
    )


def effort_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and rows per sea-area code and month, placing each cell centre in the area polygons."""
    # One row per cell, month and code is placed, not every observation of a busy cell.
    e = with_day(effort(spark, data_dir)).groupBy("cell_ll_lat", "cell_ll_lon", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        sum_skip_missing("fishing_hours").alias("fishing_hours"), F.count("*").alias("n_rows")
    )
    has_cell = F.col("cell_ll_lat").isNotNull() & F.col("cell_ll_lon").isNotNull()
    e = e.withColumns({"_cy": F.when(has_cell, cell_centre("cell_ll_lat")), "_cx": F.when(has_cell, cell_centre("cell_ll_lon"))})
    found = S.locate(e, "_cx", "_cy", A.area_edges(areas(spark, data_dir)), ["objectid", "area_full"], "_areas")
    codes = F.array_distinct(F.transform("_areas", lambda a: a["area_full"]))
    tagged = found.withColumn("area_full", F.explode_outer(codes))
    return tagged.groupBy("area_full", "year", "month").agg(F.sum("fishing_hours").alias("fishing_hours"), F.sum("n_rows").alias("n_rows"))


def window_area_overlap(spark: SparkSession, data_dir: str, step: float = 0.01) -> DataFrame:
    """Share of each modelling window covered by each sea-area code.

    Each window is sampled at the centres of the ``step`` grid cells inside it;
    the share of an area code is the fraction of those centres that lie in
    the code's polygons.
    """
    w = windows(spark, data_dir)
    pts = S.grid_points(S.reproject(w.select("area_modelling_window", "geometry", "srid")), ["area_modelling_window"], step)
    own_edges = A.window_edges(w).withColumnRenamed("area_modelling_window", "edge_window")
    in_window = S.contains(
        pts, ["area_modelling_window", "lat_idx", "lon_idx"], "cx", "cy", own_edges, ["edge_window"]
    ).where(F.col("edge_window") == F.col("area_modelling_window"))
    cells = pts.join(in_window.drop("edge_window"), ["area_modelling_window", "lat_idx", "lon_idx"], "left_semi")
    cells = materialize(cells, run_path(spark, "window_cells"))
    totals = cells.groupBy("area_modelling_window").agg(F.count("*").alias("n_window_cells"))
    in_area = (
        S.contains(
            cells, ["area_modelling_window", "lat_idx", "lon_idx"], "cx", "cy", A.area_edges(areas(spark, data_dir)), ["objectid", "area_full"]
        )
        .select("area_modelling_window", "lat_idx", "lon_idx", "area_full")
        .distinct()
        .groupBy("area_modelling_window", "area_full")
        .agg(F.count("*").alias("n_cells"))
    )
    return in_area.join(totals, "area_modelling_window").select(
        "area_modelling_window",
        "area_full",
        F.col("n_cells").cast("long"),
        F.col("n_window_cells").cast("long"),
        (F.col("n_cells") / F.col("n_window_cells")).alias("share"),
    )
