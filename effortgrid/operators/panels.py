"""Sparse effort aggregates and their expansion into dense, zero-filled panels.

A panel slice is one gear group in one modelling window.  Its rows are every
0.01 degree cell of the bounding box of the slice's observed (rounded) cells,
crossed with every date observed in the slice.  Hours come from the sparse
aggregate when a raw coordinate pair equals a grid cell exactly; everything
else is 0.

Plan shape (gear group and window are key columns, never driver loops)::

    effort -> classify -> filter -> aggregate (shuffle)               = sparse
    sparse -> bounds (tiny, broadcast) x distinct dates -> explode lat = grid rows
    sparse -> on-grid entries, sorted per (slice, date, lat)          = row entries
    grid rows LEFT JOIN row entries on (slice, date, lat) -> explode runs of lon

The only shuffle of the expansion moves ``n_lat x n_dates`` rows; the
``n_lon``-fold growth happens after it, inside one narrow stage that feeds the
writer directly, so the dense output is never shuffled or collected; each task sorts its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.gears import PANEL_GROUPS, TOTAL_GROUP, gear_group, raw_values_of
from ..functions.numeric import (
    DATE3,
    cell_index,
    coord_type,
    index_to_decimal,
    index_to_double,
    on_grid_index,
    places_of,
    round_date,
)

KEY = ["geartype", "area_modelling_window"]
PANEL_COLUMNS = ["geartype", "area_modelling_window", "cell_ll_lat", "cell_ll_lon", "dec_date", "fishing_hours"]
# Target number of dense rows produced by one task of the expansion stage.
ROWS_PER_TASK = 2_000_000


def classify_gears(effort: DataFrame, mapping=None) -> DataFrame:
    """Add ``geartype_grouped`` to every effort row; all input rows and columns kept."""
    return effort.withColumn("geartype_grouped", gear_group("geartype", mapping))


def sparse_effort(
    effort: DataFrame,
    groups=PANEL_GROUPS,
    windows=None,
    *,
    total: bool = False,
    snap: bool = False,
    step: float = 0.01,
    mapping=None,
) -> DataFrame:
    """Sum hours per gear group, raw cell, date rounded to 3 places and window.

    ``groups`` picks gear groups (``total=True`` puts every row in one group
    named ``total``); ``windows`` restricts windows by exact match (None keeps
    all, NULL included).  With ``snap=True`` coordinates are rounded onto the
    grid before summing, so off-grid effort is kept.  The sum is SQL's: NULL
    when all hours are NULL and NaN when any is NaN.
    """
    places = places_of(step)
    df = effort
    if windows is not None:
        df = df.where(F.col("area_modelling_window").isin(list(windows)))
    if total:
        df = df.withColumn("geartype", F.lit(TOTAL_GROUP))
    else:
        # Raw-value filter reaches the Parquet scan; the group filter makes it exact.
        df = df.where(F.col("geartype").isin(raw_values_of(groups, mapping)))
        df = df.withColumn("geartype", gear_group("geartype", mapping)).where(F.col("geartype").isin(list(groups)))
    lat, lon = F.col("cell_ll_lat"), F.col("cell_ll_lon")
    if snap:
        lat = index_to_double(cell_index(lat, places), places)
        lon = index_to_double(cell_index(lon, places), places)
    return (
        df.select(
            "geartype",
            lat.alias("cell_ll_lat"),
            lon.alias("cell_ll_lon"),
            round_date("dec_date").alias("dec_date"),
            "area_modelling_window",
            "fishing_hours",
        )
        .groupBy("geartype", "cell_ll_lat", "cell_ll_lon", "dec_date", "area_modelling_window")
        .agg(F.sum("fishing_hours").alias("fishing_hours"))
    )


def grid_bounds(sparse: DataFrame, step: float = 0.01) -> DataFrame:
    """Per slice: integer index bounds of the rounded coordinates and the number of distinct dates.

    NULL coordinates are ignored; a slice whose coordinates are all NULL has NULL bounds.
    A NULL date counts as one date.
    """
    places = places_of(step)
    return (
        sparse.select(
            *KEY,
            cell_index("cell_ll_lat", places).alias("lat_idx"),
            cell_index("cell_ll_lon", places).alias("lon_idx"),
            "dec_date",
        )
        .groupBy(*KEY)
        .agg(
            F.min("lat_idx").alias("min_lat_idx"),
            F.max("lat_idx").alias("max_lat_idx"),
            F.min("lon_idx").alias("min_lon_idx"),
            F.max("lon_idx").alias("max_lon_idx"),
            (F.countDistinct("dec_date") + F.max(F.col("dec_date").isNull().cast("int"))).alias("n_dates"),
        )
        .withColumn(
            "n_rows",
            F.coalesce(
                (F.col("max_lat_idx") - F.col("min_lat_idx") + 1)
                * (F.col("max_lon_idx") - F.col("min_lon_idx") + 1)
                * F.col("n_dates"),
                F.lit(0).cast("long"),
            ),
        )
    )


def bounds_report(sparse: DataFrame, step: float = 0.01) -> DataFrame:
    """Slice bounds as decimals, with date count and panel row count."""
    places = places_of(step)
    b = grid_bounds(sparse, step)
    return b.select(
        *KEY,
        index_to_decimal("min_lat_idx", places).alias("min_lat"),
        index_to_decimal("max_lat_idx", places).alias("max_lat"),
        index_to_decimal("min_lon_idx", places).alias("min_lon"),
        index_to_decimal("max_lon_idx", places).alias("max_lon"),
        F.col("n_dates").cast("long").alias("n_dates"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def observed_dates(sparse: DataFrame) -> DataFrame:
    """Distinct rounded dates of each slice, NULL included: the slice's time axis."""
    return sparse.select(*KEY, "dec_date").distinct()


def _grid_rows(sparse: DataFrame, step: float, partitions: int | None) -> DataFrame:
    """Slice x date x latitude rows carrying the slice's longitude range."""
    bounds = grid_bounds(sparse, step).select(*KEY, "min_lat_idx", "max_lat_idx", "min_lon_idx", "max_lon_idx")
    # One row per slice: bounded by the number of gear groups times windows.
    rows = (
        observed_dates(sparse)
        .join(bounds, KEY)
        .select(
            *KEY,
            "dec_date",
            F.explode(F.sequence("min_lat_idx", "max_lat_idx")).alias("lat_idx"),
            "min_lon_idx",
            "max_lon_idx",
        )
    )
    keys = [*KEY, "dec_date", "lat_idx"]
    return rows.repartition(partitions, *keys) if partitions else rows


def expand_grid(sparse: DataFrame, step: float = 0.01, partitions: int | None = None) -> DataFrame:
    """Every latitude x longitude x observed date of each slice's bounding box, without hours."""
    places = places_of(step)
    rows = _grid_rows(sparse, step, partitions).select(
        *KEY, "dec_date", "lat_idx", F.explode(F.sequence("min_lon_idx", "max_lon_idx")).alias("lon_idx")
    )
    return rows.select(
        *KEY,
        index_to_decimal("lat_idx", places).alias("cell_ll_lat"),
        index_to_decimal("lon_idx", places).alias("cell_ll_lon"),
        F.col("dec_date").cast(DATE3).alias("dec_date"),
    )


def _row_entries(sparse: DataFrame, step: float) -> DataFrame:
    """On-grid sparse cells grouped per (slice, date, latitude) as a lon-sorted array.

    Each array holds at most one entry per grid longitude of the slice, so its
    size is bounded by the grid width, not by the data volume.
    """
    places = places_of(step)
    return (
        sparse.where(F.col("dec_date").isNotNull())
        .select(
            *KEY,
            "dec_date",
            on_grid_index("cell_ll_lat", places).alias("lat_idx"),
            on_grid_index("cell_ll_lon", places).alias("lon_idx"),
            F.col("fishing_hours").alias("hours"),
        )
        .where(F.col("lat_idx").isNotNull() & F.col("lon_idx").isNotNull())
        .groupBy(*KEY, "dec_date", "lat_idx")
        .agg(F.array_sort(F.collect_list(F.struct("lon_idx", "hours"))).alias("cells"))
    )


# Runs of one grid row: run i covers the longitudes after entry i-1 up to entry i
# (which carries that entry's hours); the last run reaches the east edge with zeros.
_RUNS = """
transform(sequence(0, size(cells)), i -> named_struct(
    'lo', IF(i = 0, min_lon_idx, cells[i - 1].lon_idx + 1),
    'hi', IF(i < size(cells), cells[i].lon_idx, max_lon_idx),
    'has_value', i < size(cells),
    'hours', IF(i < size(cells), cells[i].hours, CAST(NULL AS DOUBLE))))
"""


def dense_panel(
    sparse: DataFrame,
    step: float = 0.01,
    partitions: int | None = None,
) -> DataFrame:
    """Zero-filled panel rows of every slice in ``sparse``.

    ``fishing_hours`` is the sparse sum of the exactly matching raw cell and
    date; no match, a NULL sum or a NULL date give 0, a NaN sum stays NaN.
    ``partitions`` sets the task count of the expansion stage (see
    :func:`expansion_partitions`).
    """
    places = places_of(step)
    keys = [*KEY, "dec_date", "lat_idx"]
    rows = _grid_rows(sparse, step, partitions)
    joined = rows.join(_row_entries(sparse, step), keys, "left").withColumn(
        "cells", F.coalesce("cells", F.array().cast("array<struct<lon_idx:bigint,hours:double>>"))
    )
    runs = joined.select(*KEY, "dec_date", "lat_idx", F.explode(F.expr(_RUNS)).alias("run")).where(
        F.col("run.lo") <= F.col("run.hi")
    )
    cells = runs.select(
        *KEY,
        "dec_date",
        "lat_idx",
        F.explode(F.sequence("run.lo", "run.hi")).alias("lon_idx"),
        "run",
    )
    hours = F.when(F.col("run.has_value") & (F.col("lon_idx") == F.col("run.hi")), F.col("run.hours"))
    return cells.select(
        *KEY,
        index_to_decimal("lat_idx", places).alias("cell_ll_lat"),
        index_to_decimal("lon_idx", places).alias("cell_ll_lon"),
        F.col("dec_date").cast(DATE3).alias("dec_date"),
        F.coalesce(hours, F.lit(0.0)).alias("fishing_hours"),
    )


def expansion_partitions(sparse: DataFrame, step: float = 0.01, floor: int | None = None) -> int:
    """Task count for the expansion stage, from the exact panel size computed before expanding.

    The row count follows from bounds and dates (one small row per slice), so
    partitions are sized for the output rather than the input.
    """
    total = grid_bounds(sparse, step).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n")).first()["n"]
    if floor is None:
        floor = sparse.sparkSession.sparkContext.defaultParallelism
    return max(floor, -(-int(total) // ROWS_PER_TASK))


def label_panel(df: DataFrame, step: float = 0.01) -> DataFrame:
    """Panel columns in their published order and types."""
    coordinate = coord_type(places_of(step))
    return df.select(
        F.col("geartype").cast("string"),
        F.col("area_modelling_window").cast("string"),
        F.col("cell_ll_lat").cast(coordinate),
        F.col("cell_ll_lon").cast(coordinate),
        F.col("dec_date").cast(DATE3),
        F.col("fishing_hours").cast("double"),
    )
