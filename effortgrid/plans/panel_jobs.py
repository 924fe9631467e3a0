"""End-to-end panel jobs over an input folder.

Each job takes a SparkSession and the folder holding the input Parquet tables,
stores what the workflow keeps (classified facts, the sparse aggregate, the
panels) under the shared checkpoint folder, and returns the stored result.
Rerunning a job replaces its stored output instead of failing or appending.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.gears import PANEL_GROUPS, PANEL_WINDOWS, TOTAL_GROUP
from ..operators import activity as A
from ..operators import panels as P
from ..operators.panel_lookup import effort_at, stored_by_cell
from ..sources.tables import intermediates, materialize, publish, published, read_table, run_path, store_path, table_state

EFFORT_COLUMNS = ["cell_ll_lat", "cell_ll_lon", "dec_date", "area_modelling_window", "geartype", "fishing_hours"]


def effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "effort_observed", EFFORT_COLUMNS)


def classify_gear_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the effort fact table with its gear group added."""
    df = P.classify_gears(effort(spark, data_dir))
    return publish(df, store_path(spark, data_dir, "effort_classified"))


def stored_sparse(
    spark: SparkSession,
    data_dir: str,
    groups=PANEL_GROUPS,
    windows=PANEL_WINDOWS,
    *,
    total: bool = False,
    snap: bool = False,
    step: float = 0.01,
    name: str | None = None,
) -> DataFrame:
    """Compute and store the sparse aggregate once; the panel stages read it three times.

    With ``name`` the aggregate is published as a stable table of that name
    (replaced on rerun); without, it is an intermediate of this run.
    """
    sparse = P.sparse_effort(effort(spark, data_dir), groups, windows, total=total, snap=snap, step=step)
    return publish(sparse, store_path(spark, data_dir, name)) if name else materialize(sparse, run_path(spark, "sparse"))


def sparse_effort_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse towed and static aggregate over every window label, NULL included."""
    return stored_sparse(spark, data_dir, PANEL_GROUPS, None, name="sparse_effort").select(
        "geartype", "cell_ll_lat", "cell_ll_lon", "dec_date", "area_modelling_window", "fishing_hours"
    )


def panel_grid_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bounds_report(stored_sparse(spark, data_dir))


def panel_observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.observed_dates(stored_sparse(spark, data_dir)).select(
        "geartype", "area_modelling_window", F.col("dec_date").cast("decimal(7,3)")
    )


def expand_panel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    sparse = stored_sparse(spark, data_dir)
    return P.expand_grid(sparse, partitions=P.expansion_partitions(sparse))


def build_panels(
    spark: SparkSession,
    data_dir: str,
    groups=PANEL_GROUPS,
    windows=PANEL_WINDOWS,
    *,
    step: float = 0.01,
    total: bool = False,
    snap: bool = False,
) -> DataFrame:
    """Build dense panels for gear groups x windows and store them partitioned by gear group and window.

    Returns the stored table.  Within its files rows are sorted by cell and date, so a
    read of a few cells skips most row groups.  Other groups, windows or steps than the
    usual ones make a table of their own, so that other jobs never read a partial build.
    """
    state = table_state(spark, data_dir, "effort_observed")
    table = ("total_panels" if total else "panels") + ("_snapped" if snap else "")
    scope = (tuple(groups), tuple(windows), step)
    if scope != ((TOTAL_GROUP,) if total else PANEL_GROUPS, PANEL_WINDOWS, 0.01):
        table += "_" + hashlib.sha1(repr(scope).encode()).hexdigest()[:12]
    with intermediates(spark):
        sparse = stored_sparse(spark, data_dir, groups, windows, total=total, snap=snap, step=step)
        parts = P.expansion_partitions(sparse, step)
        panel = P.label_panel(P.dense_panel(sparse, step, parts), step)
        panel = panel.sortWithinPartitions("geartype", "area_modelling_window", "cell_ll_lat", "cell_ll_lon", "dec_date")
        stored = publish(panel, store_path(spark, data_dir, table), ["geartype", "area_modelling_window"], state)
    return stored.select(*P.PANEL_COLUMNS)


def dense_effort_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towed and static panels for the five modelling windows."""
    return build_panels(spark, data_dir)


def total_effort_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-gear panels labelled ``total`` for the five modelling windows."""
    return build_panels(spark, data_dir, (TOTAL_GROUP,), total=True)


def snapped_effort_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towed and static panels with coordinates rounded onto the grid before summing."""
    return build_panels(spark, data_dir, snap=True)


def stored_panels(spark: SparkSession, data_dir: str, total: bool = False) -> DataFrame:
    """The stored towed and static panels, or the total panels; built when absent or older than the observed effort."""
    state = table_state(spark, data_dir, "effort_observed")
    found = published(spark, store_path(spark, data_dir, "total_panels" if total else "panels"), state)
    if found is not None:
        return found.select(*P.PANEL_COLUMNS)
    return total_effort_panels(spark, data_dir) if total else dense_effort_panels(spark, data_dir)


def load_window_panel(spark: SparkSession, data_dir: str, gear: str = TOTAL_GROUP, window: str = "area_b_east") -> DataFrame:
    """One gear group and window of the stored panels; partition filters skip every other slice."""
    panels = stored_panels(spark, data_dir, total=gear == TOTAL_GROUP)
    return panels.where((F.col("geartype") == gear) & (F.col("area_modelling_window") == window))


def panel_effort_at_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towed and static hours of the stored panels at every valid vessel position, one row per window that covers it."""
    state = table_state(spark, data_dir, "effort_observed")
    name = hashlib.sha1(f"{store_path(spark, data_dir, '')} {state}".encode()).hexdigest()[:16]
    by_cell = stored_by_cell(spark, f"effort_by_cell_{name}", store_path(spark, data_dir, f"effort_by_cell_{name}"), lambda: stored_panels(spark, data_dir))
    return effort_at(A.snap_positions(read_table(spark, data_dir, "vessel_activity")), by_cell)
