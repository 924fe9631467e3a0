"""Delivered report files kept as lasting tables: staged and rejected lines, observed effort and dense panels.

A load reads only files that are new or changed.  It replaces their rows in the staging, quarantine and
observed-effort tables, and marks the panel slices that their old or new rows belong to.  Only those slices
are built again.  Files that are no longer delivered keep their last rows, so the tables are the same
whether files come in one load or in many.  A load that was broken off is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import decimal_date
from ..functions.gears import PANEL_GROUPS, PANEL_WINDOWS, gear_group
from ..functions.numeric import cell_centre
from ..operators import activity as A
from ..operators import panels as P
from ..operators import spatial as S
from ..sources import reports as R
from ..sources.parts import FileRows, PartTable
from ..sources.schemas import EFFORT_OBSERVED, STAGED_REPORT
from ..sources.tables import intermediates, materialize, run_path

SOURCE = T.StructField("source_path", T.StringType())
REJECTED = T.StructType([SOURCE, T.StructField("line_number", T.LongType()), T.StructField("raw_line", T.StringType()), T.StructField("reason", T.StringType())])
PANEL = T.StructType(
    [
        T.StructField("geartype", T.StringType()),
        T.StructField("area_modelling_window", T.StringType()),
        T.StructField("cell_ll_lat", T.DecimalType(5, 2)),
        T.StructField("cell_ll_lon", T.DecimalType(5, 2)),
        T.StructField("dec_date", T.DecimalType(7, 3)),
        T.StructField("fishing_hours", T.DoubleType()),
    ]
)


def to_observed(staged: DataFrame, windows: DataFrame) -> DataFrame:
    """Staged report rows as observed-effort rows, one per window holding the cell centre, with their source_path."""
    has_cell = F.col("cell_ll_lat").isNotNull() & F.col("cell_ll_lon").isNotNull()
    rows = staged.withColumns({"_cy": F.when(has_cell, cell_centre("cell_ll_lat")), "_cx": F.when(has_cell, cell_centre("cell_ll_lon"))})
    found = S.locate(rows, "_cx", "_cy", A.window_edges(windows), ["area_modelling_window"], "_windows")
    return found.select(
        "source_path",
        "cell_ll_lat",
        "cell_ll_lon",
        decimal_date("obs_date").alias("dec_date"),
        F.explode("_windows.area_modelling_window").alias("area_modelling_window"),
        "geartype",
        "fishing_hours",
    )


class ReportStore:
    """The tables at ``root``; the panels cover ``groups`` and ``windows``."""

    def __init__(self, spark: SparkSession, root: str, groups=PANEL_GROUPS, windows=PANEL_WINDOWS):
        self.groups, self.windows = list(groups), list(windows)
        self.staged = FileRows(spark, f"{root}/staged", STAGED_REPORT)
        self.rejected = FileRows(spark, f"{root}/rejected", REJECTED)
        self.effort = FileRows(spark, f"{root}/effort_observed", T.StructType([SOURCE, *EFFORT_OBSERVED.fields]))
        self.panels = PartTable(spark, f"{root}/panels", PANEL)

    def load_lines(self, files: DataFrame) -> None:
        """Bring the staging and quarantine tables up to date with ``files`` (path, modified_at, content)."""
        files = files.where(R.is_report_name())
        changed = self._stored(self.staged.changed(_versions(files)), "changed_files")
        if changed.isEmpty():
            return
        texts = files.join(changed, files["path"] == changed["source_path"], "left_semi")
        # Parsed once for both tables.
        lines = self._stored(R.parse_lines(R.split_lines(texts)), "report_lines")
        self.rejected.put(changed, lines.where("reason is not null"))
        self.staged.put(changed, lines.where("reason is null"))

    def load_effort(self, windows: DataFrame) -> None:
        """Bring the observed-effort table up to date with the staging table and mark the panel slices that change."""
        changed = self._stored(self.effort.changed(self.staged.loaded.read()), "changed_files")
        if changed.isEmpty():
            return
        parts = self.effort.touched(changed)
        rows = self.staged.rows.read(parts).join(changed, "source_path", "left_semi")
        fresh = self._stored(to_observed(rows, windows), "report_effort")
        old = self.effort.rows.read(parts).join(changed, "source_path", "left_semi")
        both = old.select(*fresh.columns).union(fresh).where(F.col("area_modelling_window").isin(self.windows))
        slices = both.select(gear_group("geartype").alias("geartype"), "area_modelling_window").where(F.col("geartype").isin(self.groups))
        # At most one row for each gear group and window; marked first, so that a broken load can't hide them.
        self.panels.mark_outdated([r[0] for r in slices.select(_slice()).distinct().collect()])
        self.effort.put(changed, fresh)

    def build_panels(self) -> None:
        """Build the marked slices again from the observed-effort table."""
        outdated = self.panels.outdated()
        if not outdated:
            return
        sparse = P.sparse_effort(self.effort.rows.read(), self.groups, self.windows).where(_slice().isin(outdated))
        sparse = self._stored(sparse, "sparse")
        panel = P.label_panel(P.dense_panel(sparse, partitions=P.expansion_partitions(sparse)))
        panel = panel.withColumn("_slice", _slice()).sortWithinPartitions("_slice", "cell_ll_lat", "cell_ll_lon", "dec_date")
        self.panels.replace(panel, F.col("_slice"), outdated)

    def load(self, files: DataFrame, windows: DataFrame) -> None:
        with intermediates(files.sparkSession):
            self.load_lines(files)
            self.load_effort(windows)
            self.build_panels()

    @staticmethod
    def _stored(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, run_path(df.sparkSession, name))


def _slice() -> Column:
    return F.concat_ws(" ", "geartype", "area_modelling_window")


def _versions(files: DataFrame) -> DataFrame:
    """Path and version of report files; a file that is delivered again with other content has another version."""
    version = F.concat_ws(" ", F.unix_micros("modified_at"), F.md5("content"))
    return files.select(F.col("path").alias("source_path"), version.alias("version"))
