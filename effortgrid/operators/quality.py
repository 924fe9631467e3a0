"""Checks on effort tables and panels: conservation, completeness and data quality.

Everything here is an aggregation or join over the inputs; nothing is
collected.  Sums that "skip missing values" ignore NULL and NaN and give 0
when nothing is left.  NaN is excluded explicitly from every ``> 0`` test,
because Spark orders NaN above all numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import nearest_day
from ..functions.gears import GEAR_GROUPS, LISTED_GEARS, gear_group
from ..functions.numeric import DATE3, on_grid_index, places_of, round_date, round_places, sum_skip_missing

RAW_KEY = ["cell_ll_lat", "cell_ll_lon", "dec_date", "area_modelling_window"]
EFFORT_COLUMNS = ["cell_ll_lat", "cell_ll_lon", "dec_date", "area_modelling_window", "geartype", "fishing_hours"]

# Rows that one task counts in memory.
ROWS_PER_TASK = 2_000_000


def is_positive(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c > 0) & ~F.isnan(c)


def positive_effort(df: DataFrame, keys=RAW_KEY, hours: str = "fishing_hours") -> DataFrame:
    """Sum hours per key skipping missing values and keep positive sums (``sum_fishing_hours``)."""
    return (
        df.groupBy(*keys)
        .agg(sum_skip_missing(hours).alias("sum_fishing_hours"))
        .where(F.col("sum_fishing_hours") > 0)
    )


def reconcile(source: DataFrame, panel: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compare positive effort before and after expansion per window, cell and rounded date.

    ``source`` holds raw effort rows; ``panel`` holds panel rows.  Keys are
    matched null-safely; status is ``match``, ``differs``, ``missing`` (source
    only) or ``extra`` (panel only).
    """
    keys = ["area_modelling_window", "cell_ll_lat", "cell_ll_lon", "dec_date"]
    s = positive_effort(
        source.select(
            "area_modelling_window", "cell_ll_lat", "cell_ll_lon", round_date("dec_date").alias("dec_date"), "fishing_hours"
        ),
        keys,
    ).withColumnRenamed("sum_fishing_hours", "source_hours")
    # Zero, NULL and NaN panel hours add nothing to a skip-missing sum, so the
    # zero-filled bulk of the panel is dropped before the shuffle.
    h = F.col("fishing_hours")
    p = positive_effort(
        panel.where(h.isNotNull() & ~F.isnan(h) & (h != 0)).select(
            "area_modelling_window",
            F.col("cell_ll_lat").cast("double").alias("cell_ll_lat"),
            F.col("cell_ll_lon").cast("double").alias("cell_ll_lon"),
            F.col("dec_date").cast(DATE3).alias("dec_date"),
            "fishing_hours",
        ),
        keys,
    ).withColumnRenamed("sum_fishing_hours", "panel_hours")
    s, p = s.alias("s"), p.alias("p")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}"))
        cond = c if cond is None else cond & c
    j = s.join(p, cond, "full_outer")
    sh, ph = F.col("s.source_hours"), F.col("p.panel_hours")
    status = (
        F.when(ph.isNull(), "missing")
        .when(sh.isNull(), "extra")
        .when(F.abs(sh - ph) <= F.lit(tolerance) * F.greatest(F.abs(sh), F.abs(ph)), "match")
        .otherwise("differs")
    )
    in_source = F.col("s.source_hours").isNotNull()
    return j.select(
        *[F.when(in_source, F.col(f"s.{k}")).otherwise(F.col(f"p.{k}")).alias(k) for k in keys],
        sh.alias("source_hours"),
        ph.alias("panel_hours"),
        status.alias("status"),
    )


def status_counts(reconciled: DataFrame) -> DataFrame:
    """Rows per reconciliation status."""
    return reconciled.groupBy("status").agg(F.count("*").alias("n"))


def validate_panels(panel: DataFrame, step: float = 0.01) -> DataFrame:
    """Per slice: row count against the product of its axes, distinct keys, NULL hours and unbroken axes.

    Every 64 longitudes of a date and latitude become one row whose bits say which are there.  That happens
    before the shuffle, and all counts, distinct ones too, follow from those rows.
    """
    key = ["geartype", "area_modelling_window"]
    places = places_of(step)
    scale = 10**places
    lon = (F.col("cell_ll_lon") * scale).cast("long")
    there = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(lon, F.lit(64)).cast("int"))
    runs = panel.groupBy(*key, "dec_date", "cell_ll_lat", F.floor(lon / 64).alias("part")).agg(
        F.count("*").alias("n"),
        F.bit_or(there).alias("there"),
        F.count(F.when(F.col("fishing_hours").isNull(), 1)).alias("n_null"),
        F.min("cell_ll_lon").alias("min_lon"),
        F.max("cell_ll_lon").alias("max_lon"),
    )
    lons = F.aggregate(F.collect_list("lons"), F.lit(0).cast("long"), lambda total, n: total + n)
    by_part = runs.groupBy(*key, "part").agg(F.bit_count(F.bit_or("there")).cast("long").alias("lons")).groupBy(*key).agg(lons.alias("n_lon"))
    stats = runs.groupBy(*key).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.bit_count("there").cast("long")).alias("n_distinct_keys"),
        F.countDistinct("cell_ll_lat").alias("n_lat"),
        (F.countDistinct("dec_date") + F.max(F.col("dec_date").isNull().cast("int"))).alias("n_dates"),
        F.min("cell_ll_lat").alias("min_lat"),
        F.max("cell_ll_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
        F.sum("n_null").alias("n_null_hours"),
    )
    j = stats.join(by_part, key)
    n_expected = (F.col("n_lat") * F.col("n_lon") * F.col("n_dates")).cast("long")
    lat_ok = ((F.col("max_lat") - F.col("min_lat")) * scale + 1).cast("long") == F.col("n_lat")
    lon_ok = ((F.col("max_lon") - F.col("min_lon")) * scale + 1).cast("long") == F.col("n_lon")
    ok = (
        (F.col("n_rows") == n_expected)
        & (F.col("n_rows") == F.col("n_distinct_keys"))
        & F.coalesce(lat_ok, F.lit(False))
        & F.coalesce(lon_ok, F.lit(False))
        & (F.col("n_null_hours") == 0)
    )
    return j.select(
        *key,
        F.col("n_rows").cast("long"),
        n_expected.alias("n_expected"),
        F.col("n_distinct_keys").cast("long"),
        F.col("n_null_hours").cast("long"),
        ok.alias("ok"),
    )


def panel_summary(panel: DataFrame) -> DataFrame:
    """Per slice: rows, positive rows, NaN rows and hours summed without NaN."""
    h = F.col("fishing_hours")
    return panel.groupBy("geartype", "area_modelling_window").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count(F.when(is_positive(h), 1)).cast("long").alias("n_positive"),
        F.count(F.when(F.isnan(h), 1)).cast("long").alias("n_nan"),
        sum_skip_missing(h).alias("total_hours"),
    )


def quality_profile(effort: DataFrame) -> DataFrame:
    """Per raw window label: missing keys, off-grid cells, bad hours, unlisted gears and repeated rows.

    Rows are first counted per distinct full row; every per-row count is then
    a weighted count over those distinct rows.
    """
    d = count_copies(effort)
    lat, lon, h, g = F.col("cell_ll_lat"), F.col("cell_ll_lon"), F.col("fishing_hours"), F.col("geartype")
    both = lat.isNotNull() & lon.isNotNull()
    off = both & (
        (lat != round_places(lat, 2).cast("double")) | (lon != round_places(lon, 2).cast("double"))
    )

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n_copies"))), F.lit(0)).cast("long")

    return d.groupBy("area_modelling_window").agg(
        F.sum("n_copies").cast("long").alias("n_rows"),
        weighted(lat.isNull() | lon.isNull()).alias("n_null_coord"),
        weighted(F.coalesce(off, F.lit(False))).alias("n_off_grid"),
        weighted(F.col("dec_date").isNull()).alias("n_null_date"),
        weighted(g.isNull()).alias("n_null_gear"),
        weighted(g.isNotNull() & ~g.isin(*LISTED_GEARS)).alias("n_unlisted_gear"),
        weighted(h.isNull()).alias("n_null_hours"),
        weighted(F.isnan(h)).alias("n_nan_hours"),
        weighted(h < 0).alias("n_negative_hours"),
        (F.sum("n_copies") - F.count("*")).cast("long").alias("n_repeats"),
    )


def off_grid_loss(sparse: DataFrame, step: float = 0.01) -> DataFrame:
    """Per slice: sparse rows and hours the exact-coordinate join drops, and the hours it keeps.

    A sparse row reaches the panel exactly when both raw coordinates are grid
    values and its date is not NULL, so both figures come from the sparse
    aggregate without rescanning the dense panel.
    """
    places = len(str(round(1 / step))) - 1
    kept = (
        on_grid_index("cell_ll_lat", places).isNotNull()
        & on_grid_index("cell_ll_lon", places).isNotNull()
        & F.col("dec_date").isNotNull()
    )
    h = F.col("fishing_hours")
    clean = F.when(~F.isnan(h), h)
    return sparse.groupBy("geartype", "area_modelling_window").agg(
        F.count(F.when(~kept, 1)).cast("long").alias("lost_rows"),
        F.coalesce(F.sum(F.when(~kept, clean)), F.lit(0.0)).alias("lost_hours"),
        F.coalesce(F.sum(F.when(kept, clean)), F.lit(0.0)).alias("kept_hours"),
    )


def count_copies(effort: DataFrame) -> DataFrame:
    """Every distinct full row with its number of copies, ``n_copies`` (NULL = NULL, NaN = NaN).

    Nearly all rows differ, so counting them ahead of the shuffle would merge
    little and hold a whole file split in memory.  They are dealt out by value
    first, to enough tasks that each holds a bounded number of them; further
    copies of a row only add to its count.
    """
    n_tasks = max(effort.count() // ROWS_PER_TASK + 1, effort.sparkSession.sparkContext.defaultParallelism)
    return effort.repartition(n_tasks, *EFFORT_COLUMNS).groupBy(*EFFORT_COLUMNS).agg(F.count("*").alias("n_copies"))


def duplicate_rows(effort: DataFrame) -> DataFrame:
    """Full rows that occur more than once, with their number of copies."""
    return count_copies(effort).where(F.col("n_copies") >= 2)


def unlisted_gears(effort: DataFrame) -> DataFrame:
    """Raw gear values outside the mapping, with counts, hours and the group once normalised."""
    g = F.col("geartype")
    norm = F.lower(F.regexp_replace(g, r"^\s+|\s+$", ""))
    grouped = (
        effort.where(g.isNull() | ~g.isin(*LISTED_GEARS))
        .groupBy("geartype")
        .agg(F.count("*").cast("long").alias("n_rows"), sum_skip_missing("fishing_hours").alias("hours"))
    )
    return grouped.select(
        "geartype",
        "n_rows",
        "hours",
        norm.alias("normalized"),
        F.when(norm.isin(*LISTED_GEARS), gear_group(norm, GEAR_GROUPS)).alias("normalized_group"),
    )


def calendar_gaps(effort: DataFrame, groups, windows, year: int = 2025) -> DataFrame:
    """Per gear group and window: observed days of ``year``, missing days and the longest unobserved run.

    The slice list is the product of the arguments; each slice holds at most
    one row per day of the year, so the ordered window below is bounded.
    """
    spark = effort.sparkSession
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    n_days = (last - first).days + 1
    days = (
        effort.where(F.col("area_modelling_window").isin(list(windows)) & F.col("dec_date").isNotNull())
        .select(
            gear_group("geartype").alias("geartype"),
            "area_modelling_window",
            nearest_day("dec_date").alias("day"),
        )
        .where(F.col("geartype").isin(list(groups)) & (F.year("day") == year))
        .distinct()
    )
    w = Window.partitionBy("geartype", "area_modelling_window").orderBy("day")
    prev = F.lag("day").over(w)
    gaps = days.select(
        "geartype",
        "area_modelling_window",
        F.datediff("day", F.coalesce(prev, F.lit(first - dt.timedelta(days=1)))).alias("before"),
        F.when(F.lead("day").over(w).isNull(), F.datediff(F.lit(last + dt.timedelta(days=1)), "day")).alias("after"),
    )
    per = gaps.groupBy("geartype", "area_modelling_window").agg(
        F.count("*").alias("n_observed_days"),
        F.greatest(F.max(F.col("before") - 1), F.max(F.col("after") - 1)).alias("longest_gap_days"),
    )
    slices = spark.createDataFrame([(g, w_) for g in groups for w_ in windows], "geartype string, area_modelling_window string")
    return slices.join(per, ["geartype", "area_modelling_window"], "left").select(
        "geartype",
        "area_modelling_window",
        F.coalesce("n_observed_days", F.lit(0)).cast("int").alias("n_observed_days"),
        (F.lit(n_days) - F.coalesce("n_observed_days", F.lit(0))).cast("int").alias("n_missing_days"),
        F.coalesce("longest_gap_days", F.lit(n_days)).cast("int").alias("longest_gap_days"),
    )

