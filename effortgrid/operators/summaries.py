"""Effort summaries per window, gear group, month, day and cell.

All sums skip NULL and NaN hours (0 when nothing is left) and count negative
values as they are.  A row's day is the calendar day nearest its raw decimal
date (see :func:`effortgrid.functions.dates.nearest_day`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import nearest_day
from ..functions.gears import gear_group
from ..functions.numeric import sum_skip_missing
from .quality import is_positive

# Buckets of the first top-k pass: each window's cells are ranked in this many
# independent groups before the final ranking, so no task sees a whole window.
TOP_K_BUCKETS = 64


def with_day(effort: DataFrame) -> DataFrame:
    return effort.withColumn("day", nearest_day("dec_date"))


def monthly_by_window_gear(effort: DataFrame) -> DataFrame:
    """Hours and rows per raw window, gear group, year and month."""
    d = with_day(effort).select(
        "area_modelling_window",
        gear_group("geartype").alias("geartype_grouped"),
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        "fishing_hours",
    )
    return d.groupBy("area_modelling_window", "geartype_grouped", "year", "month").agg(
        sum_skip_missing("fishing_hours").alias("fishing_hours"), F.count("*").alias("n_rows")
    )


def rollup_by_window_gear(effort: DataFrame) -> DataFrame:
    """Detail rows per window and gear group, window subtotals and a grand total.

    The detail aggregate is computed first; the roll-up then runs over that
    small result, so the raw rows are shuffled only once.
    """
    detail = (
        effort.select("area_modelling_window", gear_group("geartype").alias("geartype_grouped"), "fishing_hours")
        .groupBy("area_modelling_window", "geartype_grouped")
        .agg(sum_skip_missing("fishing_hours").alias("h"), F.count("*").alias("n"))
    )
    r = detail.rollup("area_modelling_window", "geartype_grouped").agg(
        F.sum("h").alias("fishing_hours"), F.sum("n").alias("n_rows"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "window").otherwise("all")
    return r.select(
        level.alias("level"),
        "area_modelling_window",
        "geartype_grouped",
        F.coalesce(F.col("fishing_hours"), F.lit(0.0)).alias("fishing_hours"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def gear_share(effort: DataFrame, windows) -> DataFrame:
    """Each gear group's share of a window's hours (NULL when the window total is 0)."""
    detail = (
        effort.where(F.col("area_modelling_window").isin(list(windows)))
        .select("area_modelling_window", gear_group("geartype").alias("geartype_grouped"), "fishing_hours")
        .groupBy("area_modelling_window", "geartype_grouped")
        .agg(sum_skip_missing("fishing_hours").alias("fishing_hours"))
    )
    total = F.sum("fishing_hours").over(Window.partitionBy("area_modelling_window"))
    return detail.select(
        "area_modelling_window",
        "geartype_grouped",
        "fishing_hours",
        F.when(total != 0, F.col("fishing_hours") / total).alias("share"),
    )


def top_cells(effort: DataFrame, windows, k: int = 10) -> DataFrame:
    """The ``k`` cells with the most hours per window (ties by latitude, then longitude).

    Two-pass top-k: cells are ranked within hash buckets first, and only each
    bucket's best ``k`` take part in the final per-window ranking.
    """
    cells = (
        effort.where(
            F.col("area_modelling_window").isin(list(windows))
            & F.col("cell_ll_lat").isNotNull()
            & F.col("cell_ll_lon").isNotNull()
        )
        .groupBy("area_modelling_window", "cell_ll_lat", "cell_ll_lon")
        .agg(sum_skip_missing("fishing_hours").alias("fishing_hours"))
    )
    order = [F.col("fishing_hours").desc(), F.col("cell_ll_lat").asc(), F.col("cell_ll_lon").asc()]
    bucket = F.pmod(F.hash("cell_ll_lat", "cell_ll_lon"), F.lit(TOP_K_BUCKETS))
    first = (
        cells.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(Window.partitionBy("area_modelling_window", "bucket").orderBy(*order)))
        .where(F.col("r") <= k)
    )
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("area_modelling_window").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "area_modelling_window", F.col("rank").cast("int"), "cell_ll_lat", "cell_ll_lon", "fishing_hours"
    )


def daily_series(effort: DataFrame, windows, year: int = 2025) -> DataFrame:
    """Hours and rows per window and every day of ``year``; zeros on days without rows."""
    spark = effort.sparkSession
    daily = (
        with_day(effort.where(F.col("area_modelling_window").isin(list(windows))))
        .where(F.year("day") == year)
        .groupBy("area_modelling_window", F.col("day").alias("obs_date"))
        .agg(sum_skip_missing("fishing_hours").alias("fishing_hours"), F.count("*").alias("n_rows"))
    )
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    calendar = spark.createDataFrame([(w,) for w in windows], "area_modelling_window string").select(
        "area_modelling_window", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("obs_date")
    )
    return calendar.join(daily, ["area_modelling_window", "obs_date"], "left").select(
        "area_modelling_window",
        "obs_date",
        F.coalesce("fishing_hours", F.lit(0.0)).alias("fishing_hours"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def cell_active_days(effort: DataFrame, windows) -> DataFrame:
    """Per window and cell: days with positive summed hours, and the cell's total hours."""
    daily = (
        with_day(
            effort.where(
                F.col("area_modelling_window").isin(list(windows))
                & F.col("cell_ll_lat").isNotNull()
                & F.col("cell_ll_lon").isNotNull()
            )
        )
        .groupBy("area_modelling_window", "cell_ll_lat", "cell_ll_lon", "day")
        .agg(sum_skip_missing("fishing_hours").alias("h"))
    )
    return daily.groupBy("area_modelling_window", "cell_ll_lat", "cell_ll_lon").agg(
        F.count(F.when(F.col("day").isNotNull() & (F.col("h") > 0), 1)).cast("int").alias("active_days"),
        F.sum("h").alias("fishing_hours"),
    )


def gear_overlap(sparse: DataFrame, windows) -> DataFrame:
    """Cell-days of a window where both towed and static gear have positive hours."""
    keys = ["area_modelling_window", "cell_ll_lat", "cell_ll_lon", "dec_date"]
    h, g = F.col("fishing_hours"), F.col("geartype")
    pairs = (
        sparse.where(F.col("area_modelling_window").isin(list(windows)) & is_positive(h))
        .groupBy(*keys)
        .agg(
            F.max(F.when(g == "towed", h)).alias("towed_hours"),
            F.max(F.when(g == "static", h)).alias("static_hours"),
        )
    )
    return pairs.where(F.col("towed_hours").isNotNull() & F.col("static_hours").isNotNull())


def hours_quantiles(effort: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile hours per gear group (rank error below 1/accuracy)."""
    h = F.col("fishing_hours")
    q = (
        effort.where(h.isNotNull() & ~F.isnan(h))
        .select(gear_group("geartype").alias("geartype_grouped"), "fishing_hours")
        .groupBy("geartype_grouped")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("fishing_hours", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return q.select(
        "geartype_grouped",
        "n_rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )




def monthly_trend(effort: DataFrame) -> DataFrame:
    """Month-over-month change of hours per raw window and gear group.

    Each (window, gear group) series runs over every calendar month from its
    first to its last observed month; months without rows appear with 0 hours
    and 0 rows, so a reporting break shows as a gap instead of vanishing.  Rows
    without a day have no month and stay out of the series.

    The raw rows are aggregated (map-side first) to one row per series and
    month, read in a single scan.  Each observed month then emits itself and
    the empty months up to the next observed one, so the calendar is filled
    without a join and the lag only ever sees that small aggregate.
    """
    keys = ["area_modelling_window", "geartype_grouped"]
    monthly = (
        with_day(effort)
        .where(F.col("day").isNotNull())
        .select(
            "area_modelling_window",
            gear_group("geartype").alias("geartype_grouped"),
            F.trunc("day", "month").alias("month_start"),
            "fishing_hours",
        )
        .groupBy(*keys, "month_start")
        .agg(sum_skip_missing("fishing_hours").alias("observed_hours"), F.count("*").alias("observed_rows"))
    )
    w = Window.partitionBy(*keys).orderBy("month_start")
    spans = monthly.select(
        *keys,
        "month_start",
        "observed_hours",
        "observed_rows",
        F.lead("month_start").over(w).alias("next_observed_month"),
        F.lag("month_start").over(w).alias("prev_observed_month"),
        F.lag("observed_hours").over(w).alias("prev_observed_hours"),
    ).select(
        *keys,
        "observed_hours",
        "observed_rows",
        "prev_observed_month",
        "prev_observed_hours",
        F.posexplode(
            F.sequence(
                "month_start",
                F.coalesce(F.add_months("next_observed_month", -1), F.col("month_start")),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("pos", "month_start"),
    )
    observed = F.col("pos") == 0
    # The month before an observed one is either observed too or a gap (0 hours).
    prev_of_observed = F.when(
        F.add_months("prev_observed_month", 1) == F.col("month_start"), F.col("prev_observed_hours")
    ).when(F.col("prev_observed_month").isNotNull(), F.lit(0.0))
    prev = F.when(observed, prev_of_observed).when(F.col("pos") == 1, F.col("observed_hours")).otherwise(F.lit(0.0))
    filled = spans.select(
        *keys,
        "month_start",
        F.when(observed, F.col("observed_hours")).otherwise(F.lit(0.0)).alias("fishing_hours"),
        F.when(observed, F.col("observed_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        prev.alias("prev_fishing_hours"),
    )
    change = F.col("fishing_hours") - F.col("prev_fishing_hours")
    return filled.select(
        *keys,
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "fishing_hours",
        "n_rows",
        "prev_fishing_hours",
        change.alias("change"),
        F.when(F.col("prev_fishing_hours") != 0, change / F.abs(F.col("prev_fishing_hours"))).alias("rel_change"),
        (F.col("n_rows") == 0).alias("is_gap"),
    )
