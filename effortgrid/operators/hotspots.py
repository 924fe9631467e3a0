"""Hot spots of fishing effort: cells whose neighbourhood has more effort than its window leads one to expect.

Only cells with effort are summed; each adds its hours to the blocks of its neighbours.  What cells without
effort add to a window's mean and spread follows from the size of its grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import index_to_decimal, nan_to_null, on_grid_index, places_of
from .panels import grid_bounds

WINDOW = "area_modelling_window"


def effort_hotspots(sparse: DataFrame, step: float = 0.01, reach: int = 1) -> DataFrame:
    """Total hours and Getis-Ord Gi* score of every grid cell of each window of the all-gear aggregate ``sparse``.

    The neighbourhood is the square of cells up to ``reach`` away, the cell itself included.  The score is NULL
    where all cells of the window have the same hours or the neighbourhood is the whole grid.
    """
    places = places_of(step)
    cells = (
        sparse.where("dec_date is not null")
        .select(WINDOW, on_grid_index("cell_ll_lat", places).alias("lat"), on_grid_index("cell_ll_lon", places).alias("lon"), nan_to_null("fishing_hours").alias("x"))
        .where("lat is not null and lon is not null and x is not null")
        .groupBy(WINDOW, "lat", "lon")
        .agg(F.sum("x").alias("x"))
    )
    stats = cells.groupBy(WINDOW).agg(
        F.count("*").alias("n_seen"), F.sum("x").alias("total"), F.sum(F.col("x") * F.col("x")).alias("squares"), F.min("x").alias("low"), F.max("x").alias("high")
    )
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    near = cells.select(WINDOW, "lat", "lon", "x", F.explode(offsets).alias("dy")).select("*", F.explode(offsets).alias("dx"))
    blocks = near.groupBy(WINDOW, (F.col("lat") + F.col("dy")).alias("lat"), (F.col("lon") + F.col("dx")).alias("lon")).agg(
        F.sum("x").alias("block"), F.sum(F.when((F.col("dy") == 0) & (F.col("dx") == 0), F.col("x"))).alias("x")
    )
    n_lat, n_lon = (F.col(f"max_{c}_idx") - F.col(f"min_{c}_idx") + 1 for c in ("lat", "lon"))
    n = (n_lat * n_lon).cast("double")
    with_empty = F.coalesce("n_seen", F.lit(0)) < n
    low, high = (F.when(with_empty, f(F.coalesce(c, F.lit(0.0)), F.lit(0.0))).otherwise(F.col(c)) for c, f in (("low", F.least), ("high", F.greatest)))
    mean = F.coalesce("total", F.lit(0.0)) / n
    spread = F.sqrt(F.greatest(F.col("squares") / n - mean * mean, F.lit(0.0)))
    grids = grid_bounds(sparse, step).where("min_lat_idx is not null and min_lon_idx is not null").join(stats, WINDOW, "left")
    grids = grids.select(WINDOW, *(f"{m}_{c}_idx" for m in ("min", "max") for c in ("lat", "lon")), n.alias("n"), mean.alias("mean"), F.when(low != high, spread).alias("spread"))
    rows = grids.withColumn("lat", F.explode(F.sequence("min_lat_idx", "max_lat_idx")))
    grid = rows.withColumn("lon", F.explode(F.sequence("min_lon_idx", "max_lon_idx")))

    def span(c):
        return F.least(F.col(c) + reach, F.col(f"max_{c}_idx")) - F.greatest(F.col(c) - reach, F.col(f"min_{c}_idx")) + 1

    m = (span("lat") * span("lon")).cast("double")
    of_block = F.col("spread") * F.sqrt(F.try_divide(F.col("n") * m - m * m, F.col("n") - 1))
    score = F.try_divide(F.coalesce("block", F.lit(0.0)) - F.col("mean") * m, of_block)
    return grid.join(blocks, [WINDOW, "lat", "lon"], "left").select(
        WINDOW,
        index_to_decimal("lat", places).alias("cell_ll_lat"),
        index_to_decimal("lon", places).alias("cell_ll_lon"),
        F.coalesce("x", F.lit(0.0)).alias("fishing_hours"),
        score.alias("z_score"),
    )
