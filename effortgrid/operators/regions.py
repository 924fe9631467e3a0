"""Region catalogue lookups: regions of one source and country codes resolved to region ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_regions(regions: DataFrame, source: str = "EEZ") -> DataFrame:
    """Every catalogued region whose source equals ``source`` exactly."""
    return regions.where(F.col("region_source") == source).select("region_id", "region_source", "iso3", "label")


def normalise_code(c) -> F.Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def lookup_region_ids(regions: DataFrame, codes: DataFrame, source: str = "EEZ") -> DataFrame:
    """Every region of ``source`` matching each requested code, ignoring case and outer spaces.

    ``codes`` has one column ``code``; repeats give one set of rows and a code
    without a match gives one row with NULL region id and label.  The
    catalogue side of one source is small, and the join leaves the strategy to
    the optimizer.
    """
    wanted = codes.select(normalise_code("code").alias("code")).where(F.col("code").isNotNull()).distinct()
    cat = regions.where(F.col("region_source") == source).select(
        normalise_code("iso3").alias("code"), "region_id", "label"
    )
    return wanted.join(cat, "code", "left").select("code", "region_id", "label")


def default_codes(regions: DataFrame, extra=("ZZZ",)) -> DataFrame:
    """Every distinct catalogued country code, normalised, plus ``extra`` codes."""
    spark = regions.sparkSession
    known = regions.select(normalise_code("iso3").alias("code")).where(F.col("code").isNotNull())
    return known.unionByName(spark.createDataFrame([(c,) for c in extra], "code string")).distinct()
