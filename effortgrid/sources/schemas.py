"""Explicit schemas of the input tables, so scans never depend on inference."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

EFFORT_OBSERVED = T.StructType(
    [
        T.StructField("cell_ll_lat", T.DoubleType()),
        T.StructField("cell_ll_lon", T.DoubleType()),
        T.StructField("dec_date", T.DoubleType()),
        T.StructField("area_modelling_window", T.StringType()),
        T.StructField("geartype", T.StringType()),
        T.StructField("fishing_hours", T.DoubleType()),
    ]
)

VESSEL_ACTIVITY = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("vessel_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed_knots", T.DoubleType()),
        T.StructField("geartype", T.StringType()),
        T.StructField("fishing_hours", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REPORT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

AREA_FEATURES = T.StructType(
    [
        T.StructField("objectid", T.LongType()),
        T.StructField("major_fa", T.StringType()),
        T.StructField("subarea", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("subdivision", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("area_full", T.StringType()),
        T.StructField("area_27", T.StringType()),
        T.StructField("shape_length", T.DoubleType()),
        T.StructField("shape_area", T.DoubleType()),
        T.StructField("shape_length_1", T.DoubleType()),
        T.StructField("shape_area_1", T.DoubleType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("srid", T.IntegerType()),
    ]
)

MODELLING_WINDOWS = T.StructType(
    [
        T.StructField("area_modelling_window", T.StringType()),
        T.StructField("area_full", T.StringType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("srid", T.IntegerType()),
    ]
)

REGION_CATALOGUE = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_source", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

# Staged report rows, one per accepted CSV data line.
STAGED_REPORT = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("cell_ll_lat", T.DoubleType()),
        T.StructField("cell_ll_lon", T.DoubleType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("geartype", T.StringType()),
        T.StructField("fishing_hours", T.DoubleType()),
        T.StructField("vessel_count", T.IntegerType()),
    ]
)

SCHEMAS = {
    "effort_observed": EFFORT_OBSERVED,
    "vessel_activity": VESSEL_ACTIVITY,
    "report_files": REPORT_FILES,
    "area_features": AREA_FEATURES,
    "modelling_windows": MODELLING_WINDOWS,
    "region_catalogue": REGION_CATALOGUE,
}
