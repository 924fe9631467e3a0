"""Fishing events: successive fishing positions of a vessel with short pauses between them.

A vessel's positions are taken in pieces of some days.  Each piece is cut into events on its own, so a vessel
that reports very often is spread over many tasks.  Events on both sides of a border are then joined from one
row for each vessel and piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import spatial as S
from .activity import COPY_KEY

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds
EVENT_SUMS = ["n_positions", "fishing_hours", "lat", "lon"]


def fishing_positions(activity: DataFrame) -> DataFrame:
    """Positions with fishing hours at a valid place other than (0, 0), re-sent copies included."""
    hours = F.col("fishing_hours")
    at_zero = (F.col("lat") == 0) & (F.col("lon") == 0)
    return activity.where((hours > 0) & ~F.isnan(hours) & S.valid_position() & ~at_zero)


def fishing_events(activity: DataFrame, gap_hours: float = 24, piece_days: float = 7) -> DataFrame:
    """One row per fishing event of each vessel; a pause longer than ``gap_hours`` ends an event.

    Re-sent copies of a position count once.  ``piece_days`` sets how much of a vessel's time a task takes at
    once and changes nothing in the result.
    """
    gap = int(gap_hours * HOUR)
    piece = F.floor(F.unix_micros("ts") / F.lit(int(piece_days * DAY))).alias("piece")
    # Dealt by vessel and piece once; copies, pauses and sums all need rows of the same piece only.
    positions = fishing_positions(activity).select(*COPY_KEY, piece).repartition("vessel_id", "piece").distinct()
    in_time = Window.partitionBy("vessel_id", "piece").orderBy("ts")
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_time))
    begins = positions.withColumn("begins", F.when(pause <= gap, 0).otherwise(1))
    events = (
        begins.withColumn("event", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("vessel_id", "piece", "event")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_positions"),
            *(F.sum(c).alias(c) for c in EVENT_SUMS[1:]),
        )
    )
    joined = events.join(_first_events(events, gap), ["vessel_id", "piece", "event"], "left")
    of_event = F.coalesce("origin", F.struct("piece", "event"))
    whole = joined.groupBy("vessel_id", of_event.alias("origin")).agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *(F.sum(c).alias(c) for c in EVENT_SUMS)
    )
    return whole.select(
        "vessel_id",
        "start_ts",
        "end_ts",
        "n_positions",
        "fishing_hours",
        (F.col("lat") / F.col("n_positions")).alias("mean_lat"),
        (F.col("lon") / F.col("n_positions")).alias("mean_lon"),
    )


def _first_events(events: DataFrame, gap: int) -> DataFrame:
    """For the first event of every piece, the piece and event in which the whole event began (``origin``)."""
    pieces = events.groupBy("vessel_id", "piece").agg(F.min("start_ts").alias("first"), F.max("end_ts").alias("last"), F.max("event").alias("n"))
    by_piece = Window.partitionBy("vessel_id").orderBy("piece")
    before = F.lag(F.struct("piece", F.col("n").alias("event"), "last")).over(by_piece)
    found = pieces.withColumn("before", before)
    goes_on = F.unix_micros("first") - F.unix_micros("before.last") <= gap
    # A piece with a single event hands on the origin of that event.
    begun = (
        F.when(~F.coalesce(goes_on, F.lit(False)), F.struct("piece", F.lit(1).cast("long").alias("event")))
        .when(F.col("before.event") > 1, F.struct("before.piece", "before.event"))
    )
    origin = F.last(begun, ignorenulls=True).over(by_piece.rowsBetween(Window.unboundedPreceding, 0))
    return found.select("vessel_id", "piece", F.lit(1).cast("long").alias("event"), origin.alias("origin"))
