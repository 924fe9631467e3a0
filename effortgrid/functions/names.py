"""File-safe names for exported area layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of


def safe_name(c) -> Column:
    """Replace each character other than an ASCII letter, digit, '_' or '.' with '_'."""
    return F.regexp_replace(col_of(c), r"[^A-Za-z0-9_.]", "_")


def run_folder(prefix: str, run_date: str) -> str:
    """Name of a run folder stamped with its ISO date, e.g. ``areas_processed_on_2025-05-20``."""
    return f"{prefix}_processed_on_{run_date}"
