"""SparkSession settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, adaptive execution with skew-join
# splitting, and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "effortgrid", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
