"""Gridded fishing-effort preparation on Spark.

The package turns observed fishing effort, vessel positions, delivered report
files and sea-area polygons into clean tables and dense, zero-filled
cell x day panels, expressed as DataFrame transformations that run the same
way on a laptop and on a cluster.
"""
