"""Streams resume after a stop without counting rows twice."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from effortgrid.plans import report_jobs as RJ
from effortgrid.streaming import ingest as I


def test_daily_cell_stream_restart(spark, small_dir, scratch_dir):
    act = spark.read.parquet(os.path.join(small_dir, "vessel_activity.parquet"))
    landing = os.path.join(scratch_dir, "landing_activity")
    table = os.path.join(scratch_dir, "daily_table")
    ckpt = os.path.join(scratch_dir, "daily_ckpt")
    # Deliver the positions in four files by arrival time; the stream is stopped after the first two.
    q = act.withColumn("part", F.ntile(4).over(Window.orderBy("received_at")))
    rows = q.collect()
    for part in (1, 2, 3, 4):
        batch = spark.createDataFrame([r for r in rows if r.part == part], q.schema).drop("part")
        batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part={part}"))
        if part in (2, 4):
            I.daily_cell_stream(spark, landing, table, ckpt).awaitTermination()
    got = I.daily_cell_table(spark, table)
    from effortgrid.operators import activity as A

    cells = act.where(A.S.valid_position()).select(
        A.floor_cell("lat").alias("cell_ll_lat"), A.floor_cell("lon").alias("cell_ll_lon"),
        F.to_date("ts").alias("obs_date"), "geartype", "fishing_hours")
    want = cells.groupBy(*I.DAILY_KEY).agg(F.sum("fishing_hours").alias("fishing_hours"), F.count("*").alias("n_positions"))
    g = sorted(map(tuple, got.collect()), key=str)
    w = sorted(map(tuple, want.collect()), key=str)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:4] == b[:4] and a[5] == b[5]
        assert (a[4] is None and b[4] is None) or abs(a[4] - b[4]) < 1e-9


def test_report_stream_restart_equals_batch(spark, mid_dir, scratch_dir):
    files = spark.read.parquet(os.path.join(mid_dir, "report_files.parquet"))
    rows = sorted(files.collect(), key=lambda r: r.modified_at)
    landing = os.path.join(scratch_dir, "landing_reports")
    table = os.path.join(scratch_dir, "report_table")
    ckpt = os.path.join(scratch_dir, "report_ckpt")
    half = len(rows) // 2
    for chunk in (rows[:half], rows[half:]):
        spark.createDataFrame(chunk, files.schema).coalesce(1).write.mode("append").parquet(landing)
        I.report_stream(spark, landing, table, ckpt).awaitTermination()
        I.report_stream(spark, landing, table, ckpt).awaitTermination()
    got = I.staged_table(spark, table)
    want = RJ.ingest_report_files(spark, mid_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
