"""Round trips of pages through web archives, with records inside pages."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from effortgrid.llm.web_archive import page_number, read_records, write_pages
from effortgrid.sources.tables import run_path

SCHEMA = "page_id long, url string, html string, digest string"


def made_up_pages():
    """Pages that quote whole records, cut ones and bare first lines of records."""
    whole = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = {k: f"<p>Page {k} é</p>" * (k % 9) for k in range(60)}
    pages |= {60: None, 61: "", 62: "\r\n\r\n" + whole, 63: "a\r\n\r\n" + whole * 3 + "b", 64: "\r\n\r\nWARC/1.0\r\nContent-Length: 9999999\r\n\r\n", 65: "\r\n\r\nWARC/1."}
    pages |= {66: "WARC/1.1\r\n\r\n", 67: "\r\n\r\n" * 5, 68: "x" * 300_000 + "\r\n\r\n" + whole, 69: "same" * 25, 70: "same" * 25, 71: "same" * 24, 72: "same" * 24}
    return pages


def check(spark, pages, **options):
    path = run_path(spark, "archive")
    rows = [(k, None if k % 7 == 0 else f"http://host/{k}\r\nX: y", v, "other") for k, v in pages.items()]
    write_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path, **options)
    got = read_records(spark, path).select("*", page_number("record_id").alias("page_id"), page_number("refers_to").alias("first")).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    first = {}
    for k in sorted(pages):
        first.setdefault(pages[k] or "", k)
    for r in got:
        html = pages[r.page_id] or ""
        original = first[html] if len(html.encode()) >= 100 else r.page_id
        assert r.http_length == len(html.encode())
        if original == r.page_id:
            assert (r.type, r.first, bytes(r.payload)) == ("response", None, html.encode())
        else:
            assert (r.type, r.first, bytes(r.payload)) == ("revisit", original, b"")
    return path


def test_round_trip(spark):
    check(spark, made_up_pages())
    check(spark, {})


def test_files_read_by_many_tasks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        check(spark, made_up_pages(), compression="none")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_cut_file(spark):
    path = run_path(spark, "archive")
    write_pages(spark.range(1, 6).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), F.lit(50)).alias("html")).coalesce(1), path, "none")
    cut = run_path(spark, "cut")
    text = open(glob.glob(f"{path}/part-*")[0], newline="").read()
    spark.createDataFrame([(text[:-30],)], "value string").write.option("lineSep", "\n").text(cut)
    assert sorted(r.record_id for r in read_records(spark, cut).collect()) == [f"<urn:page:{k}>" for k in range(1, 5)]
