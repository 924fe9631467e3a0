"""Web archives (WARC): writing pages as records, and reading records back in parallel.

A record states its length, but the words that begin a record may as well stand inside a page.  So
every place where a record could begin is a candidate and points to where the next one must begin by
its length.  Candidates that point to their neighbour form stretches; only where a stretch ends does a
pointer lead elsewhere.  Starting at the first record of every file, pointer jumping finds the stretches
that the chain of records passes, doubling the jumps in each round.  All other candidates are parts of
the page around them.

Defined results: pages with the same content of at least ``SHARED_BYTES`` are stored once, with the
smallest page_id; the other ones revisit it.  A NULL page is empty and a NULL url is left out.  Repeated
rows give repeated records.  When reading, a record that is cut short and whatever follows it in its
file are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path

GAP = "\r\n\r\n"
MAGIC = "WARC/1."
SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def _lines(*lines: Column) -> Column:
    """Header lines; those that are NULL are left out."""
    return F.concat_ws("\r\n", *lines)


def write_pages(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each row of ``pages`` (page_id, url, html) as a WARC record into new files at ``path``."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    shared = rows.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    # Stored, so that Spark knows its size and leaves the pages where they are if it is small.
    shared = materialize(shared.where("first < last").select("digest", "first"), run_path(pages.sparkSession, "shared_pages"))
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    http = F.concat(_lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), "size")), F.lit(GAP))
    content = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = _lines(
        F.lit(f"{MAGIC}1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.format_string(f"WARC-Record-ID: <{PAGE_URN}%s>", "page_id"),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.when(revisit, F.format_string(f"WARC-Refers-To: <{PAGE_URN}%s>", "first")),
        F.when(revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content)),
    )
    records = rows.join(shared, "digest", "left").select(F.concat(head, F.lit(GAP), content).alias("value"))
    records.write.option("lineSep", GAP).option("compression", compression).text(path)


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def candidates(pieces: DataFrame) -> DataFrame:
    """Where each of ``pieces`` begins in its file and where its record ends by its length, and the stretch that it lies in."""
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    head = F.substring_index("value", GAP, 1)
    length = _field(head, "Content-Length").try_cast("long")
    found = pieces.select("file", "block", "piece", F.octet_length("value").cast("long").alias("size"), (F.octet_length(head) + 2 * len(GAP) + length).alias("stated"))
    # The first piece still has the words that the others were cut at.
    found = found.withColumn("begin", F.coalesce(F.sum(F.col("size") + len(GAP + MAGIC)).over(before), F.lit(0)))
    found = found.withColumns({"at": F.greatest(F.col("begin") - len(MAGIC), F.lit(0)), "next": F.col("begin") + F.col("stated")})
    neighbour = F.coalesce(F.lead("at").over(in_file), F.col("begin") + F.col("size"))
    found = found.withColumn("joined", F.coalesce(F.col("next") == neighbour, F.lit(False)))
    stretch = F.coalesce(F.sum((~F.col("joined")).cast("long")).over(before), F.lit(0))
    return found.select("file", "block", "piece", "at", "next", "joined", stretch.alias("stretch"))


def chained(found: DataFrame) -> DataFrame:
    """(file, stretch, entry): stretches of :func:`candidates` on the chain from their file's start, and where it enters them."""

    def store(df: DataFrame) -> DataFrame:
        return materialize(df, run_path(df.sparkSession, "record_chain"))

    targets = found.select("file", F.col("at").alias("next"), F.col("stretch").alias("to"))
    links = store(found.where("not joined").select("file", "next", "stretch").join(targets, ["file", "next"]))
    reached = found.where("at = 0").select("file", "stretch")
    jumps = links.select("file", "stretch", "to")
    while not (more := store(reached.join(jumps, ["file", "stretch"]).select("file", F.col("to").alias("stretch")))).isEmpty():
        reached = store(reached.union(more))
        onward = jumps.select("file", F.col("stretch").alias("to"), F.col("to").alias("far"))
        jumps = store(jumps.join(onward, ["file", "to"]).select("file", "stretch", F.col("far").alias("to")))
    entered = links.join(reached, ["file", "stretch"]).select("file", F.col("to").alias("stretch"), F.col("next").alias("entry"))
    return found.where("at = 0").select("file", "stretch", F.col("at").alias("entry")).union(entered)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files at ``path``, compressed or not.

    Returns record_id, type, target_uri, refers_to, payload_digest (as stated), http_length (the length that an
    HTTP response states) and payload (bytes, without HTTP headers).
    """
    text = spark.read.option("lineSep", GAP + MAGIC).text(path)
    pieces = text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("piece"))
    # Stored once, so that the pieces keep their numbers.
    pieces = materialize(pieces, run_path(spark, "archive_pieces"))
    found = materialize(candidates(pieces), run_path(spark, "record_candidates"))
    so_far = Window.partitionBy("file").orderBy("at")
    real = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False))
    owned = found.join(chained(found), ["file", "stretch"], "left").withColumn("real", real)
    owned = owned.withColumn("owner", F.last(F.when(F.col("real"), F.struct("piece", "next")), ignorenulls=True).over(so_far))
    # Pieces that are not a record of their own, and those whose record has more of them.
    parts = owned.where("not (real and joined)").select("piece", "at", F.when(F.col("at") < F.col("owner.next"), F.col("owner.piece")).alias("record"))
    parts = materialize(parts, run_path(spark, "record_parts"))
    single = pieces.join(parts, "piece", "left_anti").select("value")
    split = pieces.join(parts.where("record is not null"), "piece").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    return _parsed(single.union(split.select(F.array_join("parts.value", GAP + MAGIC))))


def _parsed(records: DataFrame) -> DataFrame:
    head, heads = F.substring_index("value", GAP, 1), F.substring_index("value", GAP, 2)
    length = _field(head, "Content-Length").cast("int")
    is_http = F.coalesce(_field(head, "Content-Type").rlike("(?i)^application/http"), F.lit(False))
    begin = F.octet_length(F.when(is_http, heads).otherwise(head))
    size = F.when(is_http, length - F.octet_length(heads) + F.octet_length(head)).otherwise(length)
    whole = F.octet_length("value") >= F.octet_length(head) + len(GAP) + length
    return records.where(whole).select(
        _field(head, "WARC-Record-ID").alias("record_id"),
        _field(head, "WARC-Type").alias("type"),
        _field(head, "WARC-Target-URI").alias("target_uri"),
        _field(head, "WARC-Refers-To").alias("refers_to"),
        _field(head, "WARC-Payload-Digest").alias("payload_digest"),
        F.when(is_http, _field(F.substr(heads, F.length(head) + 1), "Content-Length").try_cast("long")).alias("http_length"),
        F.substring(F.col("value").cast("binary"), begin + len(GAP) + 1, size).alias("payload"),
    )


def page_number(urn: str) -> Column:
    """The page_id in a record's URN as :func:`write_pages` makes it."""
    return F.regexp_extract(urn, rf"{PAGE_URN}(-?\d+)", 1).try_cast("long")
