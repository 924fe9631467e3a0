"""Effort report files: listing, CSV parsing by header name, validation and quarantine.

Report files arrive as rows of (path, modified_at, content).  Each file is
split into lines where it lies, parsed against its own header, and every line
is either accepted into the staging schema or kept with a rejection reason.
All of it is narrow work (no shuffle): a file's header travels with its lines.

CSV rules: the first line is the header; lines end in LF or CRLF; fields
follow CSV quoting, so a quoted comma stays in the value; spaces outside
quotes are trimmed; an unquoted empty field or ``NA`` is NULL.  Columns are
matched by header name; a file naming any column outside the known set yields
no rows.  A data line with the wrong field count or a bad value is rejected
whole.  Line numbers count the header as line 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_COLUMNS = ("cell_ll_lat", "cell_ll_lon", "obs_date", "geartype", "fishing_hours", "vessel_count")
NUMERIC_COLUMNS = ("cell_ll_lat", "cell_ll_lon", "fishing_hours")

# One CSV field after its separator: a quoted field with optional surrounding
# spaces up to the next separator, or any run of non-comma characters.
_FIELD = r',(\s*"(?:[^"]|"")*"\s*(?=,|$)|[^,]*)'
_QUOTED = r'^\s*"(?:[^"]|"")*"\s*$'
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_INTEGER = r"^[+-]?\d+$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def base_name(path="path") -> Column:
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"[^/]*$", 0)


def is_report_name(path="path") -> Column:
    """Base name ends in '.csv' (case-sensitive, anchored at the end)."""
    return base_name(path).endswith(".csv")


def list_reports(files: DataFrame) -> DataFrame:
    """Paths and modification times of the files a load reads."""
    return files.where(is_report_name()).select("path", "modified_at")


def read_landing(spark, root: str, recursive: bool = True) -> DataFrame:
    """A landing folder on storage as (path, modified_at, content) rows, one per file.

    Every file under ``root`` is read with Spark's binary-file source; the
    name filter of :func:`list_reports` then picks the reports, exactly as for
    a delivered-files table.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
        .select(
            F.regexp_replace("path", "^file:", "").alias("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string").alias("content"),
        )
    )


def _fields(line: Column) -> Column:
    # A separator before the first field as well, so that an empty first field counts.
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    """The field's value: quotes removed, or NULL for an unquoted empty field or NA."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_extract(t, r'(?s)^"(.*)"$', 1)
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).when((t == "") | (t == "NA"), F.lit(None)).otherwise(t)
    return value


def read_values(lines: DataFrame, line: str, columns: dict[str, str]) -> DataFrame:
    """CSV lines as rows, with the names and types of ``columns`` in order."""
    fields = lines.select(F.transform(_fields(F.col(line)), lambda f: _unquote(f)).alias("fields"))
    return fields.select(*(F.get("fields", F.lit(i)).cast(kind).alias(name) for i, (name, kind) in enumerate(columns.items())))


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line of every listed report file, with the file's parsed header.

    Columns: source_path, line_number, raw_line, header (array of names).
    """
    lines = F.split(F.col("content"), "\n")
    hdr = F.transform(_fields(F.regexp_replace(F.element_at(lines, 1), "\r$", "")), lambda f: _unquote(f))
    with_header = files.where(is_report_name()).select(
        F.col("path").alias("source_path"), hdr.alias("header"), lines.alias("lines")
    )
    return with_header.select(
        "source_path", "header", F.posexplode("lines").alias("pos", "raw")
    ).select(
        "source_path",
        (F.col("pos") + 1).cast("long").alias("line_number"),
        F.regexp_replace("raw", "\r$", "").alias("raw_line"),
        "header",
    )


def _all_lines(files: DataFrame) -> DataFrame:
    """One row per line of every delivered file (path, line_number, raw_line)."""
    return files.select("path", F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "raw")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_number"), F.regexp_replace("raw", "\r$", "").alias("raw_line")
    )


def file_status(files: DataFrame) -> DataFrame:
    """Per delivered file: status, header names and non-empty data lines.

    Only the header is parsed per file; data lines are counted from the
    exploded lines, so a large file is counted by many tasks.
    """
    hdr = F.transform(
        _fields(F.regexp_replace(F.substring_index(F.col("content"), "\n", 1), "\r$", "")), lambda f: _unquote(f)
    )
    meta = files.select("path", is_report_name().alias("csv"), hdr.alias("hdr"))
    counts = (
        _all_lines(files)
        .where((F.col("line_number") > 1) & (F.col("raw_line") != ""))
        .repartition("path", "line_number")
        .groupBy("path")
        .agg(F.count("*").alias("n_data_lines"))
    )
    unknown = F.exists("hdr", lambda c: ~c.isin(*KNOWN_COLUMNS) | c.isNull())
    n_data = F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("long")
    status = (
        F.when(~F.col("csv"), "not_csv").when(unknown, "unknown_column").when(n_data == 0, "header_only").otherwise("ok")
    )
    return meta.join(counts, "path", "left").select(
        "path",
        status.alias("status"),
        F.when(F.col("csv"), F.array_join(F.transform("hdr", lambda c: F.coalesce(c, F.lit(""))), ",")).alias("header"),
        n_data.alias("n_data_lines"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines against their header; adds typed columns and ``reason`` (NULL when accepted).

    Lines are spread over the tasks by a hash of file and line number, so one
    large file is parsed in parallel.
    """
    unknown = F.exists(F.col("header"), lambda c: ~c.isin(*KNOWN_COLUMNS) | c.isNull())
    data = (
        lines.where((F.col("line_number") > 1) & (F.col("raw_line") != "") & ~unknown)
        .repartition("source_path", "line_number")
    )
    broken = lambda x: F.ltrim(x).startswith('"') & ~x.rlike(_QUOTED)
    f = F.transform(_fields(F.col("raw_line")), lambda x: F.struct(_unquote(x).alias("value"), broken(x).alias("broken")))
    # Emitting the parsed fields from a generator keeps later filters on the
    # reason from inlining (and so repeating) the field split once per column.
    d = data.select("source_path", "line_number", "raw_line", "header", F.explode(F.array(f)).alias("f"))

    def raw(name: str) -> Column:
        i = F.array_position(F.col("header"), name)
        return F.when(i > 0, F.try_element_at(F.col("f"), i.cast("int"))["value"])

    v = d.select(
        "source_path",
        "line_number",
        "raw_line",
        # Text beside a quoted field leaves no certain way to tell the fields apart.
        ((F.size("f") != F.size("header")) | F.exists("f", lambda x: x["broken"])).alias("bad_count"),
        *[raw(c).alias(c) for c in KNOWN_COLUMNS],
    )
    num_ok = None
    for c in NUMERIC_COLUMNS:
        ok = F.col(c).isNull() | F.col(c).rlike(_DECIMAL)
        num_ok = ok if num_ok is None else num_ok & ok
    vc = F.col("vessel_count")
    count_ok = vc.isNull() | (vc.rlike(_INTEGER) & vc.try_cast("int").isNotNull())
    date_val = F.when(F.col("obs_date").rlike(_DATE), F.try_to_date(F.col("obs_date"), "yyyy-MM-dd"))
    date_ok = F.col("obs_date").isNull() | date_val.isNotNull()
    reason = F.when(F.col("bad_count"), "field_count").when(~date_ok, "bad_date").when(~(num_ok & count_ok), "bad_number")
    return v.select(
        "source_path",
        "line_number",
        "raw_line",
        reason.alias("reason"),
        F.col("cell_ll_lat").try_cast("double").alias("cell_ll_lat"),
        F.col("cell_ll_lon").try_cast("double").alias("cell_ll_lon"),
        date_val.alias("obs_date"),
        F.col("geartype"),
        F.col("fishing_hours").try_cast("double").alias("fishing_hours"),
        vc.try_cast("int").alias("vessel_count"),
    )


STAGED_COLUMNS = [
    "source_path",
    "line_number",
    "cell_ll_lat",
    "cell_ll_lon",
    "obs_date",
    "geartype",
    "fishing_hours",
    "vessel_count",
]


def accepted_rows(files: DataFrame) -> DataFrame:
    """Accepted data lines of every loadable file in the staging schema."""
    return parse_lines(split_lines(files)).where(F.col("reason").isNull()).select(*STAGED_COLUMNS)


def rejected_rows(files: DataFrame) -> DataFrame:
    """Rejected data lines of loadable files with their reason."""
    return (
        parse_lines(split_lines(files))
        .where(F.col("reason").isNotNull())
        .select("source_path", "line_number", "raw_line", "reason")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Status, header, data-line count and rejected-line count of every delivered file."""
    status = file_status(files)
    rejected = rejected_rows(files).groupBy(F.col("source_path").alias("path")).agg(F.count("*").alias("n_rej"))
    return status.join(rejected, "path", "left").select(
        "path",
        "status",
        "header",
        "n_data_lines",
        F.when(F.col("status") == "ok", F.coalesce("n_rej", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_rejected"),
    )
