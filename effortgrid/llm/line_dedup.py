"""Removal of lines that many documents repeat, by levelled sorted runs of line hashes.

Documents are taken in batches.  The line index consists of runs: tables of
(line hash, documents, largest doc_id) sorted by hash.  Each batch is
merge-anti-joined with the runs, which drops the lines that are known to be
repeated often enough and kept by a later document, and adds the others as a
run of its own.  When a level holds enough runs they are compacted into one run
of the next level.  Batches may come in any order; highest ids first leaves the
least to add.  An index with a folder lasts, and later jobs add what is new.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources.tables import materialize, publish, published, run_path
from .hashing import hashed_lines

KEY = ["hash_a", "hash_b"]


class LineRuns:
    """An index of repeated lines that grows by batches and is kept in levels of sorted runs.

    With a ``root`` folder the runs last: another index with the same folder continues them.
    """

    def __init__(self, spark, min_docs: int, runs_per_level: int = 3, root: str | None = None):
        self.spark, self.min_docs, self.runs_per_level, self.root = spark, min_docs, runs_per_level, root
        self.levels: list[list[DataFrame]] = [[]]
        self.folders: list[list[str]] = [[]]
        stored = published(spark, f"{root}/levels") if root else None
        for level, folder in sorted(map(tuple, stored.collect())) if stored else []:  # a few runs for each level
            while len(self.levels) <= level:
                self.levels.append([])
                self.folders.append([])
            self.levels[level].append(spark.read.parquet(folder))
            self.folders[level].append(folder)

    def _store(self, keys: DataFrame, level: int) -> None:
        keys = keys.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        folder = f"{self.root}/run-{uuid.uuid4().hex}" if self.root else run_path(self.spark, "line_run")
        self.levels[level].append(materialize(keys.sortWithinPartitions(*KEY), folder))
        self.folders[level].append(folder)

    def merged(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (hash_a, hash_b, n_docs, last_doc) of documents that are not in the index yet."""
        known = self.merged()
        if known is not None:
            settled = known.where(F.col("n_docs") >= self.min_docs).select(*KEY, F.col("last_doc").alias("keeper"))
            same = [lines[k] == settled[k] for k in KEY]
            lines = lines.join(settled.hint("merge"), [*same, lines["last_doc"] <= settled["keeper"]], "left_anti")
        self._store(lines, 0)
        level = 0
        while level < len(self.levels):
            if len(self.levels[level]) >= self.runs_per_level:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                    self.folders.append([])
                self._store(reduce(DataFrame.unionByName, self.levels[level]), level + 1)
                self.levels[level], self.folders[level] = [], []
            level += 1
        if self.root:
            rows = [(level, folder) for level, folders in enumerate(self.folders) for folder in folders]
            publish(self.spark.createDataFrame(rows, "level int, folder string").coalesce(1), f"{self.root}/levels")

    def repeated(self) -> DataFrame:
        """Lines in at least ``min_docs`` documents, with the document that keeps them."""
        keys = self.merged().groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("keeper"))
        return keys.where(F.col("n_docs") >= self.min_docs).select(*KEY, "keeper")


def _line_hashes(min_chars: int):
    def run(batches):
        for batch in batches:
            for lines in hashed_lines(batch["text"]):
                keep = np.flatnonzero(lines.chars >= min_chars)
                text, a, b = lines.text[keep], lines.hash_a[keep], lines.hash_b[keep]
                # The first line of each kind in its text stands for the document.
                order = np.lexsort((b, a, text))
                new = np.ones(len(keep), bool)
                new[1:] = (np.diff(text[order]) != 0) | (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
                first = np.zeros(len(keep), bool)
                first[order[new]] = True
                at = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(at), batch["row_key"].take(at), pa.array(lines.number[keep].astype(np.int32)), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(first.astype(np.int64))],
                    names=["doc_id", "row_key", "line", "hash_a", "hash_b", "new_doc"],
                )

    return run


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(t, gone):
        if gone is None:
            return t
        gone = set(gone.tolist())
        return "\n".join(line for k, line in enumerate(t.split("\n")) if k not in gone)

    return pd.Series([cut(t, gone) for t, gone in zip(text, dropped, strict=True)], dtype=object)


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Long lines of ``docs`` (doc_id, text) by document and place; rows are told apart by ``row_key`` too."""
    keyed = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("text"))
    return keyed.mapInArrow(_line_hashes(min_chars), "doc_id long, row_key long, line int, hash_a long, hash_b long, new_doc long")


def _add_lines(index: LineRuns, lines: DataFrame) -> None:
    index.add(lines.groupBy(*KEY).agg(F.sum("new_doc").alias("n_docs"), F.max("doc_id").alias("last_doc")))


def index_lines(docs: DataFrame, index: LineRuns, min_chars: int = 40) -> None:
    """Add the long lines of a delivery of new documents to ``index``."""
    _add_lines(index, _long_lines(docs, min_chars))


def _cut_lines(docs: DataFrame, lines: DataFrame, index: LineRuns) -> DataFrame:
    dropped = (
        lines.join(index.repeated(), KEY)
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("row_key").alias("_row_key"))
        .agg(F.collect_set("line").alias("_dropped_lines"))
    )
    out = docs.withColumn("text", F.coalesce("text", F.lit("")))
    out = out.join(dropped, (out["doc_id"] == dropped["_doc_id"]) & (F.xxhash64(out["text"]) == dropped["_row_key"]), "left")
    return out.withColumns({
        "n_lines": F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + F.lit(1).cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped_lines"), F.lit(0)).cast("long"),
        "text": _without_lines("text", "_dropped_lines"),
    }).drop("_doc_id", "_row_key", "_dropped_lines")


def without_indexed_lines(docs: DataFrame, index: LineRuns, min_chars: int = 40) -> DataFrame:
    """``docs`` without the lines that ``index`` knows to be repeated; see :func:`without_repeated_lines`."""
    return _cut_lines(docs, _long_lines(docs, min_chars), index)


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without ASCII white space at both ends and with A-Z as a-z.
    Those of at least ``min_chars`` characters found in at least ``min_docs`` documents
    stay only in the largest doc_id that holds them (every occurrence there); all
    other lines stay.  A NULL or empty text is one empty line and becomes an empty
    text.  Rows that repeat a doc_id count as documents of their own.  Rows without a
    doc_id are returned whole and do not count.  Other columns pass through;
    ``n_lines`` and ``n_dropped`` replace columns of that name.
    """
    spark = docs.sparkSession
    cuts = docs.select(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 1000)).first()[0] or []
    batch = sum((F.when(F.col("doc_id") <= cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    lines = materialize(_long_lines(docs, min_chars).withColumn("batch", batch), run_path(spark, "lines"), ["batch"])
    index = LineRuns(spark, min_docs)
    for k in range(len(set(cuts)) + 1):
        _add_lines(index, lines.where(F.col("batch") == k))
    return _cut_lines(docs, lines, index)
