"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables.  All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortgrid.llm.decontamination import without_benchmark_passages
from effortgrid.llm.line_dedup import without_repeated_lines
from effortgrid.llm.mixing import document_form, mix_to_weights
from effortgrid.llm.near_duplicates import drop_near_duplicates
from effortgrid.llm.queries import MIX
from effortgrid.llm.toxicity import without_toxic
from effortgrid.sources.tables import intermediates, materialize, read_table, run_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them repeat."""
    return without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents selected to the target shares, with the number of epochs each takes part in."""
    return mix_to_weights(docs.withColumn("form", document_form()), MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        kept = run_path(spark, name.replace(" ", "_"))
        with intermediates(spark):
            docs = materialize(stage(spark, docs, sf_dir), kept)
    return docs
