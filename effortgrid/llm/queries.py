"""The corpus jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table, run_path
from .decontamination import benchmark_overlaps
from .hamming_search import nearest_codes, sign_code
from .licenses import license_summary
from .line_dedup import without_repeated_lines
from .mixing import document_form, mix_to_weights, word_count
from .near_duplicates import near_duplicate_components
from .page_text import extract_main_text
from .quality import score_quality, train_quality
from .toxicity import score_toxicity, train_toxicity
from .web_archive import page_number, read_records, write_pages
from .whitening import whiten

# Target share of tokens by form, then language, then source (sources alike).
MIX = {
    "form": {"note": 0.10, "article": 0.65, "longform": 0.25},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "source": {},
}


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the place of the overlap."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements per document."""
    return license_summary(read_table(spark, data_dir, "documents"))


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by the signs of their numbers, of every vector whose id is divisible by 20."""
    codes = read_table(spark, data_dir, "embeddings").select("vec_id", sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("vec_id % 20 = 0"), k=10)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels (by a checksum of the id) is held out for evaluation."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many lines were cut because many documents repeat them, and a checksum of the rest."""
    kept = without_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by at least 85 %."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), size=4, percent=85)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the agreement of heuristics."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality(docs))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen for a corpus of the same size that follows the target shares."""
    docs = read_table(spark, data_dir, "documents").withColumn("form", document_form())
    counted = materialize(docs.select("doc_id", *MIX, word_count().alias("n_tokens")), run_path(spark, "document_sizes"))
    return mix_to_weights(counted, MIX, tokens=F.col("n_tokens")).select("doc_id", *MIX, "n_tokens", "n_copies")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from a web archive: length and checksum of its content, and which page it repeats."""
    archive = run_path(spark, "web_archive")
    write_pages(read_table(spark, data_dir, "pages"), archive)
    revisit = F.col("type") == "revisit"
    return read_records(spark, archive).select(
        page_number("record_id").alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page_number("refers_to").alias("refers_to"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, each scaled to variance 1."""
    return whiten(read_table(spark, data_dir, "embeddings"))
