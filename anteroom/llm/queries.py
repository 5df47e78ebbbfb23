"""Queries that run each operator over a full table in a dataset folder."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    split,
    when,
    zeroifnull,
)

from anteroom.llm import bpe, warc
from anteroom.llm.decontamination import find_contamination
from anteroom.llm.filter_audit import audit_filters
from anteroom.llm.html_text import extract_main_text
from anteroom.llm.language_id import identify_languages, train_language_model
from anteroom.llm.line_dedup import remove_repeated_lines
from anteroom.llm.minhash import SimilarityConfig, group_near_duplicates
from anteroom.llm.quality import judge_quality
from anteroom.llm.substring_dedup import remove_repeated_words
from anteroom.llm.suffix_dedup import remove_repeated_bytes
from anteroom.llm.token_counts import apply_edits, count_tokens
from anteroom.sources.scratch import create_scratch_folder
from anteroom.sources.tables import repartition_if_unsplittable

# Plain DuckDB SQL equivalent of ``filter_interactions``.
FILTER_INTERACTIONS_SQL = Path(__file__).with_name("filter_interactions.sql")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning it if it is not splittable."""
    path = f"{folder}/{name}.parquet"
    return repartition_if_unsplittable(spark.read.parquet(path), path)


def token_counts(docs_with_edits: DataFrame) -> DataFrame:
    """Count each document's tokens, then recount incrementally via its tree after ``edits``."""
    counts_df = count_tokens(docs_with_edits).withColumn("unedited", col("n_tokens"))
    return apply_edits(counts_df).select(
        "doc_id",
        col("unedited").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_after_edits"),
        "n_reencoded_chars",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    encoded_df = bpe.encode(read_table(spark, folder, "documents"), packed=True)
    return bpe.decode(encoded_df).select(
        "doc_id", "n_tokens", *token_digests(), "aligned"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC files in the shared scratch folder and read back their record metadata."""
    chunks = warc.chunk_pages(read_table(spark, folder, "pages"))
    archives = warc.write_archives(chunks, create_scratch_folder(spark))
    return warc.resolve_payloads(warc.read_archives(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize each document."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=100
    )
    return deduped_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        _total_length("removed_spans").alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at an 80% word-bigram similarity threshold."""
    docs = read_table(spark, folder, "documents")
    clustered_df = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=2, percent=80)
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
        "n_markup_blocks",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate line sequences from the documents, keeping first occurrences."""
    n_lines = when(col("text") != "", _array_size(split("text", "\n"))).otherwise(0)
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_lines.alias("n_lines"),
        _array_size("removed_lines").alias("n_removed"),
        col("kept_text").alias("text"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping first occurrences, and summarize each document."""
    return remove_repeated_words(
        read_table(spark, folder, "documents"), min_words=20
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each of the five standard filters removes per source, for every filter order."""
    return audit_filters(
        *(read_table(spark, folder, name) for name in ("documents", "labels"))
    )


def token_digests() -> list[Column]:
    """Return SHA-256 digest columns for the packed ``token_ids`` and the ``decoded`` bytes."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
