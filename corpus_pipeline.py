"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's full output, and the table folder. All stages but
the last preserve their input columns, regardless of name. Empty input produces empty output. Null
and duplicate IDs are handled as described in ``anteroom.llm.corpus``, and texts of any length are
processed without truncation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from anteroom.llm import bpe, corpus
from anteroom.llm.decontamination import find_contamination
from anteroom.llm.line_dedup import remove_repeated_lines
from anteroom.llm.minhash import drop_near_duplicates
from anteroom.llm.quality import judge_quality
from anteroom.llm.queries import read_table, token_digests


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-heavy documents. Null and empty texts count as short.

    Duplicate rows are either all kept or all dropped.
    """
    return _apply_preserving_columns(docs, lambda df: judge_quality(df).where("kept"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of any length, keeping the first, and drop documents this leaves blank.

    ``n_chars`` is recomputed. Null and empty texts and duplicate rows are passed through.
    """

    def remove_duplicate_lines(df: DataFrame) -> DataFrame:
        should_keep = (size("removed_lines") == 0) | col("kept_text").rlike(r"\S")
        return (
            remove_repeated_lines(df)
            .where(should_keep)
            .withColumn("text", col("kept_text"))
        )

    deduplicated_df = _apply_preserving_columns(docs, remove_duplicate_lines)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near duplicates (80% five-word shingle overlap).

    Documents are compared on both their current and original text, because line deduplication
    removes most of what near duplicates share. Other documents that it made short are kept.
    Duplicate rows are reduced to one. Null and empty texts never match as near duplicates.
    """
    original_df = read_table(spark, sf_dir, "documents")

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated_df = drop_near_duplicates(df, original_df)
        # IDs are usually unique, so checking them first avoids another shuffle of the texts.
        has_unique_ids = df.groupBy("doc_id").count().where("count > 1").isEmpty()
        return (
            deduplicated_df
            if has_unique_ids
            else deduplicated_df.dropDuplicates(["doc_id", "text"])
        )

    return _apply_preserving_columns(docs, deduplicate)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts count as uncontaminated. Duplicate rows are either all kept or all dropped.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).where("n_hit = 0")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, packed ``token_ids``, and token and decoded-text digests.

    ``lossless`` is true if the tokens decode to the input. Null and empty texts have no tokens.
    """
    decoded_df = bpe.encode_and_decode(docs.select("doc_id", "text"), packed=True)
    matches_input = col("decoded") == coalesce("text", lit("")).cast("binary")
    is_lossless = (matches_input & col("aligned")).alias("lossless")
    return decoded_df.select(
        "doc_id", "n_tokens", *token_digests(), is_lossless, "token_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.written(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform IDs and texts, temporarily renaming the other columns to avoid name collisions."""
    temp_columns = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_columns)).select(*temp_columns).toDF(*docs.columns)
