"""Shared utilities for operators that compare documents across a corpus.

A document is identified by its ``doc_id`` and ``text``. Documents are ordered by ID, nulls last.
Rows with the same ID but different text are distinct documents, in an arbitrary but deterministic
order. Rows that match on both columns are treated as one document and all receive its result.

These operators scan their input several times, so materialize expensive inputs first.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from anteroom.llm.tasks import Columns, unique_column_name, with_computed
from anteroom.session import using_defaults
from anteroom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from anteroom.sources.sizes import fits_broadcast

SPANS_TYPE = "array<struct<start: int, end: int>>"

# In-memory size limit for a broadcast table's variable-length columns. A span takes 32 bytes.
BROADCAST_BYTES = 2**27
_ELEMENT_BYTES = 32

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NULL_ID_SENTINEL = 2**63 - 1

# Size of the document Bloom filter in 64-bit words, regardless of corpus size.
_BLOOM_FILTER_WORDS = 2**18


def document_key() -> Column:
    """Build a struct key that identifies a document and sorts in document order."""
    text_hash = xxhash64("text").bitwiseAND(_NULL_ID_SENTINEL)
    return struct(
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        when(isnull("doc_id"), text_hash)
        .otherwise(bitwise_not(text_hash))
        .alias("tie"),
    )


def document_id(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return when(key["tie"] < 0, key["id"])


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the document key (aliased as ``doc``) and ``text``."""
    return docs.select(document_key().alias("doc"), "text")


def written(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its upstream shuffle files."""
    with using_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, folder)


def step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables."""

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return written(build(df, *args, **kwargs), folder)

    return wrapper


def earliest(df: DataFrame, keys: list[str], *fields: str) -> DataFrame:
    """Group by ``keys`` and return the lexicographic minimum of ``fields`` in each group."""
    min_df = df.groupBy(*keys).agg(F.min(struct(*fields)).alias("least"))
    return min_df.select(*keys, "least.*")


def among(df: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Semi join on ``doc``. A Bloom filter drops most non-matching rows before the shuffle."""
    return _bloom_filter_join(df, col("doc"), doc_keys, "left_semi").join(
        doc_keys, "doc", "left_semi"
    )


def has_broadcast_risk(df: DataFrame) -> bool:
    """Check whether a materialized table looks broadcastable on disk but is too large in memory.

    Highly duplicated strings and arrays compress to almost nothing, so their uncompressed size is
    measured instead.
    """
    size_exprs = [
        (
            array_size(name).cast("long") * _ELEMENT_BYTES
            if "<" in dtype
            else octet_length(name)
        )
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "binary", "string"))
    ]
    if not size_exprs or not fits_broadcast(df):
        return False
    return (
        sum(total or 0 for total in df.agg(*map(F.sum, size_exprs)).first())
        > BROADCAST_BYTES
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join findings (one row per ``doc``) as a struct. Return the result and struct name."""
    join_key = unique_column_name(docs, "key")
    findings_col = unique_column_name(docs, "found")
    keyed_findings = findings.select(
        col("doc").alias(join_key), struct("*").alias(findings_col)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(keyed_findings, join_key, "left")
        .drop(join_key),
        findings_col,
    )


def join_sparse_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Like ``join_findings``, for materialized findings that match few documents.

    A Bloom filter lets most unmatched documents bypass the shuffle. The findings are never
    broadcast, because their arrays can be far larger in memory than on disk.
    """
    if findings.count() > 64 * _BLOOM_FILTER_WORDS:
        return join_findings(docs, findings.hint("merge"))
    candidate_df, unmatched_df = (
        _bloom_filter_join(docs, document_key(), findings, how)
        for how in ("semi", "anti")
    )
    joined_df, findings_col = join_findings(candidate_df, findings.hint("merge"))
    return (
        joined_df.union(unmatched_df.withColumn(findings_col, lit(None))),
        findings_col,
    )


def with_findings(
    docs: DataFrame, findings: DataFrame, compute: Callable[..., Columns], schema: str
) -> DataFrame:
    """Add the columns that ``compute`` derives from each document's text and joined findings."""
    joined_df, findings_col = join_findings(
        docs, findings.hint("merge") if has_broadcast_risk(findings) else findings
    )
    finding_fields = [
        col(findings_col)[field] for field in findings.columns if field != "doc"
    ]
    return with_computed(joined_df, compute, schema, "text", *finding_fields).drop(
        findings_col
    )


def _bloom_filter_join(
    df: DataFrame, key: Column, doc_keys: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join ``df`` against a broadcast Bloom filter built from ``doc_keys``."""

    def hash_to_bit(doc: Column) -> tuple[Column, Column]:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(doc), 64)
        )
        return pmod(xxhash64(doc), _BLOOM_FILTER_WORDS), bit_mask

    word_index, bit_mask = hash_to_bit(col("doc"))
    bloom_df = doc_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    word_index, bit_mask = hash_to_bit(key)
    is_set = (word_index == bloom_df["word"]) & (
        bloom_df["bits"].bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bloom_df), is_set, how)
