"""Remove repeated byte strings using a distributed suffix array.

Suffixes are bucketed by the anchor of their first ``min_bytes`` bytes, so all suffixes in the
corpus that share that prefix go to the same bucket. Consecutive suffixes in a bucket are shuffled
as a single text fragment. Each bucket is ordered by deep-shallow sorting, and only the earliest
occurrence in each group of adjacent suffixes with the same prefix is kept.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, inline, struct

from anteroom.llm import arrays, corpus
from anteroom.llm.anchors import (
    Anchored,
    duplicate_window_mask,
    repeated_anchors,
    seed_length,
)
from anteroom.llm.arrays import Spans, Texts
from anteroom.llm.deep_shallow import Suffixes
from anteroom.llm.tasks import Columns, map_groups, with_computed
from anteroom.operators.joins import lookup

# A bucket is split if it exceeds the mean fragment count per partition, clamped to these bounds.
BUCKET_FRAGMENTS = (64, 16_384)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Adds ``removed_spans`` (the maximal ranges of removed UTF-8 bytes) and ``kept_bytes`` (the
    remaining bytes). A span boundary may fall inside a multibyte character. Substrings are matched
    against the original input, may overlap and never cross document boundaries.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts
    are not truncated. See ``corpus`` for the handling of null ids, duplicate ids and duplicate
    rows. Empty input produces empty output. Other columns are preserved unless an output column
    has the same name.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    return corpus.with_findings(
        docs,
        _find_first_occurrences(docs.select("doc_id", "text"), min_bytes),
        partial(_remove_duplicate_spans, window=min_bytes),
        f"removed_spans {corpus.SPANS_TYPE}, kept_bytes binary",
    )


@corpus.step
def _find_first_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return candidate suffix runs (``suspects``) and first occurrences (``firsts``) by ``doc``."""
    regions = _find_candidate_regions(docs, window)
    fragments = _deduplicate_fragments(regions, window, seed_length(window))
    first_occurrences = map_groups(
        _split_skewed_buckets(fragments, window),
        "anchor",
        partial(_sort_buckets, window=window),
        "doc struct<id: long, tie: long>, start int, end int",
        sized_by="fragment",
        order=["doc", "start"],
    )
    span = struct("start", "end")
    return (
        regions.select("doc", span.alias("suspect"))
        .unionByName(
            first_occurrences.select("doc", span.alias("first")),
            allowMissingColumns=True,
        )
        .groupBy("doc")
        .agg(
            collect_set("suspect").alias("suspects"),
            collect_list("first").alias("firsts"),
        )
    )


@corpus.step
def _find_candidate_regions(docs: DataFrame, window: int) -> DataFrame:
    """Return each maximal run of suffixes with repeated anchors, and its text as ``fragment``."""
    find_anchors = partial(_find_anchors, window=window, seed=seed_length(window))

    def extract_regions(column: pa.Array, repeated: pa.Array) -> Columns:
        texts = Texts.of(column)
        runs = Spans.where(
            find_anchors(texts).among(repeated).runs.mask(len(texts.data)),
            texts.offsets,
        )
        fragments = texts.cut(runs.starts, runs.ends + window - 1).column()
        return {"regions": runs.column(texts.offsets, fragment=fragments)}

    schema = "regions array<struct<start: int, end: int, fragment: binary>>"
    docs_with_regions = corpus.with_findings(
        docs, repeated_anchors(docs, find_anchors), extract_regions, schema
    )
    return docs_with_regions.withColumn("doc", corpus.document_key()).select(
        "doc", inline("regions")
    )


@corpus.step
def _deduplicate_fragments(regions: DataFrame, window: int, seed: int) -> DataFrame:
    """Split regions by anchor and keep only the earliest copy of each fragment.

    Later copies can be dropped because none of their suffixes can be a first occurrence.
    """
    schema = (
        "pieces array<struct<start: int, end: int, anchor: long, fragment: binary>>"
    )
    split_regions = with_computed(
        regions, partial(_split_by_anchor, window=window, seed=seed), schema, "fragment"
    )
    fragments = split_regions.select(
        "doc", col("start").alias("base"), inline("pieces")
    )
    with_doc_offsets = fragments.withColumn("start", col("base") + col("start"))
    return corpus.earliest(with_doc_offsets, ["anchor", "fragment"], "doc", "start")


def _split_skewed_buckets(fragments: DataFrame, window: int) -> DataFrame:
    """Split buckets skewed by very common phrases by recomputing their anchors with longer seeds.

    The final seed covers the whole window, so its buckets cannot be skewed by distinct fragments.
    """
    num_partitions = int(
        fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_bucket_size = int(
        np.clip(fragments.count() // num_partitions, *BUCKET_FRAGMENTS)
    )
    unskewed_dfs = []
    for seed in (window - window // 6, window):
        skewed_keys = corpus.written(
            fragments.groupBy("anchor").count().where(col("count") > max_bucket_size)
        )
        if skewed_keys.isEmpty():
            break
        unskewed_dfs.append(
            lookup(
                fragments, skewed_keys, "anchor", spread_by="fragment", how="left_anti"
            )
        )
        skewed_df = lookup(
            fragments, skewed_keys, "anchor", spread_by="fragment", how="left_semi"
        )
        fragments = _deduplicate_fragments(skewed_df, window, seed)
    return reduce(DataFrame.unionByName, unskewed_dfs, fragments)


def _find_anchors(texts: Texts, window: int, seed: int) -> Anchored:
    uint64_windows = arrays.sliding_uint64(texts.data)

    def hash_seeds(start: int, stop: int) -> np.ndarray:
        hashed_length = min(seed, 8)
        hashes = arrays.keep_leading_bytes(
            uint64_windows[start : stop + seed - hashed_length], hashed_length
        )
        while hashed_length < seed:
            shift = min(hashed_length, seed - hashed_length)
            hashes = (
                arrays.mix64(hashes[:-shift] + np.uint64(hashed_length))
                + hashes[shift:]
            )
            hashed_length += shift
        return arrays.mix64(hashes)

    return Anchored.find(hash_seeds, texts.offsets, window, seed)


def _split_by_anchor(column: pa.Array, window: int, seed: int) -> Columns:
    texts = Texts.of(column)
    anchored = _find_anchors(texts, window, seed)
    content = texts.data.tobytes()
    runs = anchored.runs
    first_index: dict[tuple[int, bytes], int] = {}
    run_locations = zip(
        arrays.parent_indices(runs.offsets).data, runs.starts.data, runs.ends.data
    )
    for index, (text_index, start, end) in enumerate(run_locations):
        first_index.setdefault((text_index, content[start : end + window - 1]), index)
    anchored = anchored.only(np.fromiter(first_index.values(), np.int64))
    fragments = pa.array([fragment for _, fragment in first_index], pa.binary())
    return {
        "pieces": anchored.runs.column(
            texts.offsets, anchor=anchored.anchors, fragment=fragments
        )
    }


def _sort_buckets(
    fragments: pa.RecordBatch, buckets: np.ndarray, window: int
) -> Columns:
    """Return the runs of suffixes that are the first occurrence of their ``window``-byte prefix."""
    texts = Texts.of(fragments["fragment"])
    suffix_counts = np.diff(texts.offsets) - window + 1
    suffix_array, matches_previous = Suffixes(texts.data, window).sort(
        arrays.concat_ranges(texts.offsets[:-1], suffix_counts),
        arrays.counts_to_offsets(suffix_counts)[buckets],
    )
    # A bucket's fragments are in corpus order, so the minimum position is the first occurrence.
    is_first = np.zeros(len(texts.data), bool)
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(~matches_previous))] = (
        True
    )
    runs = Spans.where(is_first, texts.offsets)
    fragment_indices = arrays.parent_indices(runs.offsets)
    shift = (fragments["start"].to_numpy() - texts.offsets[:-1])[fragment_indices]
    return {
        "doc": fragments["doc"].take(fragment_indices),
        "start": runs.starts + shift,
        "end": runs.ends + shift,
    }


def _remove_duplicate_spans(
    column: pa.Array, suspects: pa.Array, firsts: pa.Array, window: int
) -> Columns:
    texts = Texts.of(column)
    runs = (Spans.of(span_lists, texts.offsets) for span_lists in (suspects, firsts))
    is_duplicate = duplicate_window_mask(*runs, texts.offsets, window)
    spans = Spans.where(is_duplicate, texts.offsets)
    cumulative_removed = arrays.counts_to_offsets(spans.ends - spans.starts)[
        spans.offsets
    ]
    return {
        "removed_spans": spans.column(texts.offsets),
        "kept_bytes": Texts(
            texts.data[~is_duplicate], texts.offsets - cumulative_removed
        ).column(),
    }
