"""Tests for byte-, word- and line-level deduplication against brute-force implementations."""

from hashlib import sha256
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from anteroom.llm import anchors, queries, suffix_dedup
from anteroom.llm.deep_shallow import Suffixes
from anteroom.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from anteroom.llm.substring_dedup import find_nonbranching_paths, remove_repeated_words
from anteroom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    generate_text,
    load_sample_texts,
    generate_corpus_with_duplicates,
)


def compute_expected_byte_dedup(texts, min_bytes):
    encoded = [(text or "").encode() for text in texts]
    for data, mask in zip(
        encoded, brute_force.mark_duplicate_windows(encoded, min_bytes)
    ):
        yield brute_force.runs(mask), bytes(
            compress(data, (not is_duplicate for is_duplicate in mask))
        )


def compute_expected_word_dedup(texts, min_words):
    word_sequences = [tuple(brute_force.words(text)) for text in texts]
    for words, mask in zip(
        word_sequences, brute_force.mark_duplicate_windows(word_sequences, min_words)
    ):
        kept_text = " ".join(
            compress(words, (not is_duplicate for is_duplicate in mask))
        )
        yield len(words), brute_force.runs(mask), kept_text


@given(
    parts=st.lists(
        st.sampled_from([b"\x00", b"\xff", b"ab" * 9, b"a" * 30]), max_size=30
    ),
    depth=st.integers(1, 70),
    shallow=st.sampled_from([0, 8, 16]),
    n_buckets=st.integers(1, 4),
)
@settings(max_examples=200, deadline=None, database=None)
def test_deep_shallow_sorting_orders_each_bucket(parts, depth, shallow, n_buckets):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    bucket_bounds = np.arange(n_buckets + 1) * len(starts) // n_buckets
    order, is_duplicate = Suffixes(np.frombuffer(data, np.uint8), depth).sort(
        starts, bucket_bounds, shallow
    )
    for low, high in pairwise(bucket_bounds):
        prefixes = [data[start : start + depth] for start in order[low:high]]
        assert sorted(order[low:high]) == list(range(low, high))
        assert prefixes == sorted(prefixes)
        assert list(is_duplicate[low:high]) == [
            a == b for a, b in pairwise([None, *prefixes])
        ]


def test_window_anchor_is_minimum_seed_across_batch_boundaries(monkeypatch):
    monkeypatch.setattr(anchors, "_WINDOWS_PER_PASS", 17)
    seeds = np.random.default_rng(1).integers(1, 9, 300).astype(np.uint64) << 40
    bounds = np.array([0, 0, 5, 100, 100, 112, 300])
    anchored = anchors.Anchored.find(
        lambda start, stop: seeds[start:stop], bounds, 12, 4
    )
    runs = zip(anchored.runs.starts, anchored.runs.ends, anchored.anchors)
    assert {
        offset: anchor for start, end, anchor in runs for offset in range(start, end)
    } == {
        offset: seeds[offset : offset + 9].min()
        for low, high in pairwise(bounds)
        for offset in range(low, high - 11)
    }


@pytest.mark.parametrize("min_bytes", [1, 13, 100])
def test_byte_dedup_matches_brute_force(spark, min_bytes):
    texts = generate_corpus_with_duplicates(min_bytes)
    rows = collect_sorted_by_id(
        remove_repeated_bytes(documents(spark, texts), min_bytes)
    )
    assert [row[2:] for row in rows] == list(
        compute_expected_byte_dedup(texts, min_bytes)
    )


def test_skewed_buckets_are_split_without_missing_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_FRAGMENTS", (4, 4))
    phrase = generate_text(0, 30)[:97]
    texts = [
        f"{generate_text(seed % 70, 15)} {phrase}{generate_text(-seed % 90, 15)}"
        for seed in range(150)
    ]
    rows = collect_sorted_by_id(remove_repeated_bytes(documents(spark, texts)))
    assert [row[2:] for row in rows] == list(compute_expected_byte_dedup(texts, 100))


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    passage = "".join(f"{number:03d}-" for number in range(25))
    texts = [
        passage[:50],
        passage[50:],
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
    ]
    rows = collect_sorted_by_id(remove_repeated_bytes(documents(spark, texts)))
    assert [row.removed_spans for row in rows] == [[], [], [], [], [(1, 101)]]


@pytest.mark.parametrize("min_words", [2, 20])
def test_word_dedup_matches_brute_force(spark, as_if_large, min_words):
    texts = generate_corpus_with_duplicates(min_words, 120)
    rows = collect_sorted_by_id(
        remove_repeated_words(documents(spark, texts), min_words)
    )
    assert [row[2:] for row in rows] == list(
        compute_expected_word_dedup(texts, min_words)
    )


def test_nonbranching_paths_are_maximal(spark):
    words = [f"w{number}" for number in range(1000)]
    texts = [" ".join(words), " ".join(words), " ".join(words[300:500])]
    paths_df = find_nonbranching_paths(documents(spark, texts))
    assert sorted(paths_df.select("doc.id", "start", "end").collect()) == [
        *(
            (doc_id, *span)
            for doc_id in (0, 1)
            for span in pairwise([0, 300, 481, 981])
        ),
        (2, 0, 181),
    ]
    assert paths_df.select("digest").distinct().count() == 3


@pytest.mark.parametrize("min_lines, min_bytes", [(1, 200), (3, 200), (5, 10**6)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_bytes):
    rng = np.random.default_rng(min_lines)
    repetitive_texts = [
        "\n".join(rng.choice(["a", "b", " b", "c" * 120, "d", ""], 25))
        for _ in range(30)
    ]
    texts = generate_corpus_with_duplicates(min_lines) + repetitive_texts
    docs = documents(spark, texts)
    covered_lines = [set() for _ in texts]
    for run in find_repeated_runs(docs, min_lines, min_bytes).collect():
        covered_lines[run.doc.id].update(range(run.start, run.end))
    expected_covered = brute_force.removed_lines(texts, min_lines, min_bytes)
    assert list(map(sorted, covered_lines)) == list(expected_covered)

    rows = collect_sorted_by_id(remove_repeated_lines(docs, min_lines, min_bytes))
    expected_removed = brute_force.removed_lines(texts, 1, 0)
    for text, row, removed in zip(texts, rows, expected_removed, strict=True):
        lines = [
            line for i, line in enumerate((text or "").split("\n")) if i not in removed
        ]
        assert (row.removed_lines, row.kept_text) == (
            removed,
            text and "\n".join(lines),
        )


def test_short_duplicate_lines_are_removed_regardless_of_context(spark, as_if_large):
    # Synthetic boilerplate.
    cases = [
        ("a\nShare this\nb", "a\nShare this\nb"),
        ("c\n Share this\n\nd", "c\nd"),
        ("e\nShare this\nb\nf\ne", "e\nf"),
        ("tiny", "tiny"),
        ("tiny", ""),
        ("a\nShare this\nb\ng\ntiny", "g"),
    ]
    texts, expected = zip(*cases)
    rows = collect_sorted_by_id(remove_repeated_lines(documents(spark, texts)))
    assert tuple(row.kept_text for row in rows) == expected


def test_repeated_run_is_found_when_each_line_first_occurs_elsewhere(
    spark, as_if_large
):
    texts = ["a\n1\nb\n2\nc", "x\na\nb\nc\ny", "z\nz\na\n\nb\nc", "a\nb\nd"]
    runs_df = find_repeated_runs(documents(spark, texts)).select(
        "doc.id", "start", "end", "source.id"
    )
    assert runs_df.collect() == [(2, 2, 6, 1)]


def test_common_lines_do_not_split_a_long_repeated_run(spark):
    lines = generate_text(1, 500, 5).split("\n")
    passage = "\n".join(lines)
    edited_passage = "\n".join([*lines[:40], "changed", *lines[41:]])
    texts = [
        "\n".join(lines[::9]),
        f"title\n{passage}",
        f"a\nb\n{passage}\nc",
        edited_passage,
    ]
    runs_df = find_repeated_runs(documents(spark, texts)).select(
        "doc.id", "start", "end", "source.id"
    )
    assert sorted(runs_df.collect()) == [(2, 2, 102, 1), (3, 0, 40, 1), (3, 41, 100, 1)]


def test_suffix_array_dedup_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    rows = collect_sorted_by_id(queries.suffix_array_dedup(spark, sample_dir))
    for text, row, (spans, kept_bytes) in zip(
        texts, rows, compute_expected_byte_dedup(texts, 100), strict=True
    ):
        size = len(text.encode())
        assert row[1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )


def test_substring_dedup_query_matches_brute_force_on_sample_data(spark, sample_dir):
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.substring_dedup(spark, sample_dir))
    ] == [
        (
            n_words,
            sum(end - start for start, end in spans),
            sha256(kept_text.encode()).hexdigest(),
        )
        for n_words, spans, kept_text in compute_expected_word_dedup(
            load_sample_texts(sample_dir), 20
        )
    ]


def test_line_dedup_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    assert [
        row[1:3] for row in collect_sorted_by_id(queries.line_dedup(spark, sample_dir))
    ] == [
        (text.count("\n") + 1, len(removed))
        for text, removed in zip(texts, brute_force.removed_lines(texts, 1, 0))
    ]
