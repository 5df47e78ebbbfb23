"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from anteroom.llm import corpus, minhash, overlaps, queries
from anteroom.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    generate_text,
    replace_random_words,
    load_sample_texts,
    generate_corpus_with_duplicates,
)


def assert_groups_match(grouped_df, texts, similarity):
    labels = brute_force.find_connected_components(
        texts, similarity.shingle_words, similarity.percent
    )
    assert [
        (row.n_shingles, row.component_id, row.kept)
        for row in collect_sorted_by_id(grouped_df)
    ] == [
        (
            len(brute_force.shingles(text, similarity.shingle_words)),
            label,
            label == index,
        )
        for index, (text, label) in enumerate(zip(texts, labels))
    ]


@pytest.mark.parametrize("n_changes", [5, 40, 150])
def test_signature_agreement_approximates_jaccard_similarity(n_changes):
    texts = [
        generate_text(1, 600),
        replace_random_words(generate_text(1, 600), 2, n_changes),
    ]
    a, b = (brute_force.shingles(text, 2) for text in texts)
    sets = minhash.shingle_sets(pa.array(texts), 2)
    signature_a, signature_b = (
        minhash.compute_signature(shingles, 2000) for shingles in sets
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        len(a & b) / len(a | b), abs=0.04
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 50, band_rows=3)]
)
def test_groups_match_brute_force(spark, similarity):
    texts = [
        *generate_corpus_with_duplicates(7, 150),
        "Two  Words",
        "two\twords",
        "two words three",
        "É",
        "é",
    ]
    grouped_df = group_near_duplicates(documents(spark, texts), similarity)
    assert_groups_match(grouped_df, texts, similarity)


def test_drop_near_duplicates_keeps_first_row_per_group_and_preserves_columns(spark):
    texts = generate_corpus_with_duplicates(11, 80)
    docs = documents(spark, texts).selectExpr(
        "*", "-doc_id doc", "'own' _found0", "NULL kept"
    )
    first_ids = sorted(set(brute_force.find_connected_components(texts, 5, 80)))
    assert len(first_ids) < len(texts)
    rows = collect_sorted_by_id(drop_near_duplicates(docs, documents(spark, [])))
    assert rows == [
        (doc_id, texts[doc_id], -doc_id, "own", None) for doc_id in first_ids
    ]


def test_shortened_documents_are_grouped_by_current_and_former_text(spark, as_if_large):
    rng = Random(5)
    former_texts = generate_corpus_with_duplicates(12, 120)
    current_texts = {
        doc_id: text
        and "\n".join(line for line in text.split("\n") if rng.random() < keep_rate)
        for doc_id, text in enumerate(former_texts)
        if (keep_rate := rng.choice([0, 0.2, 0.9, 1]))
    }
    labels = brute_force.find_connected_components(
        [*former_texts, *current_texts.values()], 5, 80
    )
    for index, (doc_id, text) in enumerate(current_texts.items(), len(former_texts)):
        if brute_force.words(text):
            labels = [
                labels[doc_id] if label == labels[index] else label for label in labels
            ]
    first_id_by_label = {}
    for doc_id, label in zip(current_texts, labels[len(former_texts) :], strict=True):
        first_id_by_label.setdefault(label, doc_id)
    assert len(first_id_by_label) < len(
        set(brute_force.find_connected_components(list(current_texts.values()), 5, 80))
    )

    docs = documents(spark, list(current_texts.values()), list(current_texts))
    rows = collect_sorted_by_id(
        drop_near_duplicates(docs, documents(spark, former_texts))
    )
    assert rows == [
        (doc_id, current_texts[doc_id]) for doc_id in first_id_by_label.values()
    ]


def test_shared_buckets_exclude_only_singletons_and_version_pairs(spark):
    buckets = {
        "alone": [(1, False)],
        "twins": [(1, False), (1, True)],
        "tied": [(1, False), (1, False)],
        "tied before": [(1, True), (1, True)],
        "others": [(1, False), (-2, True)],
        "three": [(1, False), (1, True), (2, True)],
    }
    rows = [
        (name, (doc_id,), is_former)
        for name, members in buckets.items()
        for doc_id, is_former in members
    ]
    entries_df = spark.createDataFrame(
        rows, "bucket string, doc struct<id: long>, is_former boolean"
    )
    bucket_sizes = dict(
        minhash._shared_buckets_excluding_versions(entries_df).collect()
    )
    assert bucket_sizes == {"tied": 2, "tied before": 2, "others": 2, "three": 3}


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_range_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    at_threshold = [make_range_text(10 * step, 10 * step + 90) for step in range(12)]
    below_threshold = [make_range_text(1000, 1100), make_range_text(1000, 1079)]
    grouped_df = group_near_duplicates(
        documents(spark, at_threshold + below_threshold), SimilarityConfig(1)
    )
    assert [row.component_id for row in collect_sorted_by_id(grouped_df)] == [
        0
    ] * 12 + [12, 13]


@pytest.mark.parametrize("crowded_blocks", [1, 1000])
def test_tiling_a_large_cluster_preserves_connectivity(
    spark, as_if_large, monkeypatch, crowded_blocks
):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", (15_000, 15_000))
    monkeypatch.setattr(minhash, "CROWDED_BLOCKS", crowded_blocks)
    cluster = [
        replace_random_words(generate_text(8, 150), seed, 3 + seed % 14)
        for seed in range(200)
    ]
    texts = (
        cluster
        + [replace_random_words(text, 0, 8) for text in cluster[::5]]
        + cluster[:1] * 100
    )
    grouped_df = group_near_duplicates(documents(spark, texts), SimilarityConfig(2))
    assert_groups_match(grouped_df, texts, SimilarityConfig(2))


@given(
    sets=st.lists(
        st.sets(st.integers(0, 5) | st.integers(0, 99)), min_size=40, max_size=60
    )
)
@settings(deadline=None, database=None, max_examples=30)
def test_overlap_counts_are_exact_for_common_and_rare_values(sets):
    values = np.array([value for value_set in sets for value in value_set], np.int64)
    offsets = np.cumsum([0, *map(len, sets)])
    probes = np.arange(0, len(sets), 2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(overlaps, "PAIRS_PER_STEP", 200)
        probe_batches, counts = zip(
            *overlaps.iter_overlap_counts(values, offsets, probes)
        )
    assert len(probe_batches) > 1 and list(np.concatenate(probe_batches)) == list(
        probes
    )
    assert np.vstack(counts).tolist() == [
        [len(sets[probe] & value_set) for value_set in sets] for probe in probes
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1), SimilarityConfig(2), SimilarityConfig(5, 50)]
)
def test_pairs_from_centre_diffs_match_full_set_comparison(similarity):
    template = generate_text(3, 90, line_words=1000)
    texts = [
        template,
        *(replace_random_words(template, seed, 1 + seed % 11) for seed in range(80)),
    ]
    centres = pa.array([texts[5]] * len(texts))
    columns = minhash._diff_against_centres(pa.array(texts), centres, similarity)
    tile = pa.record_batch({**columns, "outsider": [True] * len(texts)})
    pair_batches = minhash._find_similar_pairs_from_diffs(
        tile, np.array([0, len(texts)]), similarity
    )
    sets = [brute_force.shingles(text, similarity.shingle_words) for text in texts]
    assert [pair for batch in pair_batches for pair in zip(*batch)] == [
        (a, b)
        for a, set_a in enumerate(sets)
        for b, set_b in enumerate(sets)
        if 100 * len(set_a & set_b) >= similarity.percent * len(set_a | set_b)
    ]


def test_tiling_preserves_connectivity_with_mixed_cluster_sizes(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", (1_000, 1_000))
    cluster_texts = [
        replace_random_words(generate_text(seed % 2, 150), seed, 2 + seed % 11)
        for seed in range(400)
    ]
    texts = (
        cluster_texts
        + [replace_random_words(text, 0, 7) for text in cluster_texts[::7]]
        + generate_corpus_with_duplicates(3, 30)
    )
    grouped_df = group_near_duplicates(documents(spark, texts), SimilarityConfig(2))
    assert_groups_match(grouped_df, texts, SimilarityConfig(2))


def test_prefix_filter_prunes_candidates_sharing_only_boilerplate(spark):
    texts = [
        f"{generate_text(0, 200)} {generate_text(seed, 40)}" for seed in range(1, 300)
    ]
    docs = corpus.select_keyed_text(
        documents(spark, [*texts, replace_random_words(texts[7], 1, 3)])
    )
    candidates_df = docs.selectExpr(
        "0 centre", "doc", "236L n_shingles", "doc component"
    )
    filtered_df = minhash._apply_prefix_filter(candidates_df, docs, SimilarityConfig())
    assert sorted(row.doc.id for row in filtered_df.collect()) == [7, 299]


def test_minhash_query_matches_brute_force_on_sample_data(spark, sample_dir):
    grouped_df = queries.minhash_near_dedup(spark, sample_dir)
    assert_groups_match(grouped_df, load_sample_texts(sample_dir), SimilarityConfig(2))
