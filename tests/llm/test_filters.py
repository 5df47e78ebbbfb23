"""Tests for quality rules and benchmark decontamination against brute-force results and labels."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from anteroom.llm import queries
from anteroom.llm.decontamination import find_contamination
from anteroom.llm.quality import QualityRules, judge_quality
from anteroom.llm.word_automaton import WordAutomaton
from anteroom.sources.scratch import materialize
from tests.events import recorded
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    generate_text,
    load_sample_rows,
    load_sample_texts,
    generate_corpus_with_duplicates,
)


def test_quality_metrics_match_brute_force(spark, sample_dir):
    texts = (
        generate_corpus_with_duplicates(9, 150) + load_sample_texts(sample_dir)[:300]
    )
    rules = QualityRules(max_ngram_shares={1: 1.0, 5: 0.3, 10: 0.2})
    for text, row in zip(
        texts,
        collect_sorted_by_id(judge_quality(documents(spark, texts), rules)),
        strict=True,
    ):
        expected = brute_force.compute_repetition_stats(text, [1, 3, 5, 10])
        assert {name: row[name] for name in expected} == expected


def test_each_quality_rule_rejects_violating_text(spark):
    repeated_text = generate_text(1, 25, 99)
    unique_text = generate_text(2, 50, 99)
    cases = {
        generate_text(3, 50): set(),
        generate_text(3, 49): {"too_short"},
        f"{repeated_text} {unique_text} {repeated_text}": set(),
        f"{repeated_text} {unique_text.partition(' ')[2]} {repeated_text}": {
            "repeated_words"
        },
        "\n".join(f"{'-' * 30}\n{word}" for word in unique_text.split()): {
            "repeated_lines"
        },
        f"{' '.join(letter * 80 for letter in 'abcde' * 2)} {unique_text}": {
            "repeated_5_grams"
        },
        unique_text.replace(" ", "### "): {"symbols"},
    }
    quality_df = judge_quality(
        documents(spark, list(cases)), QualityRules(max_ngram_shares={5: 0.28})
    )
    for row, expected_failures in zip(
        collect_sorted_by_id(quality_df), cases.values(), strict=True
    ):
        assert (set(row.failed_rules), row.kept) == (
            expected_failures,
            not expected_failures,
        )
        assert row.base_failed == bool(
            expected_failures & {"too_short", "repeated_words"}
        )


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    kept_by_label = {0: [], 1: []}
    for label in load_sample_rows(sample_dir, "labels"):
        if not rows_by_id[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(rows_by_id[label["doc_id"]].kept)
    assert sum(kept_by_label[1]) > 0.98 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.3 * len(kept_by_label[0])


@pytest.mark.parametrize("automaton_bytes", [2**22, 4000])
def test_contamination_matches_brute_force_with_one_or_more_automata(
    spark, automaton_bytes
):
    # Synthetic benchmark items.
    long_text = generate_text(10, 60)
    other_text = generate_text(11, 30)
    items = [
        (2, long_text),
        (10, long_text[:200]),
        (10, long_text[:200]),
        (3, "What's 2+2?"),
        (None, other_text),
    ]
    items += [(4, None), (5, "?!"), (6, "a a a"), (7, "straße 東京")]
    words = long_text.split()
    texts = generate_corpus_with_duplicates(12, 20) + [
        f"é🙂 {long_text.encode().upper().decode()} and {other_text}",
        " ,\n".join(words[3:13]),
        " ".join(words[3:12]),
        " ".join(words[12:20]),
        "so WHAT-S_2 2. Somewhat's 2+2 what's 2+22",
    ]
    docs_df = documents(spark, texts).orderBy("doc_id").coalesce(1)
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    rows = collect_sorted_by_id(
        find_contamination(docs_df, benchmark_df, automaton_bytes=automaton_bytes)
    )
    expected = brute_force.contamination(texts, items, 10)
    for row, (word_spans, hit_mask, item_ids) in zip(rows, expected, strict=True):
        runs = brute_force.runs(hit_mask)
        spans = [(word_spans[start][0], word_spans[end - 1][1]) for start, end in runs]
        assert row[2:] == (
            len(hit_mask),
            sum(hit_mask),
            runs,
            spans,
            item_ids,
            any(hit_mask),
        )


@given(
    items=st.lists(st.lists(st.integers(1, 3), max_size=12), max_size=6),
    texts=st.lists(
        st.lists(st.sampled_from([0, *[1, 2, 3] * 20]), max_size=150), max_size=4
    ),
    length=st.integers(1, 6),
)
@settings(deadline=None, database=None, max_examples=400)
def test_automaton_reports_each_occurrence_once(items, texts, length):
    def flatten_with_offsets(lists):
        return np.array(sum(lists, []), np.int64), np.cumsum([0, *map(len, lists)])

    texts, item_ids_by_ngram = [*texts, sum(items, []) * 9], defaultdict(set)
    for item_id, item in enumerate(items):
        for ngram in brute_force.windows(item, min(length, len(item))) if item else ():
            item_ids_by_ngram[ngram].add(item_id)
    automaton, (words, offsets) = WordAutomaton(
        *flatten_with_offsets(items), np.arange(9), length
    ), flatten_with_offsets(texts)
    matches, patterns = automaton.occurrences(words, offsets)
    labels = [set(automaton.labels(pattern)) for pattern in patterns[:, None]]
    assert sorted(zip(matches.starts, matches.ends, labels)) == [
        (offset + start, offset + end, item_ids_by_ngram[tuple(text[start:end])])
        for offset, text in zip(offsets, texts)
        for start in range(len(text))
        for end in range(start + 1, min(start + length, len(text)) + 1)
        if tuple(text[start:end]) in item_ids_by_ngram
    ]


def test_scans_corpus_once_for_20_mb_benchmark(spark):
    # Synthetic benchmark items: each is 100 numbers of up to six digits.
    numbers_expr = "transform(sequence(1, 100), n -> pmod(xxhash64(id, n), 900000))"
    items_df = spark.range(30_000).selectExpr(
        "id item_id", f"array_join({numbers_expr}, ' ') text"
    )
    assert items_df.selectExpr("sum(length(text))").first()[0] > 20_000_000
    item_words = items_df.where("item_id = 12345").first().text.split()
    docs_df = materialize(
        documents(spark, [" ".join(item_words[40:52]), " ".join(item_words[:9])])
    )
    with recorded(spark) as metrics:
        rows = collect_sorted_by_id(find_contamination(docs_df, items_df))
    assert [(row.n_hit, row.item_ids) for row in rows] == [(12, ["12345"]), (0, [])]
    assert metrics.rows_read("doc_id") == len(rows)


def test_fields_match_separately_and_empty_benchmark_has_no_hits(spark):
    # A synthetic benchmark item.
    items_df = spark.sql(
        "SELECT 'q1' item_id, 'Who founded Norvalia?' question, 'Ansa Vel' answer"
    )
    docs_df = documents(
        spark, ["who founded norvalia", "It was Ansa Vel.", "Norvalia Ansa"]
    )
    for benchmark_df, expected in (
        (items_df, [3, 2, 0]),
        (items_df.limit(0), [0, 0, 0]),
    ):
        result_df = find_contamination(
            docs_df, benchmark_df, fields=("question", "answer")
        )
        assert [row.n_hit for row in collect_sorted_by_id(result_df)] == expected


def test_decontamination_query_matches_brute_force_on_sample(spark, sample_dir):
    items = [
        (row["item_id"], row["text"])
        for row in load_sample_rows(sample_dir, "benchmark")
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.decontamination(spark, sample_dir))
    ] == [
        (
            len(hit_mask),
            sum(hit_mask),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            any(hit_mask),
        )
        for _, hit_mask, item_ids in brute_force.contamination(
            load_sample_texts(sample_dir), items, 10
        )
    ]
