"""Tests for language identification: network numerics, held-out accuracy and edge cases."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, rand

from anteroom.llm import queries
from anteroom.llm.arrays import Texts
from anteroom.llm.byte_network import (
    PADDING,
    ByteNetwork,
    TrainingSchedule,
    NetworkConfig,
)
from anteroom.llm.language_id import (
    LanguageModel,
    SamplingConfig,
    identify_languages,
    train_language_model,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.made_up import collect_sorted_by_id, documents, load_sample_rows

TINY = NetworkConfig(widths=(1, 3), filters=2, embedding=3, window=8)
BRIEF = TrainingSchedule(steps=60)
LABELLED_SCHEMA = "lang string, text string"

# Three synthetic languages with disjoint alphabets.
PHRASES = {"ka": "kaka koko kiki ", "мо": "мама мимо ", "zu": "zuzu zeze "}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, phrase * count)
        for lang, phrase in PHRASES.items()
        for count in range(1, 30)
    ]
    invalid_rows = [
        (None, "unlabelled"),
        ("digits", "12 34"),
        ("none", None),
        ("empty", ""),
    ]
    return train_language_model(
        make_df(spark, LABELLED_SCHEMA, rows + invalid_rows), schedule=BRIEF
    )


def test_forward_pass_matches_naive_convolution():
    network = ByteNetwork(TINY, 3)
    window = [PADDING, *b"abcab", PADDING, PADDING]
    weights = network.weights
    embeddings = network.weights["embedding"][window]
    pooled = [
        max(
            embeddings[pos : pos + width].ravel()
            @ weights["kernels"][: width * 3, filter_index]
            for pos in range(TINY.stride)
        )
        for filter_index, width in enumerate([1, 1, 3, 3])
    ]
    exp_logits = np.exp(np.maximum(pooled, 0) @ weights["output"])
    assert network.probabilities(np.array([window]))[0] == pytest.approx(
        exp_logits / exp_logits.sum()
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork(TINY, 3)
    rng = np.random.default_rng(1)
    network.weights = {
        name: weights.astype(float) for name, weights in network.weights.items()
    }
    windows = rng.integers(PADDING + 1, size=(5, 8))
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        delta = rng.normal(size=gradient.shape) * 1e-8
        base_loss = compute_loss()
        delta *= (network.weights[name] != 0) | (name != "kernels")
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_windows_do_not_cross_text_boundaries():
    texts = Texts.of(pa.array(["xx", "abcdefg", "yy"]))
    windows = ByteNetwork(TINY, 2).cut(texts, np.array([1, 1]), np.array([-1, 5]))
    assert windows.tolist() == [[PADDING, *b"abcdefg"], [*b"fg", *[PADDING] * 6]]


def test_held_out_accuracy_meets_threshold_per_language(spark, sample_dir):
    ground_truth = load_sample_rows(sample_dir, "documents")
    rows = collect_sorted_by_id(queries.language_id(spark, sample_dir))
    assert [(row.doc_id, row.held_out) for row in rows] == [
        (doc["doc_id"], crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        for doc in ground_truth
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    for lang in {doc["lang"] for doc in ground_truth}:
        held_out_rows = [
            row
            for row, doc in zip(rows, ground_truth)
            if row.held_out and doc["lang"] == lang
        ]
        assert np.mean([row.lang_pred == lang for row in held_out_rows]) >= 0.95


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = PHRASES["ka"] * 10_000 + PHRASES["zu"] * 45_000
    (row,) = identify_languages(documents(spark, [text]), model).collect()
    assert (row.lang_pred, row.score) == ("zu", pytest.approx(0.75, abs=0.01))


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    assert model.languages == ("ka", "zu", "мо")
    cases = [
        (None, "und"),
        ("", "und"),
        ("42 … 🙂\n", "und"),
        ("KAKA", "ka"),
        ("мимо", "мо"),
    ] * 2
    docs_df = documents(spark, [text for text, _ in cases], [None, 1] * 5)
    docs_df = docs_df.withColumns(
        {name: lit("zu") for name in ("lang", "SCORE", "_computed0")}
    )
    predictions_df = identify_languages(docs_df, model)
    assert sorted(
        collect_sorted_rows(predictions_df, "text", "lang_pred"), key=str
    ) == sorted(cases, key=str)
    assert collect_sorted_rows(
        predictions_df.where("lang_pred = 'und'").select("score").distinct()
    ) == [(0.0,)]
    assert collect_sorted_rows(
        predictions_df.select("lang", "_computed0").distinct()
    ) == [("zu", "zu")]


def test_handles_empty_training_and_inference_input(spark, model):
    empty_model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert empty_model == LanguageModel()
    predictions_df = identify_languages(documents(spark, ["kaka"]), empty_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    rows = [
        (lang, phrase * count)
        for lang, phrase in PHRASES.items()
        for count in range(1, 30)
    ]
    duplicated_df = make_df(
        spark, LABELLED_SCHEMA, rows[::-1] + rows[:1] * 5000
    ).repartition(5)
    colliding_columns_df = duplicated_df.withColumns(
        {name: rand() for name in ("draw", "slot", "doc_id")}
    )
    retrained_model = train_language_model(colliding_columns_df, schedule=BRIEF)
    for name, weights in model.network.weights.items():
        assert np.array_equal(retrained_model.network.weights[name], weights)


def test_training_sample_is_bounded_and_covers_every_language(spark, monkeypatch):
    fit_args = []
    monkeypatch.setattr(ByteNetwork, "fit", lambda _, *args: fit_args.extend(args))
    rows = [("common", f"word {i} " * 50) for i in range(500)] + [("rare", "one")]
    sampling_config = SamplingConfig(per_language=20, total=10, excerpt_bytes=30)
    train_language_model(make_df(spark, LABELLED_SCHEMA, rows), sampling_config)
    texts, labels, _ = fit_args
    assert np.bincount(labels).tolist() == [9, 1]
    assert len(texts.data) == 9 * 30 + 3
