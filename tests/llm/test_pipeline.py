"""Tests for the corpus pipeline stages using synthetic documents and edge-case rows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from anteroom.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    generate_text,
    replace_random_words,
)

# Synthetic documents and benchmark item.
CLEAN = generate_text(1, 96)
OTHER = generate_text(2, 96)
FOOTER = generate_text(3, 36)
QUESTION = generate_text(4, 12)
ONE_LINE = generate_text(5, 400, 999)
LONG = generate_text(6, 120_000)
DOCUMENTS = [
    (1, f"{CLEAN}\n{FOOTER}"),
    (2, f"{OTHER}\n{FOOTER}"),
    (3, f"{CLEAN}\n{FOOTER}"),
    (4, ONE_LINE),
    (4, ONE_LINE),
    (5, replace_random_words(ONE_LINE, 0, 2)),
    (6, f"{generate_text(7, 80)} {QUESTION}"),
    (7, "buy now " * 100),
    (7, ""),
    (8, None),
    (None, LONG),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*DOCUMENTS)
    null_columns = {
        "lang": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.nulls(len(ids), pa.int64()),
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **null_columns}),
        path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    conflicting_columns = [
        "kept",
        "kept_text",
        "n_hit",
        "component_id",
        "doc",
        "other_2",
    ]
    docs = materialize(
        spark.read.parquet(f"{folder}/documents.parquet").withColumns(
            {name: lit(name) for name in conflicting_columns}
        )
    )
    expected_ids_by_stage = [
        [1, 2, 3, 4, 4, 5, 6],
        [1, 2, 4, 4, 5, 6],
        [1, 2, 4, 6],
        [1, 2, 4],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_df, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.schema == input_df.schema
        assert [row.doc_id for row in collect_sorted_by_id(docs)] == [
            *expected_ids,
            None,
        ]
    assert all(
        row[3:] == (len(row.text), *conflicting_columns) for row in docs.collect()
    )


def test_pipeline_tokenizes_remaining_documents(spark, folder):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    for row, text in zip(
        rows, [f"{CLEAN}\n{FOOTER}", OTHER, ONE_LINE, LONG], strict=True
    ):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == brute_force.token_ids(
            text
        )
        assert row.lossless


def test_near_duplicates_are_dropped_after_line_dedup_removes_shared_lines(
    spark, tmp_path
):
    originals = [generate_text(100 + index, 400) for index in range(20)]
    texts = originals + [
        replace_random_words(text, n, n) for n in (2, 5, 8, 30) for text in originals
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    docs = documents(spark, [*texts, generate_text(7, 80)], [*range(len(texts)), 25])
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    first_ids = sorted(set(brute_force.find_connected_components(texts, 5, 80)))
    assert len(first_ids) == 40
    assert [row.doc_id for row in collect_sorted_by_id(docs)] == sorted(
        [*first_ids, 25]
    )
    assert docs.where("doc_id = 25").first().text == generate_text(7, 80)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_null_texts_and_empty_input(spark, folder, name, stage):
    blank_df = spark.read.parquet(f"{folder}/documents.parquet").where(
        "coalesce(text, '') = ''"
    )
    assert len(stage(spark, blank_df, folder).collect()) == (
        0 if name == "quality_rules" else 2
    )
    assert stage(spark, blank_df.limit(0), folder).collect() == []
