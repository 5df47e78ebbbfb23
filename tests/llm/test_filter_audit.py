"""Tests for the filter order audit against reference SQL and sequentially applied filters."""

from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from anteroom.llm import queries
from anteroom.llm.filter_audit import LATER_COPY, audit_filters
from tests.builders import make_df
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

DOCS = "doc_id long, source string, text string"
LABELS = "doc_id long, quality int, toxic int"

# Synthetic texts on either side of each filter's threshold.
CLEAN_TEXT = generate_text(1, 200).lower()
BOUNDARY_TEXTS = [
    CLEAN_TEXT,
    CLEAN_TEXT.rpartition(" ")[0],
    " ".join(f"w{i // 2}" for i in range(200)),
    " ".join(f"w{i // 2}" for i in [0, *range(200)]),
    "Aé" + "x" * 48,
    "Aé" + "x" * 47,
    *(f"{CLEAN_TEXT} {symbol}" for symbol in "#$%&*|<"),
    generate_text(2, 200_000).lower() + " |",
]


def test_sample_documents_match_sql(spark, sample_dir):
    result_df = queries.filter_interactions(spark, sample_dir)
    assert (
        assert_matches_sql(
            result_df, queries.FILTER_INTERACTIONS_SQL.read_text(), sample_dir
        )
        > 600
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_column_name_collisions_match_sql(spark, tmp_path):
    texts = [*BOUNDARY_TEXTS, *EDGE_CASE_TEXTS, *[CLEAN_TEXT] * 20]
    rows = [
        (doc_id, [None, "", "web"][doc_id % 3], text)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        *rows[:4],
        (0, "web", "tied"),
        (None, "web", CLEAN_TEXT),
        *[(None, "web", "alone")] * 2,
    ]
    columns = dict(zip(["doc_id", "source", "text"], zip(*rows)))
    colliding_columns = {
        name: ["x"] * len(rows)
        for name in ("part", "failed", "digest", "first", "good")
    }
    pq.write_table(
        pa.table(columns | colliding_columns), tmp_path / "documents.parquet"
    )
    labels = {
        "doc_id": [0, 1, 1, 3, None],
        "quality": [1, 0, 1, None, 1],
        "toxic": [0, 1, 0, 1, 1],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    result_df = queries.filter_interactions(spark, str(tmp_path))
    reference_sql = queries.FILTER_INTERACTIONS_SQL.read_text()
    assert assert_matches_sql(result_df, reference_sql, str(tmp_path)) == 2 * 120 * 5


def test_custom_filters_match_sequential_filtering(spark):
    texts = ["a", "ab", "abc", "ab", "b", "bc", "a", "cccc", "abc"]
    docs_df = make_df(
        spark, DOCS, [(doc_id, "all", text) for doc_id, text in enumerate(texts)]
    )
    filters = {"x": length("text") < 3, "c": LATER_COPY, "b": col("text").contains("b")}
    failing_ids = {
        "x": {doc_id for doc_id, text in enumerate(texts) if len(text) < 3},
        "c": {doc_id for doc_id, text in enumerate(texts) if text in texts[:doc_id]},
        "b": {doc_id for doc_id, text in enumerate(texts) if "b" in text},
    }
    expected = []
    for order in permutations(filters):
        remaining = set(range(len(texts)))
        for step, key in enumerate(order, 1):
            removed = remaining & failing_ids[key]
            remaining = remaining - failing_ids[key]
            expected.append(("".join(order), step, len(remaining), len(removed)))
    audit_df = audit_filters(docs_df, make_df(spark, LABELS, []), filters)
    assert collect_sorted_rows(
        audit_df, "filter_order", "step", "kept", "removed"
    ) == sorted(expected)


def test_reports_every_source_at_high_cardinality(spark):
    docs_df = spark.range(300).selectExpr("id doc_id", "id source", "'same' text")
    audit_df = audit_filters(docs_df, make_df(spark, LABELS, []))
    dedup_first_df = audit_df.where("filter_order = 'EDCBA' AND step = 1")
    assert collect_sorted_rows(
        dedup_first_df.groupBy("removed", "shapley").count()
    ) == [(0, 0, 1), (1, 60, 299)]


def test_empty_input_returns_no_rows(spark):
    assert audit_filters(
        make_df(spark, DOCS, []), make_df(spark, LABELS, [(1, 1, 1)])
    ).isEmpty()


@pytest.mark.parametrize("filters", [{}, {"long": LATER_COPY}, {"a": "text = ''"}])
def test_rejects_invalid_filters(spark, filters):
    with pytest.raises(ValueError, match="filter"):
        audit_filters(make_df(spark, DOCS, []), make_df(spark, LABELS, []), filters)
