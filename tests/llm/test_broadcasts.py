"""Tests that tables which are small on disk only because of compression are not broadcast."""

import pytest

from anteroom.llm import corpus, minhash
from anteroom.sources.sizes import fits_broadcast
from tests.llm.made_up import documents


@pytest.fixture
def docs(spark):
    return corpus.written(documents(spark, ["text"] * 150))


def copies(docs, column_expr):
    df = corpus.written(corpus.select_keyed_text(docs).selectExpr("doc", column_expr))
    assert fits_broadcast(df)
    return df


def uses_broadcast(df):
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("length, expected", [(30, True), (30_000, False)])
def test_broadcast_depends_on_uncompressed_array_size(docs, length, expected):
    def count_elements(_, arrays):
        return {"n": arrays.value_lengths()}

    findings_df = copies(docs, f"array_repeat(7L, {length}) anchors")
    counts_df = corpus.with_findings(docs, findings_df, count_elements, "n int")
    assert uses_broadcast(counts_df) == expected
    assert [row.n for row in counts_df.collect()] == [length] * 150


@pytest.mark.parametrize("length, expected", [(1000, True), (1_000_000, False)])
def test_broadcast_depends_on_uncompressed_text_size(docs, length, expected):
    texts_df = copies(docs, f"repeat('a', {length}) text")
    joined_df = minhash._join_texts(copies(docs, "0 tile"), texts_df, spread_by="tile")
    assert uses_broadcast(joined_df) == expected
    assert joined_df.count() == 150
