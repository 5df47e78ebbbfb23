"""Document operator edge cases: nulls, duplicates, column conflicts, long texts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from anteroom.llm import bpe
from anteroom.llm.decontamination import find_contamination
from anteroom.llm.line_dedup import remove_repeated_lines
from anteroom.llm.minhash import group_near_duplicates
from anteroom.llm.quality import judge_quality
from anteroom.llm.substring_dedup import remove_repeated_words
from anteroom.llm.suffix_dedup import remove_repeated_bytes
from anteroom.llm.token_counts import apply_edits, count_tokens
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_text

ENDING, SHARED, LONE = (generate_text(seed, 60) for seed in range(3))
LONG_TEXT = f"{generate_text(3, 240_000)}\n{ENDING}"

# (doc_id, text, is_duplicate), where is_duplicate means an earlier document has identical text.
ROWS = [
    (-5, None, False),
    (1, "", False),
    (2, LONG_TEXT, False),
    (2**63 - 1, LONG_TEXT, True),
    (3, SHARED, False),
    (3, SHARED, False),
    (4, SHARED, True),
    (4, LONE, False),
    (None, SHARED, True),
    (None, generate_text(4, 60), False),
    (None, None, False),
]
CONFLICTING_COLUMNS = [
    "doc",
    "start",
    "count",
    "word",
    "lines",
    "_key0",
    "_FOUND0",
    "_computed0",
    "a.b",
]


def with_ending(docs):
    benchmark_df = docs.sparkSession.sql("SELECT 1 item_id, ? text", [ENDING])
    return find_contamination(docs, benchmark_df)


def prefixed(docs):
    edits = expr("array(struct(0 start, 0 length, 'new' replacement))")
    return apply_edits(
        count_tokens(docs).withColumn("N_REENCODED_CHARS", lit("old")), edits
    )


def round_trip(docs):
    return bpe.decode(bpe.encode(docs))


OPERATORS = [
    (
        prefixed,
        "n_tokens",
        lambda text, _: len(brute_force.token_ids(f"new{text or ''}")),
    ),
    (round_trip, "decoded", lambda text, _: (text or "").encode()),
    (count_tokens, "n_tokens", lambda text, _: len(brute_force.token_ids(text))),
    (bpe.encode, "n_tokens", lambda text, _: len(brute_force.token_ids(text))),
    (judge_quality, "kept", lambda text, _: bool(text)),
    (with_ending, "n_hit", lambda text, _: 60 * (text == LONG_TEXT)),
    (group_near_duplicates, "kept", lambda _, is_duplicate: not is_duplicate),
    (
        remove_repeated_bytes,
        "kept_bytes",
        lambda text, is_duplicate: b"" if is_duplicate else (text or "").encode(),
    ),
    (
        remove_repeated_lines,
        "kept_text",
        lambda text, is_duplicate: "" if is_duplicate else text,
    ),
    (
        remove_repeated_words,
        "kept_text",
        lambda text, is_duplicate: (
            "" if is_duplicate else " ".join(brute_force.words(text))
        ),
    ),
]


@pytest.mark.parametrize("operator, column, expected", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, operator, column, expected
):
    ids, texts, _ = zip(*ROWS)
    docs = documents(spark, texts, ids).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    result_df = operator(
        docs.withColumns({column.upper(): lit("old"), "lang": lit(None)})
    )
    rows = result_df.select(
        "doc_id", column, *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, expected(text, is_duplicate)) for doc_id, text, is_duplicate in ROWS
    )
    assert {row[2:] for row in rows} == {tuple(CONFLICTING_COLUMNS)}


@pytest.mark.parametrize("texts", [[], [None, ""]])
@pytest.mark.parametrize("operator, column, expected", OPERATORS)
def test_handles_empty_input_and_null_or_empty_texts(
    spark, operator, column, expected, texts
):
    rows = operator(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row[column] for row in rows] == [expected(text, False) for text in texts]
