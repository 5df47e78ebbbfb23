"""Tests for pre-tokenization, BPE and incremental token counts against `regex` and `tiktoken`."""

import random
import sys
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from anteroom.llm import bpe, queries, tokenizer
from anteroom.llm.arrays import Texts
from anteroom.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens
from anteroom.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    load_sample_texts,
)

EDGE_CASE_FRAGMENTS = [*"''  \n\tstrevmld7²!é東🙂\xa0\x1c", "'ll", "'re", "the", "\r\n"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def local_tokenizer():
    return tokenizer.Tokenizer(brute_force.ranks())


def split_and_encode(local_tokenizer, texts):
    pieces = local_tokenizer.splitter.split(Texts.of(pa.array(texts, pa.string())))
    decoded_pieces = [piece.decode() for piece in pieces.texts.column().to_pylist()]
    ids, offsets = local_tokenizer.encode(pieces.texts)
    return (
        [decoded_pieces[start:stop] for start, stop in pairwise(pieces.offsets)],
        [ids[start:stop].tolist() for start, stop in pairwise(offsets[pieces.offsets])],
    )


@given(texts=EDGE_CASE_TEXTS_STRATEGY)
@settings(max_examples=600, deadline=None, database=None)
def test_pieces_match_regex_and_token_ids_match_tiktoken(local_tokenizer, texts):
    pieces, ids = split_and_encode(local_tokenizer, texts)
    assert pieces == [regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts]
    assert ids == [brute_force.token_ids(text) for text in texts]


def test_token_ids_match_tiktoken_across_all_unicode_planes(local_tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert split_and_encode(local_tokenizer, [text])[1] == [brute_force.token_ids(text)]


def test_token_ids_match_tiktoken_with_long_pieces_and_full_cache(
    local_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizer, "CACHED_PIECES", 10)
    unspaced_text = "".join(generate_text(1, 900).split())
    for texts in [
        ["a" * 5001, " " * 777, "=-" * 300, unspaced_text],
        [generate_text(2, 500)],
    ] * 2:
        assert split_and_encode(local_tokenizer, texts)[1] == [
            *map(brute_force.token_ids, texts)
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_bpe_round_trip_preserves_text_and_offsets(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 300), "<|endoftext|>"]
    path = brute_force.get_ranks_path(name)
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), path), path)
    )
    for text, row in zip(texts, rows, strict=True):
        ids = brute_force.token_ids(text, name)
        token_lengths = map(len, brute_force.encoding(name).decode_tokens_bytes(ids))
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert row.token_starts == [0, *accumulate(token_lengths)][:-1]
        assert (row.decoded, row.aligned) == ((text or "").encode(), True)


def test_offset_alignment_detects_vocabulary_mismatch(spark):
    encoded_df = bpe.encode(documents(spark, [generate_text(4, 50)]), packed=True)
    assert (
        not bpe.decode(encoded_df, brute_force.get_ranks_path("byte_bpe_multi_50k"))
        .first()
        .aligned
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    assert (
        bpe.decode(spark.sql("SELECT CAST(NULL AS array<int>) token_ids"))
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(spark.sql("SELECT array(50256) token_ids")).collect()


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) text")
    assert bpe.encode(docs).first().token_ids == brute_force.token_ids("a\ufffdb")


def test_bpe_round_trip_query_on_sample_data(spark, sample_dir):
    rows = collect_sorted_by_id(queries.bpe_round_trip(spark, sample_dir))
    for text, row in zip(load_sample_texts(sample_dir), rows, strict=True):
        ids = np.array(brute_force.token_ids(text), "<u4")
        digests = sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()
        assert row[1:] == (len(ids), *digests, True)


def run_edits(spark, counts_df, edits):
    edits_df = spark.createDataFrame(
        list(enumerate(edits)), f"doc_id long, edits {EDITS_TYPE}"
    )
    return materialize(apply_edits(counts_df.join(edits_df, "doc_id")).drop("edits"))


def test_token_counts_stay_exact_across_rounds_of_random_edits(spark):
    rng = random.Random(5)

    def generate_random_text(*limits):
        return "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, rng.choice(limits)))
        )

    texts = [generate_random_text(900) for _ in range(400)]
    counts_df = count_tokens(documents(spark, texts))
    for _ in range(4):
        edits = []
        for index, text in enumerate(texts):
            bounds = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 6)))
            doc_edits = [
                (
                    start,
                    min(end - start, rng.choice([0, 1, 3, 400])),
                    generate_random_text(2, 600),
                )
                for start, end in zip(bounds[::2], bounds[1::2])
            ]
            for start, length, replacement in reversed(doc_edits):
                texts[index] = (
                    texts[index][:start] + replacement + texts[index][start + length :]
                )
            edits.append(rng.sample(doc_edits, len(doc_edits)))
        counts_df = run_edits(spark, counts_df, edits)
        expected = [(text, len(brute_force.token_ids(text))) for text in texts]
        assert [
            (row.text, row.n_tokens) for row in collect_sorted_by_id(counts_df)
        ] == expected


def test_edit_to_long_text_reencodes_only_nearby_characters(spark):
    text = generate_text(6, 100_000)
    row = run_edits(
        spark, count_tokens(documents(spark, [text])), [[(500_000, 3, "'ll")]]
    ).first()
    assert row.n_tokens == len(
        brute_force.token_ids(text[:500_000] + "'ll" + text[500_003:])
    )
    assert 0 < row.n_reencoded_chars < 1000


def test_invalid_edits_are_clipped_or_ignored(spark):
    cases = [
        (None, None, None),
        (None, [(5, 2, "new")], "new"),
        ("abcdef", [], "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (1, None, "+"), (4, 1, None)], "a+bcdf"),
        ("abcdef", [(-2, 3, "<"), (99, 5, ">"), (3, -1, "|")], "<bc|def>"),
        ("abcdef", [(1, 3, "X"), (2, 3, "Y"), (1, 0, "Z")], "aXZYf"),
        ("abcdef", [(0, 6, "")], ""),
    ]
    texts, edits, expected = zip(*cases)
    rows = collect_sorted_by_id(
        run_edits(spark, count_tokens(documents(spark, texts)), edits)
    )
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, len(brute_force.token_ids(text))) for text in expected
    ]


def test_missing_or_stale_token_tree_is_rebuilt(spark):
    counts_df = count_tokens(documents(spark, ["one", "two"])).withColumns(
        {
            "text": lit("a longer text"),
            "token_tree": expr("if(doc_id = 0, token_tree, null)"),
        }
    )
    assert [
        row.n_tokens for row in run_edits(spark, counts_df, [None, None]).collect()
    ] == [3, 3]


def test_token_counts_before_and_after_edits_on_sample_data(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    edits = "array(struct(length(text) DIV 2 start, 7 length, ' it is 42 €' replacement)) edits"
    rows = collect_sorted_by_id(
        queries.token_counts(documents(spark, texts).selectExpr("*", edits))
    )
    for text, row in zip(texts, rows, strict=True):
        edited = f"{text[: len(text) // 2]} it is 42 €{text[len(text) // 2 + 7 :]}"
        assert row[1:3] == (
            len(brute_force.token_ids(text)),
            len(brute_force.token_ids(edited)),
        )
