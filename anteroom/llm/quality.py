"""Text quality filters based on the fraction of duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from anteroom.llm import arrays
from anteroom.llm.arrays import RollingHash, Spans, Texts
from anteroom.llm.tasks import Columns, with_computed

# Characters typical of markup and spam.
SYMBOLS = b"#*$%&|<>"

# The base rule counts the words in repeated n-grams of this length.
BASE_NGRAM = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, dup_ngram_chars map<int, long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a text. Shares are fractions of the characters in its words.

    ``max_ngram_shares`` maps each n-gram length to a threshold. Longer n-grams are less likely to
    repeat by chance, so their thresholds are lower.
    """

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_line_share: float = 0.25
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.26, 5: 0.25, 6: 0.24, 8: 0.22, 10: 0.20}
    )
    max_symbol_share: float = 0.06


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics for each ``text`` and evaluate the rules. Adds these columns:

    - ``n_words`` and ``word_chars``: word count (split on ASCII whitespace) and their code points;
    - ``n_symbols``: number of characters in ``SYMBOLS``;
    - ``n_dup_lines`` and ``dup_line_chars``: non-blank duplicate lines and their word characters;
    - ``n_repeat_words``: words in repeated 3-grams, including the first occurrence;
    - ``dup_ngram_chars``: characters in duplicate n-grams by length, excluding first occurrences;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``failed_rules`` and ``kept``: names of all failed rules, and whether none failed.

    A text exactly at a threshold passes. Null or blank texts get zero counts and fail as too short.
    Long texts are not truncated. Rows are evaluated independently, so ids, duplicate rows and nulls
    in other columns have no effect. Empty input gives empty output. Existing columns are preserved
    unless an added column has the same name.
    """
    lengths = sorted({BASE_NGRAM, *rules.max_ngram_shares})
    if lengths[0] < 1:
        raise ValueError("n-gram lengths must be positive")
    metrics_df = with_computed(
        docs, partial(_compute_metrics, lengths=lengths), _METRICS_SCHEMA, "text"
    )

    n_words = col("n_words")
    word_chars = col("word_chars")
    base_failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_words_percent * n_words,
    }
    failures = base_failures | {
        "repeated_lines": col("dup_line_chars") > rules.max_line_share * word_chars,
        **{
            f"repeated_{length}_grams": col("dup_ngram_chars")[length]
            > max_share * word_chars
            for length, max_share in rules.max_ngram_shares.items()
        },
        "symbols": col("n_symbols") > rules.max_symbol_share * word_chars,
    }
    failed_rule_names = [when(condition, name) for name, condition in failures.items()]
    return metrics_df.withColumns(
        {
            "base_failed": reduce(or_, base_failures.values()),
            "failed_rules": array_compact(array(*failed_rule_names)),
            "kept": ~reduce(or_, failures.values()),
        }
    )


def _compute_metrics(column: pa.Array, lengths: list[int]) -> Columns:
    texts = Texts.of(column)
    words = texts.words()
    word_lengths = texts.characters_before(words.ends) - texts.characters_before(
        words.starts
    )
    char_offsets = arrays.counts_to_offsets(word_lengths)

    def sum_coverage(
        starts: np.ndarray, ends: np.ndarray, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """Sum word weights per text over the sorted ranges, counting overlaps once."""
        ends = np.minimum(ends, np.append(starts[1:], len(word_lengths))[: len(ends)])
        text_offsets = np.searchsorted(starts, words.offsets)
        return arrays.segment_sums(
            prefix_sums[ends] - prefix_sums[starts], text_offsets
        )

    dup_ngram_chars = []
    for length, all_starts, dup_starts in _find_repeated_ngrams(texts, words, lengths):
        dup_ngram_chars.append(
            sum_coverage(dup_starts, dup_starts + length, char_offsets)
        )
        if length == BASE_NGRAM:
            n_repeat_words = sum_coverage(
                all_starts, all_starts + length, np.arange(len(word_lengths) + 1)
            )

    dup_lines = _find_repeated_lines(texts, words)
    symbol_positions = np.flatnonzero(_IS_SYMBOL.take(texts.data))
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_dup_lines": np.diff(dup_lines.offsets),
        "n_repeat_words": n_repeat_words,
        "dup_line_chars": sum_coverage(dup_lines.starts, dup_lines.ends, char_offsets),
        "dup_ngram_chars": pa.MapArray.from_arrays(
            np.arange(len(column) + 1) * len(lengths),
            np.tile(lengths, len(column)).astype(np.int32),
            np.column_stack(dup_ngram_chars).ravel(),
        ),
    }


def _find_repeated_ngrams(
    texts: Texts, words: Spans, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the starts of repeated n-grams, with and without first occurrences.

    Repeats are detected within each text. Only a repeated n-gram can be the prefix of a longer
    repeat, so each successive length hashes fewer positions.
    """
    rolling_hash = RollingHash(texts.hashes(words))
    text_ids = arrays.parent_indices(words.offsets)
    starts = np.arange(len(text_ids))
    for length in lengths:
        starts = starts[starts + length <= words.offsets[text_ids[starts] + 1]]
        hashes = rolling_hash.at(starts, length) + text_ids[starts].view(np.uint64)
        order = np.argsort(hashes)
        is_group_start = arrays.run_start_mask(hashes[order])
        repeated = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        starts = starts[order[repeated]]
        first_starts = np.minimum.reduceat(
            starts, np.flatnonzero(is_group_start[repeated])
        )
        starts = np.sort(starts)
        yield length, starts, np.delete(starts, np.searchsorted(starts, first_starts))


def _find_repeated_lines(texts: Texts, words: Spans) -> Spans:
    """Return the word spans of non-blank lines that duplicate an earlier line in the same text."""
    lines = Spans.where(texts.data != ord("\n"), texts.offsets)
    starts, ends = (
        np.searchsorted(words.starts, bounds) for bounds in (lines.starts, lines.ends)
    )
    is_duplicate = starts < ends
    is_duplicate[
        arrays.first_occurrence_indices(pa.array(texts.hashes(lines)), lines.offsets)
    ] = False
    return Spans(starts, ends, lines.offsets).only(np.flatnonzero(is_duplicate))
