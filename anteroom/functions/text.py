"""Whole-word matching and tokenization for activity descriptions."""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    upper,
    when,
)

_NEVER_MATCH_PATTERN = "(?!)"

# The only characters that match an ASCII letter case-insensitively but do not uppercase to it.
_UNICODE_TO_ASCII_UPPER = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "I",
    "\N{KELVIN SIGN}": "K",
}

# Above this many substrings, prefiltering is no faster than running the regex alone.
_MAX_PREFILTER_SUBSTRINGS = 100


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def whole_word_pattern(keywords: Sequence[str]) -> str:
    """Build a case-insensitive regex for literal keywords with no adjacent ASCII word character.

    Avoids ``\\b``, which treats accented letters as word characters on some Java versions and
    misses keywords that end in punctuation. The first-character lookahead is only an optimization.
    """
    if not keywords:
        return _NEVER_MATCH_PATTERN
    first_chars = "".join(sorted({re.escape(keyword[0]) for keyword in keywords}))
    alternatives = "|".join(map(re.escape, sorted(keywords, key=len, reverse=True)))
    return rf"(?=(?iu:[{first_chars}]))(?<![A-Za-z0-9_])(?iu:{alternatives})(?![A-Za-z0-9_])"


def has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a whole word. Returns null for null text."""
    return rlike(text, lit(whole_word_pattern(keywords)))


def upper_case(text: Column | str) -> Column:
    """Uppercase the text, mapping Unicode case variants of ASCII letters to ASCII."""
    upper_text = upper(text)
    for unicode_char, ascii_char in _UNICODE_TO_ASCII_UPPER.items():
        upper_text = replace(upper_text, lit(unicode_char), lit(ascii_char))
    return upper_text


def may_have_keyword(upper_text: Column, keywords: Sequence[str]) -> Column:
    """Prefilter ``upper_case`` text by substring so most rows skip the slower ``has_keyword``.

    Searches for the longest space-free ASCII substring of each keyword, so there are no false
    negatives. This also holds for masked text, because masking only inserts spaces.
    """
    keyword_parts = (re.split("[^!-~]", keyword) for keyword in keywords)
    substrings = {max(parts, key=len).upper() for parts in keyword_parts}
    if len(substrings) > _MAX_PREFILTER_SUBSTRINGS:
        return lit(True)
    minimal_substrings = [
        s
        for s in sorted(substrings)
        if not any(other in s for other in substrings - {s})
    ]
    return any_of(
        contains(upper_text, lit(substring)) for substring in minimal_substrings
    )


def any_phrase_pattern(patterns: Sequence[str]) -> str:
    """Build a case-insensitive regex that matches any of the patterns."""
    return (
        "(?iu)" + "|".join(f"(?:{pattern})" for pattern in patterns)
        if patterns
        else _NEVER_MATCH_PATTERN
    )


def mask_phrases(text: Column, patterns: Sequence[str]) -> Column:
    """Replace every case-insensitive match of the regex patterns with a space."""
    return regexp_replace(text, any_phrase_pattern(patterns), " ") if patterns else text


def matching_labels(
    conditions: Mapping[object, Column], element_type: str = "string"
) -> Column:
    """Return an array of the labels whose condition is true, preserving their order."""
    candidates = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*candidates).cast(f"array<{element_type}>"))


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
