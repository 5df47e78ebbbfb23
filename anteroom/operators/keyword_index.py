"""Match text to topics with an inverted keyword index that scales to any number of topics.

A keyword must be delimited by characters other than ASCII letters, digits and underscores. Each run
of word characters in it is therefore a whole word of any matching text, and one such run is its
anchor (index key). Each word costs one hash lookup, and only keywords with that anchor are tested.

This fails for keywords in other scripts, and when a strip pattern can split a word. In those cases
the anchor is a space-delimited fragment of the keyword. Masking only introduces spaces, so the
unmasked text also contains that fragment, and a single trie scan of the text finds all of them.
"""

import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    contains,
    flatten,
    get,
    lit,
    lower,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from anteroom import schemas
from anteroom.functions.literals import collection_literal, filter_array_isin
from anteroom.functions.text import any_of, any_phrase_pattern, whole_word_pattern
from anteroom.sources.dictionary import Topic

# Lowercasing splits this dot off a dotted capital I, and picks a sigma by its position in the word.
_COMBINING_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"
_CAPITAL_SIGMA = "\N{GREEK CAPITAL LETTER SIGMA}"
_SIGMA = "\N{GREEK SMALL LETTER SIGMA}"

# The only characters that match an ASCII letter case-insensitively but act as word delimiters.
_CASE_FOLD_MAP = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i",
    "\N{LATIN SMALL LETTER DOTLESS I}": "i",
    "\N{LATIN SMALL LETTER LONG S}": "s",
    "\N{KELVIN SIGN}": "k",
}

# Fragment length bounds: shorter ones occur inside many words, longer ones only deepen the trie.
_TELLING_CHARS, _MOST_CHARS = 4, 24

# Index entries for an anchor: a topic, its codes and mask, and its keywords with that anchor.
_CANDIDATE_ARRAY_TYPE = schemas.struct_array(
    anchor=schemas.STRING,
    key=schemas.STRING,
    codes=schemas.STRING_ARRAY,
    mask=schemas.STRING,
    pattern=schemas.STRING,
    is_keyword=schemas.BOOLEAN,
)


def match_topic_keys(topics: Sequence[Topic], text: Column, code: Column) -> Column:
    """Return the sorted keys of topics matching the text and issue code; empty for null text."""
    topics_by_matcher = defaultdict(list)
    for topic in topics:
        can_match_words = not topic.strip_patterns and all(
            map(_tokenize, topic.keywords)
        )
        if topic.keywords:
            topics_by_matcher[
                _match_by_words if can_match_words else _match_by_fragments
            ].append(topic)
    empty_array = array().cast(schemas.STRING_ARRAY)
    matched_keys = concat(
        empty_array,
        *(
            matcher(group, text, code)["key"]
            for matcher, group in topics_by_matcher.items()
        ),
    )
    return coalesce(sort_array(array_distinct(matched_keys)), empty_array)


class _KeywordIndex:
    """A hash table from keyword anchors to candidate topics, stored as a single literal."""

    def __init__(self, topics: Sequence[Topic], anchors: Mapping[str, str]):
        self.anchors = sorted(set(anchors.values()))
        buckets = [defaultdict(list) for _ in self.anchors]
        for topic in topics:
            keywords_by_anchor = defaultdict(list)
            for keyword in topic.keywords:
                keywords_by_anchor[anchors[keyword]].append(keyword)
            for anchor, keywords in keywords_by_anchor.items():
                candidate = {
                    "anchor": anchor,
                    "key": topic.key,
                    "codes": topic.codes,
                    "mask": any_phrase_pattern(topic.strip_patterns),
                    "pattern": whole_word_pattern(keywords),
                    "is_keyword": anchor in map(_fold_case, keywords),
                }
                buckets[crc32(anchor.encode()) % len(buckets)][anchor].append(candidate)
        self._table = collection_literal(
            buckets, ArrayType(MapType(schemas.STRING, _CANDIDATE_ARRAY_TYPE))
        )

    def look_up(self, anchor: Column) -> Column:
        """Return the candidates for this anchor."""
        bucket = get(self._table, (F.crc32(anchor) % len(self.anchors)).cast("int"))
        return try_element_at(bucket, anchor)

    def everything(self) -> Column:
        """Return all candidates in the index."""
        return flatten(flatten(transform(self._table, map_values)))


def _match_by_words(topics: Sequence[Topic], text: Column, code: Column) -> Column:
    """Look up candidates by the words of the text and return those that match."""
    index = _KeywordIndex(topics, _select_rarest_anchors(topics, _tokenize))
    anchors = array_distinct(
        filter_array_isin(split(lower(text), r"\W"), index.anchors)
    )

    # ASCII lookalikes make word boundaries ambiguous, so fall back to a substring search for anchors.
    has_lookalike = any_of(contains(text, lit(char)) for char in _CASE_FOLD_MAP)
    folded = lower(
        translate(text, "".join(_CASE_FOLD_MAP), "".join(_CASE_FOLD_MAP.values()))
    )

    def find_by_substring(folded_text: Column) -> Column:
        return F.filter(
            index.everything(),
            lambda candidate: contains(folded_text, candidate["anchor"]),
        )

    def is_match(candidate: Column) -> Column:
        return _is_code_allowed(candidate, code) & (
            (candidate["is_keyword"] & ~has_lookalike)
            | rlike(text, candidate["pattern"])
        )

    substring_candidates = transform(array(folded), find_by_substring)
    word_candidates = transform(anchors, index.look_up)
    return F.filter(
        flatten(when(has_lookalike, substring_candidates).otherwise(word_candidates)),
        is_match,
    )


def _match_by_fragments(topics: Sequence[Topic], text: Column, code: Column) -> Column:
    """Look up candidates by substrings of the text and return those that match after masking."""
    fragments = _select_rarest_anchors(topics, _split_fragments, _TELLING_CHARS)

    # The trie reports one match per position, so map each fragment to its shortest prefix in the set.
    prefixes, prefix = {}, None
    for fragment in sorted(set(fragments.values())):
        prefix = (
            prefix if prefix is not None and fragment.startswith(prefix) else fragment
        )
        prefixes[fragment] = prefix
    index = _KeywordIndex(
        topics, {keyword: prefixes[fragment] for keyword, fragment in fragments.items()}
    )

    # All three case conversions are needed. If nested directly, Spark would keep only the outermost.
    upper = F.upper(replace(lower(text), lit(_COMBINING_DOT_ABOVE)))
    folded = lower(replace(upper, lit(_CAPITAL_SIGMA), lit(_SIGMA)))
    anchors = regexp_extract_all(
        folded, lit(f"(?=({_build_trie_regex(index.anchors)}))"), 1
    )

    def is_match(candidate: Column) -> Column:
        masked = regexp_replace(text, candidate["mask"], " ")
        return _is_code_allowed(candidate, code) & rlike(masked, candidate["pattern"])

    return F.filter(
        flatten(transform(array_distinct(anchors), index.look_up)), is_match
    )


def _is_code_allowed(candidate: Column, code: Column) -> Column:
    return (size(candidate["codes"]) == 0) | array_contains(candidate["codes"], code)


def _select_rarest_anchors(
    topics: Sequence[Topic], tokenizer: Callable[[str], list[str]], min_length: int = 1
) -> dict[str, str]:
    """Map each keyword to its rarest token, preferring at least ``min_length`` characters."""
    tokens_by_keyword = {
        keyword: tokenizer(keyword) for topic in topics for keyword in topic.keywords
    }
    token_counts = Counter(
        token
        for topic in topics
        for keyword in topic.keywords
        for token in tokens_by_keyword[keyword]
    )
    return {
        keyword: min(
            tokens,
            key=lambda token: (
                -min(len(token), min_length),
                token_counts[token],
                -len(token),
            ),
        )
        for keyword, tokens in tokens_by_keyword.items()
    }


def _build_trie_regex(terms: Sequence[str]) -> str:
    """Build a trie regex for sorted, prefix-free terms, bisecting on their first characters."""
    if len(terms) == 1:
        return re.escape(terms[0])
    first_chars = sorted({term[0] for term in terms})
    low = re.escape(first_chars[0])
    high = re.escape(first_chars[-1])
    if low == high:
        return low + _build_trie_regex([term[1:] for term in terms])
    middle = bisect_left(terms, first_chars[len(first_chars) // 2])
    return f"(?=[{low}-{high}])(?:{_build_trie_regex(terms[:middle])}|{_build_trie_regex(terms[middle:])})"


def _fold_case(keyword: str) -> str:
    return keyword.translate(str.maketrans(_CASE_FOLD_MAP)).lower()


def _tokenize(keyword: str) -> list[str]:
    return re.findall(r"\w+", _fold_case(keyword), re.ASCII)


def _split_fragments(keyword: str) -> list[str]:
    """Split into case-folded fragments on spaces and code points unassigned in ``unicodedata``."""
    sanitized = "".join(
        " " if unicodedata.category(char) == "Cn" else char for char in keyword
    )
    folded = (
        sanitized.lower()
        .replace(_COMBINING_DOT_ABOVE, "")
        .upper()
        .replace(_CAPITAL_SIGMA, _SIGMA)
        .lower()
    )
    return [fragment[:_MOST_CHARS] for fragment in folded.split(" ")]
