"""Normalized name keys for matching spelling variants of an organization or person."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    ltrim,
    regexp_replace,
    trim,
)

# Suffixes that indicate a legal entity type and do not help identify the organization.
LEGAL_SUFFIXES = (
    "co company corp corporation inc incorporated llc llp lp ltd na pc pllc".split()
)

_SUFFIX = rf" (?:{'|'.join(LEGAL_SUFFIXES)})(?= |\z)"


def plain_name(name: Column | str) -> Column:
    """Lowercase a name and strip parenthesized text and punctuation. Null becomes ``''``."""
    lowercased = lower(coalesce(name, lit("")))
    without_parens = regexp_replace(lowercased, r"\([^)]*\)", " ")
    return trim(regexp_replace(without_parens, r"[^\p{L}\p{N}_]+", " "))


def strip_legal_suffixes(normalized_name: Column | str) -> Column:
    """Strip all trailing legal suffixes from a normalized name. The result may be ``''``."""
    padded = concat(lit(" "), normalized_name)
    return ltrim(regexp_replace(padded, rf"{_SUFFIX}(?:{_SUFFIX})*+\z", ""))


def name_key(name: Column | str) -> Column:
    """The key under which ``Fenvor (East) Co., Ltd.`` and ``FENVOR`` are one organization."""
    return strip_legal_suffixes(plain_name(name))


def person_key(first_name: Column | str, last_name: Column | str) -> Column:
    """Build a name key from a first and last name, either of which may be null."""
    return name_key(concat_ws(" ", first_name, last_name))
