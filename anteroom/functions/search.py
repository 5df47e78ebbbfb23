"""Search predicates for activities, given as lists or combined with ``&``, ``|`` and ``~``.

    SearchCriteria(any_of=["import levy", "surcharge"], none_of=["qeshara"], codes=["XCM"])
    code("XCM") & (term("import levy") | term("surcharge")) & ~term("qeshara")

Predicates are null-safe: a missing description or code evaluates to false, so the negation is true.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, upper, when

from anteroom.functions.text import has_keyword, may_have_keyword, upper_case


@dataclass(frozen=True)
class SearchCriteria:
    """Description terms and issue codes to include or exclude. An empty list applies no filter."""

    all_of: Sequence[str] = ()
    any_of: Sequence[str] = ()
    none_of: Sequence[str] = ()
    codes: Sequence[str] = ()
    not_codes: Sequence[str] = ()

    def __post_init__(self):
        if any(isinstance(values, str) for values in astuple(self)):
            raise ValueError("The terms and codes of a search must be lists")

    def condition(self, activity: Column | None = None) -> Column:
        """Build a predicate that matches the row, or the ``activity`` struct if given."""
        checks = [
            (self.codes, _has_code),
            (self.not_codes, lambda *args: ~_has_code(*args)),
            *(([required_term], _has_term) for required_term in self.all_of or ()),
            (self.any_of, _has_term),
            (self.none_of, lambda *args: ~_has_term(*args)),
        ]
        conditions = (
            predicate(values, activity) for values, predicate in checks if values
        )
        return reduce(operator.and_, conditions, lit(True))


SearchFilter = Column | SearchCriteria | Mapping[str, Sequence[str]] | str


def as_condition(wanted: SearchFilter, activity: Column | None = None) -> Column:
    """Convert a search filter to a predicate.

    A mapping supplies the fields of ``SearchCriteria``. A string is treated as a single term.
    """
    if isinstance(wanted, Column):
        return wanted
    if isinstance(wanted, Mapping):
        wanted = SearchCriteria(**wanted)
    return (
        wanted.condition(activity)
        if isinstance(wanted, SearchCriteria)
        else term(wanted, activity)
    )


def term(wanted: str, activity: Column | None = None) -> Column:
    """Match descriptions that contain a whole word or exact phrase, ignoring case.

    Reads the description from the ``activity`` struct if given, otherwise from the row.
    """
    return _has_term([wanted], activity)


def code(wanted: str, activity: Column | None = None) -> Column:
    """Match the issue code of the row, or of the ``activity`` struct if given, ignoring case."""
    return _has_code([wanted], activity)


def _has_term(terms: Sequence[str], activity: Column | None) -> Column:
    if not all(
        isinstance(search_term, str) and search_term.strip() for search_term in terms
    ):
        raise ValueError("A search term must be text and must not be blank")
    text = _get_field("description", activity)
    is_match = when(may_have_keyword(upper_case(text), terms), has_keyword(text, terms))
    return coalesce(is_match, lit(False))


def _has_code(codes: Sequence[str], activity: Column | None) -> Column:
    is_match = upper(_get_field("general_issue_code", activity)).isin(
        [c.upper() for c in codes]
    )
    return coalesce(is_match, lit(False))


def _get_field(name: str, activity: Column | None) -> Column:
    return col(name) if activity is None else activity[name]
