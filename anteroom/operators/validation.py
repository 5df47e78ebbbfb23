"""Validate filing documents and cast the valid ones to the store's types.

A document is valid if it has a uuid and every timestamp, date and amount is null or parseable.
Placeholder ids and missing parties or lists are expected and are not validation errors.
"""

import operator
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, isnull

from anteroom.functions.literals import wall_clock
from anteroom.functions.text import any_of, matching_labels
from anteroom.functions.values import read_amount, read_date, read_time

_HEADER_PARSERS = {
    "dt_posted": read_time,
    "termination_date": read_date,
    "income": read_amount,
    "expenses": read_amount,
}
_FIELD_PARSERS = _HEADER_PARSERS | {
    "registrant.dt_updated": read_time,
    "client.effective_date": read_date,
}
TYPED_FIELDS = tuple(_FIELD_PARSERS)


def is_invalid(document: Column | None = None) -> Column:
    """Check whether the ``document`` struct (by default, the row itself) fails validation."""
    return any_of(
        (
            _get_row_error_conditions()
            if document is None
            else _build_error_conditions(document)
        ).values()
    )


def with_validation_errors(feed: DataFrame) -> DataFrame:
    """Add ``faults``, the sorted names of the fields that fail validation in each delivery."""
    return feed.withColumn(
        "faults", matching_labels(dict(sorted(_get_row_error_conditions().items())))
    )


def with_typed_header(documents: DataFrame) -> DataFrame:
    """Parse the posting time, termination date and amounts from strings into typed columns."""
    return documents.withColumns(
        {name: parser(name) for name, parser in _HEADER_PARSERS.items()}
    )


def get_invalid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the invalid deliveries with their raw values and their ``faults``."""
    return with_validation_errors(feed.where(is_invalid()))


def get_valid_deliveries(feed: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return the valid deliveries with typed headers and the ``arrival`` ordering key.

    If ``since`` is set, keep those posted at or after that wall-clock time, in any reporting year.
    """
    if since is not None:
        recent = feed.where(is_posted_since_day(since))
        return get_valid_deliveries(recent).where(col("dt_posted") >= wall_clock(since))
    typed = with_typed_header(feed.where(~is_invalid()))
    return typed.withColumn("arrival", array("page_no", "delivery_id"))


def is_posted_since_day(since: datetime) -> Column:
    """Compare the raw posting time, which sorts as a string, so the scan can skip old files."""
    return col("dt_posted") >= since.date().isoformat()


@cache
def _get_row_error_conditions() -> dict[str, Column]:
    """Return row error conditions, cached as every load reuses them and they cost many JVM calls."""
    return _build_error_conditions()


def _build_error_conditions(document: Column | None = None) -> dict[str, Column]:
    def get_field(path: str) -> Column:
        if document is None:
            return col(path)
        return reduce(operator.getitem, path.split("."), document)

    conditions = {"filing_uuid": isnull(get_field("filing_uuid"))}
    for path, parser in _FIELD_PARSERS.items():
        raw_value = get_field(path)
        conditions[path.split(".")[-1]] = isnotnull(raw_value) & isnull(
            parser(raw_value)
        )
    return conditions
